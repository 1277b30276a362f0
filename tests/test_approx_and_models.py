"""Approximate analyses stay within their stated error; the Markov shares and
the models are checked against brute force, exact recovery and held-out data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.operators import allocations, approx, balances, markov, models
from bankflow.sources import tables
from tests.conftest import data_dir


def _rank_ok(value, sorted_values, p):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(i - p * n) <= 0.01 * n + 1 for i in positions)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_reallocation_percentiles_rank_error(spark, folder_name):
    nodes = tables.customer_nodes(spark, data_dir(folder_name))
    moves = allocations.node_moves(nodes)
    groups: dict[int, list[int]] = {}
    for r in moves.collect():
        groups.setdefault(r["region_id"], []).append(r["duration"])
    got = approx.approx_reallocation_percentiles(moves).collect()
    assert {r["region_id"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["region_id"]])
        for col, p in zip(("median", "pctil80", "pctil95"), (0.5, 0.8, 0.95)):
            assert _rank_ok(r[col], values, p)
        assert r["median"] <= r["pctil80"] <= r["pctil95"]


def test_approx_distinct_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    nodes, regions = tables.customer_nodes(spark, folder), tables.regions(spark, folder)
    exact = dict(allocations.customers_per_region(nodes, regions).collect())
    got = dict(approx.approx_customers_per_region(nodes, regions).collect())
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= math.ceil(0.05 * n)

    txns = tables.customer_transactions(spark, folder)
    from bankflow.operators import activity

    exact_m = {r[0]: r[2] for r in activity.monthly_active_customers(activity.monthly_activity(txns)).collect()}
    got_m = {r[0]: r[2] for r in approx.approx_monthly_active_customers(txns).collect()}
    assert set(got_m) == set(exact_m)
    for m, n in exact_m.items():
        assert abs(got_m[m] - n) <= math.ceil(0.05 * n)


def test_approx_balance_quantiles(spark):
    txns = tables.customer_transactions(spark, data_dir("odd"))
    groups: dict = {}
    for r in balances.monthly_closing_balance(txns).where(F.col("closing_balance").isNotNull()).collect():
        groups.setdefault(r["month_end"], []).append(r["closing_balance"])
    for r in approx.approx_balance_quantiles(txns).collect():
        values = sorted(groups[r["month_end"]])
        assert r["n_customers"] == len(values)
        for col, p in zip(("q25", "q50", "q75", "q99"), (0.25, 0.5, 0.75, 0.99)):
            assert _rank_ok(r[col], values, p)


def _stays(rows):
    return [(c, reg, node, dt.date(2020, 1, 1) + dt.timedelta(days=d), None) for c, reg, node, d in rows]


def test_steady_state_matches_power_iteration(spark):
    # Region 1: moves 1->2, 2->1, 2->3, 3->1 across a few customers. Region 2
    # has two closed cycles, 1<->2 and 3<->4, so its shares are not unique.
    rows = _stays(
        [
            (1, 1, 1, 0), (1, 1, 2, 5), (1, 1, 1, 9), (1, 1, 2, 12),
            (2, 1, 2, 0), (2, 1, 3, 4), (2, 1, 1, 8),
            (3, 1, 1, 0), (3, 1, 2, 3), (3, 1, 3, 6),
            (4, 2, 1, 0), (4, 2, 2, 3), (4, 2, 1, 6),
            (5, 2, 3, 0), (5, 2, 4, 3), (5, 2, 3, 6),
        ]
    )
    nodes = spark.createDataFrame(rows, schemas.CUSTOMER_NODES)
    got = {(r[0], r[1]): r[2] for r in markov.node_move_steady_state(nodes).collect()}
    # Brute force: region 1's transition counts, then power iteration.
    counts = {(1, 2): 3, (2, 1): 1, (2, 3): 2, (3, 1): 1}
    ids = [1, 2, 3]
    p = np.zeros((3, 3))
    for (a, b), n in counts.items():
        p[ids.index(a), ids.index(b)] = n
    p = p / p.sum(axis=1, keepdims=True)
    v = np.ones(3) / 3
    for _ in range(10_000):
        v = v @ p
    assert {k[0] for k in got} == {1}
    for i, node in enumerate(ids):
        assert got[(1, node)] == pytest.approx(v[i], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_balance_drop_classifier_beats_simple_guesses_on_held_out_month(spark):
    txns = tables.customer_transactions(spark, data_dir("sf0.01"))
    series = models.monthly_series(txns).cache()
    model = models.fit_balance_drop_model(series, 4, 2)
    held_out = model.transform(models.window_features(series, 3).where(F.col("next_negative").isNotNull()))
    rows = held_out.select("next_negative", "prediction").collect()
    accuracy = sum(r[0] == r[1] for r in rows) / len(rows)
    base_rate = sum(r[0] for r in rows) / len(rows)
    assert accuracy > max(base_rate, 1 - base_rate)
    scored = models.balance_drop_classifier(txns)
    assert scored.count() == series.count()


def test_net_flow_forecast_recovers_linear_trends(spark):
    # Made-up ledger for the test: each customer's monthly flow follows a + b * month.
    rows = []
    for c in range(1, 41):
        a, b = 10 * c - 150, (c % 7) - 3
        for m, day in enumerate([dt.date(2020, 1, 15), dt.date(2020, 2, 15), dt.date(2020, 3, 15), dt.date(2020, 4, 15)]):
            flow = a + b * m
            rows.append((c, day, "deposit" if flow >= 0 else "withdrawal", abs(flow)))
            rows.append((c, day, "deposit", 1000))
            rows.append((c, day, "purchase", 1000))
    txns = spark.createDataFrame(rows, schemas.CUSTOMER_TRANSACTIONS)
    nodes = spark.createDataFrame([(c, 1 + c % 2, 1, dt.date(2020, 1, 1), None) for c in range(1, 41)], schemas.CUSTOMER_NODES)
    got = {r["customer_id"]: r for r in models.net_flow_forecast(txns, nodes).collect()}
    assert len(got) == 40
    for c, r in got.items():
        a, b = 10 * c - 150, (c % 7) - 3
        assert r["forecast_net_flow"] == pytest.approx(a + 4 * b, abs=1e-3)
        assert r["month_end"] == dt.date(2020, 5, 31)
    totals = {}
    for r in got.values():
        totals[r["region_id"]] = totals.get(r["region_id"], 0.0) + r["forecast_net_flow"]
    for r in got.values():
        assert r["region_forecast_net_flow"] == pytest.approx(totals[r["region_id"]], abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_net_flow_forecast_beats_zero_on_held_out_month(spark, folder):
    series = models.monthly_series(tables.customer_transactions(spark, data_dir(folder)))
    april = models.window_features(series, 3)
    forecast = models.fit_net_flow_model(series, 4, 2).forecast(april)
    rows = forecast.join(april.select("customer_id", "next_net_flow"), "customer_id").toPandas()
    error, of_zero = (rows.next_net_flow - rows.forecast_net_flow).abs(), rows.next_net_flow.abs()
    assert error.mean() < of_zero.mean() and error.median() < of_zero.median()


def test_classifier_evaluation_counts_match_a_python_tally(spark):
    txns = tables.customer_transactions(spark, data_dir("sf0.01"))
    got = models.balance_drop_classifier_evaluation(txns).collect()
    assert [r["month_end"] for r in got] == [dt.date(2020, 4, 30)]
    row = got[0]
    series = models.monthly_series(txns)
    model = models.fit_balance_drop_model(series, 4, 2)
    held_out = model.transform(models.window_features(series, 3).where(F.col("next_negative").isNotNull()))
    pairs = [(r[0] == 1.0, r[1] == 1.0) for r in held_out.select("next_negative", "prediction").collect()]
    n = len(pairs)
    pos = sum(a for a, _ in pairs)
    pred = sum(p for _, p in pairs)
    tp = sum(a and p for a, p in pairs)
    assert (row["customers"], row["actual_negative"], row["predicted_negative"], row["true_positive"]) == (n, pos, pred, tp)
    assert row["precision"] == pytest.approx(tp / pred)
    assert row["recall"] == pytest.approx(tp / pos)
    assert row["accuracy"] == pytest.approx(sum(a == p for a, p in pairs) / n)
    assert row["accuracy"] >= row["unchanged_accuracy"] > row["majority_accuracy"]
    assert row["majority_accuracy"] == pytest.approx(max(pos, n - pos) / n)
