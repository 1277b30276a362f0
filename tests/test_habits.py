"""Recurring payments, spending shifts, survival of stays and intervals, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest

from bankflow import schemas
from bankflow.operators import activity, allocations, intervals, timeline
from bankflow.plans import jobs
from bankflow.sources import tables
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)
NEW_YEAR = dt.date(2020, 1, 1)


def ledger(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_TRANSACTIONS)


def test_unfinished_stays_count_as_at_risk(spark):
    # Stays of 10, 20 and 30 days ended; one has lasted 20 days, one 25, both still running on day 40.
    as_of = NEW_YEAR + 39 * DAY
    rows = [(1, 1, 1, NEW_YEAR, NEW_YEAR + 9 * DAY), (2, 1, 1, NEW_YEAR, NEW_YEAR + 19 * DAY), (3, 1, 1, NEW_YEAR, NEW_YEAR + 29 * DAY)]
    rows += [(4, 1, 2, NEW_YEAR + 20 * DAY, None), (5, 1, 2, NEW_YEAR + 15 * DAY, dt.date(9999, 12, 31)), (6, 1, 2, as_of + DAY, None)]
    curve = timeline.node_survival_curve(timeline.allocation_timeline(spark.createDataFrame(rows, schemas.CUSTOMER_NODES)), as_of)
    found = [(r.days, r.at_risk, r.ended, round(r.share_staying, 6)) for r in curve.orderBy("days").collect()]
    assert found == [(10, 5, 1, 0.8), (20, 4, 1, 0.6), (30, 1, 1, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_intervals_leave_out_as_much_as_they_say(spark, folder):
    found = {r.average_name: r for r in jobs.study_average_intervals(spark, data_dir(folder)).collect()}
    moves = allocations.node_moves(tables.customer_nodes(spark, data_dir(folder))).toPandas().groupby("customer_id").duration.agg(["sum", "count"]).to_numpy(float)
    deposits = activity.customer_deposit_totals(tables.customer_transactions(spark, data_dir(folder))).toPandas()
    counts, totals = deposits.count_deposit.to_numpy(float), deposits.total_amt.fillna(0).to_numpy(float)
    rng = np.random.default_rng(11)
    for name, top, bottom in (
        ("average_to_change_node", moves[:, 0], moves[:, 1]), ("avg_count_deposit", counts, np.ones(len(counts))), ("avg_deposit", totals, counts),
    ):
        n = len(top)
        drawn = np.empty(8_000)
        for i in range(len(drawn)):  # whole redraws, each with as many customers as there are
            chosen = rng.integers(0, n, n)
            drawn[i] = top[chosen].sum() / bottom[chosen].sum()
        row = found[name]
        assert row.estimate == pytest.approx(top.sum() / bottom.sum())
        assert 0.015 <= (drawn < row.low).mean() <= 0.035 and 0.015 <= (drawn > row.high).mean() <= 0.035


def test_intervals_of_nothing(spark):
    moves = spark.createDataFrame([], "customer_id bigint, region_id int, duration int")
    deposits = spark.createDataFrame([], "customer_id bigint, count_deposit bigint, total_amt bigint")
    rows = intervals.study_average_intervals(moves, deposits).collect()
    assert len(rows) == 3 and all((r.estimate, r.low, r.high) == (None, None, None) for r in rows)
