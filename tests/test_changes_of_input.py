"""Reruns after the data changed, long ledgers and very rare moves, on made-up rows."""

import datetime as dt
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from bankflow.operators import balances, markov
from bankflow.plans import jobs
from tests.conftest import data_dir

TXNS = "customer_id bigint, txn_date date, txn_type string, txn_amount bigint"


def test_reruns_see_changed_tables(spark, tmp_path):
    folder = tmp_path / "bank"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    for name, run in (
        ("customer_nodes", lambda: {r.result_name: r.row_count for r in jobs.run_all_analyses(spark, str(folder)).collect()}["allocation_history"]),
        ("txn_feed", lambda: jobs.ingest_txn_feed(spark, str(folder)).count()),
    ):
        before = run()
        assert run() == before
        path = folder / f"{name}.parquet"
        pq.write_table(pq.read_table(path).slice(0, 100), path)
        assert 0 < run() <= 100 < before


def test_balances_over_thirty_months(spark):
    rows = [
        (1, dt.date(2019, 3, 5), "deposit", 100),
        (1, dt.date(2019, 3, 9), "purchase", 30),
        (1, dt.date(2021, 8, 1), "withdrawal", 90),
        (2, dt.date(2020, 1, 1), "deposit", None),
        (2, dt.date(2020, 2, 1), "deposit", 7),
        (3, None, "deposit", 5),
        (None, dt.date(2019, 4, 1), "deposit", 1),
    ]
    found = balances.closing_balance_full_range(spark.createDataFrame(rows, TXNS)).toPandas()
    assert len(found) == 4 * 30 and found.month_end.nunique() == 30
    by_key = {(None if pd.isna(c) else int(c), m): (f, None if pd.isna(b) else int(b)) for c, m, f, b in found.itertuples(index=False)}
    assert by_key[1, dt.date(2019, 3, 31)] == (70, 70)
    assert by_key[1, dt.date(2021, 7, 31)] == (0, 70)
    assert by_key[1, dt.date(2021, 8, 31)] == (-90, -20)
    assert by_key[2, dt.date(2019, 12, 31)] == (0, None)
    assert by_key[2, dt.date(2020, 2, 29)] == by_key[2, dt.date(2020, 2, 29)] == (7, 7)
    assert by_key[3, dt.date(2021, 8, 31)] == (0, None)
    assert by_key[None, dt.date(2021, 8, 31)] == (0, 1)


def test_a_very_rare_link_joins_two_pairs_of_nodes():
    often, rare = 10**11, 1
    moves = [(1, 2, often), (2, 1, often), (3, 4, often), (4, 3, often), (2, 3, rare), (3, 2, rare)]
    counts = pd.DataFrame([(9, *m) for m in moves], columns=["region_id", "from_node", "to_node", "transitions"])
    assert markov.stationary_shares(counts)["share"].tolist() == pytest.approx([0.25] * 4)
    assert markov.stationary_shares(counts[counts.transitions > 1]).empty
    one_way = counts[(counts.from_node != 3) | (counts.to_node != 2)]
    assert markov.stationary_shares(one_way)["share"].tolist() == pytest.approx([0, 0, 0.5, 0.5])
