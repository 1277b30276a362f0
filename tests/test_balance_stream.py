"""Balances, closed months and alerts kept by the feed, after each batch and across restarts."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankflow import schemas
from bankflow.reference_sql import reference_sql
from bankflow.streaming import balance_stream as bs
from tests.conftest import assert_same_rows, data_dir


def _waves(order: str) -> list[pa.Table]:
    """The feed in four parts: by time of receipt, or each part with rows of all times."""
    feed = pq.read_table(os.path.join(data_dir("odd"), "txn_feed.parquet")).sort_by("received_at")
    if order == "in order":
        cuts = [len(feed) * i // 4 for i in range(5)]
        return [feed.slice(low, high - low) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    return [feed.take(list(range(len(feed) - 1 - i, -1, -4))) for i in (2, 0, 3, 1)]


def _duck(parts: list[pa.Table], folder: str) -> duckdb.DuckDBPyConnection:
    path = os.path.join(folder, f"arrived-{len(parts)}.parquet")
    pq.write_table(pa.concat_tables(parts), path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_feed AS SELECT * FROM read_parquet('{path}')")
    return con


def _repeat_last_batch(checkpoint: str) -> None:
    """Leave the checkpoint as a stop between writing a batch and noting its end would."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("order", ["in order", "mixed up"])
def test_results_hold_after_each_batch(spark, order):
    watched, work, apart = (tempfile.mkdtemp(prefix="run-") for _ in range(3))
    waves, closed_before = _waves(order), set()
    for i, wave in enumerate(waves):
        pq.write_table(wave, os.path.join(watched, f"part-{i}.parquet"))
        if i == 2:
            for name in ("_changes_checkpoint", "_balances_checkpoint"):
                _repeat_last_batch(f"{work}/{name}")
        changes = bs.follow_feed(spark, watched, schemas.TXN_FEED, work)
        balances = bs.update_balances(spark, work)
        con = _duck(waves[: i + 1], apart)
        assert_same_rows(bs.current_balances(balances), con, reference_sql("stream_customer_balances"))
        last = balances.agg({"batch": "max"}).first()[0]
        written = {r.customer_id for r in balances.where(f"batch = {last}").collect()}
        assert written == {r.customer_id for r in changes.where(f"counts = 'all' and batch = {last}").collect()}

        closed = bs.close_months(spark, work)
        assert_same_rows(bs.monthly_net_flow(changes, closed), con, reference_sql("stream_monthly_net_flow"))
        times_written = closed.select("month_end", "batch").distinct().groupBy("month_end").count().collect()
        now_closed = {r.month_end for r in times_written}
        assert closed_before <= now_closed
        if order == "in order":
            assert all(r["count"] == 1 for r in times_written)
        closed_before = now_closed

        alerts = bs.raise_alerts(spark, work)
        assert_same_rows(bs.standing_alerts(alerts), con, reference_sql("stream_overdraft_alerts"))
        assert bs.raise_alerts(spark, work).count() == alerts.count()
        if order == "in order":
            assert alerts.where("raised != 1").count() == 0
        con.close()
    assert closed_before
