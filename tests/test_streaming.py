"""Feed ingestion: the stream survives restarts and arbitrary batching.

The feed is split into several files that arrive in two waves, with a
restart in between; the final results must equal the reference SQL over the
whole feed.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from bankflow import schemas
from bankflow.operators import allocations, changes, feed
from bankflow.reference_sql import reference_sql
from bankflow.sources import tables
from bankflow.streaming import feed_stream
from tests.conftest import assert_same_rows, data_dir, duck_for


def _split_files(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    # A reversed, interleaved order so arrival order differs from received_at order.
    step = max(1, table.num_rows // parts + 1)
    paths = []
    for i in range(parts):
        idx = list(range(table.num_rows - 1 - i, -1, -parts))[: step * parts]
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged_feed():
    """Feed files split in five, written outside the watched folder."""
    staging = tempfile.mkdtemp(prefix="run-")
    return _split_files(os.path.join(data_dir("odd"), "txn_feed.parquet"), staging, 5)


def _arrive(paths, watched):
    for p in paths:
        os.link(p, os.path.join(watched, os.path.basename(p)))


def test_restart_neither_loses_nor_repeats(spark, staged_feed):
    watched = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    _arrive(staged_feed[:2], watched)
    log = feed_stream.capture(spark, watched, schemas.TXN_FEED, work, max_files_per_trigger=1)
    first = feed_stream.captured(spark, log, schemas.TXN_FEED).count()
    log = feed_stream.capture(spark, watched, schemas.TXN_FEED, work, max_files_per_trigger=1)
    assert feed_stream.captured(spark, log, schemas.TXN_FEED).count() == first
    _arrive(staged_feed[2:], watched)
    log = feed_stream.capture(spark, watched, schemas.TXN_FEED, work, max_files_per_trigger=2)
    versions = feed_stream.captured(spark, log, schemas.TXN_FEED)
    total = sum(pq.read_metadata(p).num_rows for p in staged_feed)
    assert versions.count() == total

    con = duck_for(data_dir("odd"))
    current = feed.latest_versions(feed.normalise_feed(versions), feed.LEDGER_COLUMNS)
    assert_same_rows(feed.stream_type_summary(current), con, reference_sql("stream_txn_type_summary"))
    ledger, _ = feed.feed_ledger(versions)
    assert_same_rows(ledger, con, reference_sql("ingest_txn_feed"))


def test_invalid_latest_version_replaces_a_valid_one(spark):
    import datetime as dt

    t0 = dt.datetime(2020, 2, 1, 9, 0, 0)
    t1 = dt.datetime(2020, 2, 3, 9, 0, 0)
    rows = [
        (1, 10, dt.date(2020, 1, 30), "deposit", 50, "atm", t0, None),
        (1, 10, dt.date(2020, 1, 30), "deposit", 50, "atm", t0, None),
        (1, 10, dt.date(2020, 1, 30), "deposit", -50, "atm", t1, "correction"),
        (2, 10, dt.date(2020, 1, 30), " Purchase ", 20, "card", t0, None),
    ]
    versions = spark.createDataFrame(rows, schemas.TXN_FEED)
    ledger, quarantine = feed.feed_ledger(versions)
    assert [(r["event_id"], r["txn_type"]) for r in ledger.collect()] == [(2, "purchase")]
    assert [(r["event_id"], r["reason"]) for r in quarantine.collect()] == [(1, "non_positive_amount")]


def test_node_change_stream(spark):
    watched = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    staged = _split_files(os.path.join(data_dir("odd"), "node_changes.parquet"), tempfile.mkdtemp(prefix="run-"), 3)
    _arrive(staged[:1], watched)
    feed_stream.capture(spark, watched, schemas.NODE_CHANGES, work)
    _arrive(staged[1:], watched)
    log = feed_stream.capture(spark, watched, schemas.NODE_CHANGES, work)
    captured = feed_stream.captured(spark, log, schemas.NODE_CHANGES)
    con = duck_for(data_dir("odd"))
    current = changes.current_stays_from_changes(captured)
    assert_same_rows(current, con, reference_sql("stream_current_allocation"))
    nodes = tables.customer_nodes(spark, data_dir("odd"))
    occupancy = allocations.node_monthly_occupancy(changes.merge_node_changes(nodes, captured))
    assert_same_rows(occupancy, con, reference_sql("stream_node_occupancy"))
