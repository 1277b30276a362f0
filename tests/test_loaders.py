"""Load jobs: strict schemas, quarantine with the first failing rule, atomic publish."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.plans import jobs
from bankflow.sources import loaders, publish, tables
from tests.conftest import data_dir, duck_for


def _tmp():
    return tempfile.mkdtemp(prefix="run-")


def test_schema_mismatch_fails(spark):
    folder = _tmp()
    bad = spark.createDataFrame([(1, "North")], "region_id long, region_name string")
    bad.write.parquet(os.path.join(folder, "regions.parquet"))
    with pytest.raises(schemas.SchemaMismatch):
        tables.regions(spark, folder)


def test_missing_column_fails(spark):
    folder = _tmp()
    spark.createDataFrame([(1,)], "region_id int").write.parquet(os.path.join(folder, "regions.parquet"))
    with pytest.raises(schemas.SchemaMismatch):
        tables.regions(spark, folder)


@pytest.mark.parametrize("rows", [[(1, "A"), (1, "B")], [(None, "A"), (2, "B")]])
def test_regions_key_violation_publishes_nothing(spark, rows):
    folder, out = _tmp(), _tmp()
    spark.createDataFrame(rows, schemas.REGIONS).write.parquet(os.path.join(folder, "regions.parquet"))
    with pytest.raises(loaders.InvalidDimension):
        loaders.load_regions(spark, folder, out)
    assert publish.latest_version(spark, os.path.join(out, "regions")) is None


def test_regions_kept_exactly(spark):
    out = _tmp()
    got = loaders.load_regions(spark, data_dir("sf0.01"), out)
    names = sorted(r["region_name"] for r in got.collect())
    assert "  Greymarch " in names and "Höhenland" in names


def test_rerun_replaces_the_published_version(spark):
    out = _tmp()
    first = loaders.load_regions(spark, data_dir("sf0.01"), out).count()
    second = loaders.load_regions(spark, data_dir("sf0.01"), out).count()
    assert first == second == 8
    assert publish.read_latest(spark, os.path.join(out, "regions")).count() == 8


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_customer_nodes_quarantine(spark, folder_name):
    folder, out = data_dir(folder_name), _tmp()
    result = loaders.load_customer_nodes(spark, folder, out)
    con = duck_for(folder)
    expected = dict(
        con.execute(
            """SELECT CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                           WHEN region_id IS NULL THEN 'null_region_id'
                           WHEN node_id IS NULL THEN 'null_node_id'
                           WHEN start_date IS NULL THEN 'null_start_date'
                           WHEN end_date < start_date THEN 'end_before_start' END AS reason, count(*)
               FROM customer_nodes GROUP BY 1"""
        ).fetchall()
    )
    got = dict(result.quarantine.groupBy("reason").count().collect())
    assert got == {k: v for k, v in expected.items() if k is not None}
    assert result.valid.count() == expected.get(None, 0)
    assert result.valid.columns == schemas.CUSTOMER_NODES.fieldNames()


def test_customer_transactions_quarantine_every_row_once(spark):
    folder, out = data_dir("odd"), _tmp()
    result = loaders.load_customer_transactions(spark, folder, out)
    total = tables.customer_transactions(spark, folder).count()
    assert result.valid.count() + result.quarantine.count() == total
    assert result.valid.where(
        F.col("txn_date").isNull() | F.col("txn_type").isNull() | F.col("txn_amount").isNull()
    ).count() == 0
    reasons = {r["reason"] for r in result.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_customer_id", "null_txn_date", "null_txn_type", "null_txn_amount"}
    # Type text is kept as stored, so variants survive the load.
    assert result.valid.where(F.col("txn_type") == "Deposit").count() > 0


def test_both_tables_change_together_or_not_at_all(spark):
    releases = f"{_tmp()}/releases"
    rows = spark.createDataFrame([(1, "valid"), (2, "quarantine")], "id int, status string")
    first = publish.publish_together({"ledger": rows, "allocations": rows}, releases, "status")
    assert publish.latest_release(spark, releases) == first
    broken = rows.withColumn("id", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        publish.publish_together({"ledger": rows, "allocations": broken}, releases, "status")
    assert publish.latest_release(spark, releases) == first
    second = publish.publish_together({"ledger": rows.limit(1), "allocations": rows.limit(1)}, releases, "status")
    assert publish.latest_release(spark, releases) == second
    assert [spark.read.parquet(f"{second}/{t}").count() for t in ("ledger", "allocations")] == [1, 1]


def test_merge_replaces_the_published_allocations(spark):
    folder, schema = _tmp(), schemas.NODE_CHANGES
    nodes = tables.customer_nodes(spark, data_dir("odd"))
    changes = tables.node_changes(spark, data_dir("odd"))
    nodes.write.parquet(f"{folder}/customer_nodes.parquet")
    changes.write.parquet(f"{folder}/node_changes.parquet")
    jobs.load_customer_nodes(spark, folder)
    merged = jobs.merge_node_changes(spark, folder)
    table = publish.read_latest(spark, f"{jobs.work_dir(spark, folder, 'tables')}/customer_nodes")
    assert sorted(map(str, table.select(*merged.columns).collect())) == sorted(map(str, merged.collect()))
    # Merged once more, now from its own result
    again = _tmp()
    merged.write.parquet(f"{again}/customer_nodes.parquet")
    spark.createDataFrame(changes.collect(), schema).write.parquet(f"{again}/node_changes.parquet")
    assert sorted(map(str, jobs.merge_node_changes(spark, again).collect())) == sorted(map(str, merged.collect()))


def test_saved_balances_outlast_a_failed_replacement(spark, monkeypatch):
    folder = data_dir("sf0.001")
    before = jobs.closing_balance_history(spark, folder)
    n = before.count()
    monkeypatch.setattr(publish, "publish_and_register", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.balance_study_report(spark, folder)
    assert publish.read_latest(spark, f"{jobs.work_dir(spark, folder, 'tables')}/{jobs.SNAPSHOT_VIEW}").count() == n == before.count()
