"""Load jobs: read a raw export with its declared schema, quarantine bad rows,
and publish the clean table for the analyses.

Valid and quarantined rows are produced by one scan and one write: the output
version is partitioned by `status`, and the clean table and the quarantine
table are its two partitions. They are published together, atomically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow import schemas
from bankflow.sources import publish, tables

VALID = "valid"
QUARANTINE = "quarantine"


class InvalidDimension(ValueError):
    """A dimension table breaks its key rule; nothing was published."""


@dataclass(frozen=True)
class LoadResult:
    """The clean table and its quarantine, both read back from the written files."""

    valid: DataFrame
    quarantine: DataFrame
    version_dir: str


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose predicate is true, else NULL."""
    expr = F.lit(None).cast("string")
    for name, predicate in reversed(rules):
        expr = F.when(predicate, F.lit(name)).otherwise(expr)
    return expr


def customer_nodes_rules() -> list[tuple[str, Column]]:
    """Structural rules for a stay, in the order they are reported."""
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_region_id", F.col("region_id").isNull()),
        ("null_node_id", F.col("node_id").isNull()),
        ("null_start_date", F.col("start_date").isNull()),
        (
            "end_before_start",
            F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date")),
        ),
    ]


def customer_transactions_rules() -> list[tuple[str, Column]]:
    """Completeness rules for a ledger row: the first NULL column is reported."""
    return [
        (f"null_{c}", F.col(c).isNull())
        for c in ("customer_id", "txn_date", "txn_type", "txn_amount")
    ]


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add `reason` (first failing rule) and `status` (valid or quarantine)."""
    reason = first_failure(rules)
    return df.select(
        "*",
        reason.alias("reason"),
    ).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    )


def read_part(spark: SparkSession, version_dir: str, status: str, schema: T.StructType) -> DataFrame:
    """Rows of one status of a table written in parts by status."""
    part = f"{version_dir}/status={status}"
    if publish.path_exists(spark, part):
        return spark.read.schema(schema).parquet(part)
    return spark.createDataFrame([], schema)


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    table: str,
    rules: list[tuple[str, Column]],
    out_dir: str,
) -> LoadResult:
    """Read `table` strictly, split by `rules`, publish both parts as one version."""
    declared = schemas.TABLES[table]
    raw = tables.read_table(spark, data_dir, table)
    labelled = split_valid(raw, rules)
    version_dir = publish.publish(labelled, f"{out_dir.rstrip('/')}/{table}", partition_by=["status"])
    quarantine_schema = T.StructType(declared.fields + [T.StructField("reason", T.StringType())])
    valid = read_part(spark, version_dir, VALID, quarantine_schema).select(*declared.fieldNames())
    quarantine = read_part(spark, version_dir, QUARANTINE, quarantine_schema)
    return LoadResult(valid=valid, quarantine=quarantine, version_dir=version_dir)


def load_customer_nodes(spark: SparkSession, data_dir: str, out_dir: str) -> LoadResult:
    """Publish the valid stays and quarantine structurally invalid ones."""
    return load_with_quarantine(spark, data_dir, "customer_nodes", customer_nodes_rules(), out_dir)


def load_customer_transactions(spark: SparkSession, data_dir: str, out_dir: str) -> LoadResult:
    """Publish the complete ledger rows and quarantine rows with a NULL column."""
    return load_with_quarantine(
        spark, data_dir, "customer_transactions", customer_transactions_rules(), out_dir
    )


def regions_key_violations(regions: DataFrame) -> DataFrame:
    """Region ids that are NULL or occur more than once."""
    return regions.groupBy("region_id").count().where(
        F.col("region_id").isNull() | (F.col("count") > 1)
    )


def load_regions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Check the regions key and publish the table unchanged.

    region_name keeps its case, blanks and Unicode exactly as stored. On a
    NULL or repeated region_id the job raises and publishes nothing. The
    dimension is fixed-size, so the key check is a cheap action.
    """
    raw = tables.read_table(spark, data_dir, "regions")
    bad = regions_key_violations(raw).limit(5).collect()
    if bad:
        ids = ", ".join(str(r["region_id"]) for r in bad)
        raise InvalidDimension(f"regions: NULL or repeated region_id ({ids})")
    version_dir = publish.publish(raw, f"{out_dir.rstrip('/')}/regions")
    return spark.read.schema(schemas.REGIONS).parquet(version_dir)
