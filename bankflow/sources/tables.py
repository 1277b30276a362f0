"""Readers for the bank tables stored as Parquet, one dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bankflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a data folder (`<dir>/<name>.parquet`)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a table and check it against its declared schema.

    The stored schema comes from the Parquet footers; a missing column or a
    different type raises SchemaMismatch. Only the declared columns are
    selected, so later projections prune the scan further.
    """
    declared = schema if schema is not None else schemas.TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    schemas.check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regions")


def customer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_nodes")


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed")


def node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_changes")
