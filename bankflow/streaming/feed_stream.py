"""Structured Streaming ingestion of the change feeds.

Each feed is captured by one checkpointed streaming query into an
append-only version log (the Parquet file sink with its commit log, which
gives exactly-once output: a restarted query resumes from its checkpoint and
never writes a batch twice). Results are then derived from the log with a
latest-wins compaction (`max_by` per key), i.e. an upsert resolved on read.

Why not keep the current version in streaming state: the set of event ids
grows with the ledger, and a correction may arrive at any time, so a
watermark cannot bound that state. The log grows only by what arrives, and
the compaction depends only on the set of versions, so arrival order, batch
boundaries, lateness and restarts cannot change any result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bankflow.sources import publish


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over a Parquet table with a declared schema.

    `path` is a folder of arriving files, or a single file, in which case its
    folder is watched for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if publish.is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def capture(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: int | None = None,
) -> str:
    """Append everything new in the source to the version log; return the log folder.

    Runs the capture query with an available-now trigger: it processes what
    has arrived since the last checkpoint, in as many micro-batches as the
    rate limit needs, and stops.
    """
    log_dir = f"{work_dir.rstrip('/')}/log"
    checkpoint = f"{work_dir.rstrip('/')}/_checkpoint"
    query = (
        stream_source(spark, source_path, schema, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(log_dir)
    )
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"capture of {source_path} did not finish in {timeout_seconds}s")
    return log_dir


def captured(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """The committed versions in a log (the sink's commit log filters out partial files)."""
    if not publish.path_exists(spark, log_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_dir)
