"""Atomic publishing of result tables on plain Parquet folders.

A published table is a folder holding one sub-folder per version. A version is
written completely (the Parquet committer adds `_SUCCESS` last) before any
reader can pick it; readers take the newest complete version. Publishing
therefore replaces a table atomically without deleting anything, and a job
stopped half way leaves only an incomplete version that no reader selects.
`drop_replaced` deletes the versions that this run wrote and has replaced since;
pruning those of earlier runs is left to the storage's retention policy.

Tables that belong together are published as one release: a folder with a
sub-folder per table that one rename puts in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

#: Version folders that this run wrote, by table folder.
_written: dict[str, list[str]] = {}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def files_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of a table's files; changes when its data does."""
    fs, jpath = _hadoop_fs(spark, path)
    files = fs.listStatus(jpath) if fs.exists(jpath) else []
    return ";".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if there is no such folder."""
    fs, jpath = _hadoop_fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Parquet write into `folder` finished (its marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def _new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest complete version folder of a published table, or None."""
    fs, jpath = _hadoop_fs(spark, table_dir)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v") and is_complete(spark, f"{table_dir.rstrip('/')}/{name}"):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as a new version of the table at `table_dir`; return its folder."""
    version_dir = f"{table_dir.rstrip('/')}/{_new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _written.setdefault(table_dir.rstrip("/"), []).append(version_dir)
    writer.parquet(version_dir)
    return version_dir


def drop_replaced(spark: SparkSession, table_dir: str) -> None:
    """Delete the stored rows of a table's earlier versions, as far as this run wrote them."""
    versions = _written.get(table_dir.rstrip("/"), [])
    while len(versions) > 1:
        fs, jpath = _hadoop_fs(spark, versions.pop(0))
        fs.delete(jpath, True)


def publish_together(tables: dict[str, DataFrame], release_dir: str, partition_by: str) -> str:
    """Write several tables and publish them at once; return the folder that holds them.

    Readers find the tables of the release before until all are written, also
    if this run fails.
    """
    spark = next(iter(tables.values())).sparkSession
    name = _new_version_name()
    staging, release = f"{release_dir}/_staging/{name}", f"{release_dir}/{name}"
    for table, df in tables.items():
        df.write.partitionBy(partition_by).parquet(f"{staging}/{table}")
    fs, source = _hadoop_fs(spark, staging)
    if not fs.rename(source, _hadoop_fs(spark, release)[1]):
        raise OSError(f"could not publish {release}")
    return release


def latest_release(spark: SparkSession, release_dir: str) -> str | None:
    """Folder of the newest release, or None."""
    names = [name for name in folder_names(spark, release_dir) if name.startswith("v")]
    return f"{release_dir}/{max(names)}" if names else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest complete version of a published table."""
    version_dir = latest_version(spark, table_dir)
    if version_dir is None:
        raise FileNotFoundError(f"no complete version of {table_dir}")
    return spark.read.parquet(version_dir)


def publish_and_register(df: DataFrame, table_dir: str, view_name: str) -> DataFrame:
    """Publish a new version and expose it under a session view name.

    The view reads the written files, so later queries see a fixed snapshot
    and never recompute the lineage that produced it.
    """
    spark = df.sparkSession
    version_dir = publish(df, table_dir)
    snapshot = spark.read.parquet(version_dir)
    snapshot.createOrReplaceTempView(view_name)
    return snapshot


def publish_once(df: DataFrame, result_dir: str) -> bool:
    """Write `df` to `result_dir` unless that result already exists.

    Returns True when it wrote. The rows go to a fresh staging folder next to
    the result first and are renamed into place only after the write
    committed, so `result_dir` is either absent or complete. A stopped attempt
    leaves only its staging folder behind, which no reader looks at.
    """
    spark = df.sparkSession
    if path_exists(spark, result_dir):
        return False
    parent, _, name = result_dir.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _hadoop_fs(spark, staging)
    _, dst = _hadoop_fs(spark, result_dir)
    if not fs.rename(src, dst):
        if path_exists(spark, result_dir):
            return False
        raise OSError(f"could not publish {result_dir}")
    return True
