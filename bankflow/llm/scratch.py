"""Written intermediate tables in the session's shared folder.

A written table cuts the lineage and survives the loss of executors. Its files
go below the folder named by `spark.checkpoint.dir` and are deleted when the
session that made them ends, or earlier between the stages of a pipeline.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.session import shared_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Folders that this run made, and those of them that the last pipeline stage left.
_made: list[str] = []
_left: list[str] = []


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder (not yet created), deleted with the session."""
    path = f"{shared_dir(spark)}/bankflow-llm/{name}-{uuid.uuid4().hex}"
    fs, folder = _file_system(spark, path)
    fs.deleteOnExit(folder)
    _made.append(path)
    return path


def pipeline_stage(work: Stage) -> Stage:
    """Have a stage first delete the intermediate tables of the stage before it.

    They stay if `docs` still reads them, because the result before wasn't
    written and read again.
    """

    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        read = docs.inputFiles()
        for path in [p for p in _left if not any(p.rpartition("/")[2] in file for file in read)]:
            fs, folder = _file_system(spark, path)
            fs.delete(folder, True)
            _left.remove(path)
        before = len(_made)
        result = work(spark, docs, data_dir)
        _left.extend(_made[before:])
        return result

    return stage


def save(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder and return the written table."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame) -> DataFrame:
    """`df` as a written table (row_id, row): every row gets a key of its own, whatever ids it holds."""
    return save(df.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "numbered-rows")
