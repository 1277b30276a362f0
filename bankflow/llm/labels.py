"""Joining a label table to documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One document in so many is kept out of training.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the documents kept out of training, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """(doc_id, label) of the labelled documents that training may use."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    return known.where(~held_out(F.col("doc_id")))
