"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all rows of `docs` and
returns its result; `run` writes it and hands the written table to the next.
All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankflow.llm.labels import training_labels
from bankflow.llm.mixing import mixed_documents
from bankflow.llm.ngram_join import keep_one_of_each
from bankflow.llm.packing import pack_documents
from bankflow.llm.scratch import pipeline_stage, save
from bankflow.llm.secrets import mask_secrets
from bankflow.llm.toxicity import drop_toxic


@pipeline_stage
def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return drop_toxic(docs, training_labels(spark, data_dir, "toxic"))


@pipeline_stage
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each(docs)


@pipeline_stage
def mask_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return mask_secrets(docs)


@pipeline_stage
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in its order."""
    return mixed_documents(docs)


@pipeline_stage
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token ids, placed in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", mask_found_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), "stage")
    return docs
