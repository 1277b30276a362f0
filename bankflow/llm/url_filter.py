"""URL filter: host and path rules first, a character n-gram classifier for the rest."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.columns import packed, unpacked

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
GRAM_SIZES = (3, 4, 5)
HASHED_FEATURES = 1 << 14
#: Most labelled URLs that the classifier is fitted on.
MAX_TRAINING_URLS = 20_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def with_url_parts(urls: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path of `url`; both are empty without a `://`."""
    text = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(text, URL_PARTS, 1)
    return urls.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(text, URL_PARTS, 2),
        }
    )


def _fits(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)


def with_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest rule that fits host and path, and its verdict (null without one)."""
    longest_first = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    none = F.lit(None).cast("string")
    return urls.withColumns(
        {
            "rule": F.coalesce(*[F.when(_fits(r), r.host + r.path) for r in longest_first], none),
            "rule_verdict": F.coalesce(*[F.when(_fits(r), r.verdict) for r in longest_first], none),
        }
    )


def _grams(part: str, size: int) -> Column:
    """Character n-grams of a URL part, marked with its name and its ends."""
    text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    # Looking ahead from every character finds n-grams that overlap, in one pass over the text.
    found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
    return F.transform(F.when(F.length(text) < size, F.array(text)).otherwise(found), lambda gram: F.concat(F.lit(f"{part}:"), gram))


def with_grams(urls: DataFrame) -> DataFrame:
    """Add `grams`, the n-grams of host and path."""
    return urls.withColumn("grams", F.concat(*[_grams(part, n) for part in ("host", "path") for n in GRAM_SIZES]))


def fit_url_classifier(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> PipelineModel:
    """Logistic regression on hashed n-grams, from rows of (host, path, blocked 0/1).

    Fits on at most `max_urls` distinct URLs, picked by hash.
    """
    distinct = labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked")).distinct()
    sample = distinct.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_urls)
    hashing = HashingTF(inputCol="grams", outputCol="gram_counts", numFeatures=HASHED_FEATURES, binary=True)
    regression = LogisticRegression(
        featuresCol="gram_counts",
        labelCol="blocked",
        probabilityCol="block_probability",
        regParam=1e-3,
        maxIter=40,
        standardization=False,
    )
    model = regression.fit(hashing.transform(with_grams(sample)).select("gram_counts", "blocked"))
    return PipelineModel([hashing, model])


def filter_urls(
    urls: DataFrame,
    rules: Sequence[Rule] = RULES,
    labelled: DataFrame | None = None,
    url: str = "url",
    max_training_urls: int = MAX_TRAINING_URLS,
) -> DataFrame:
    """Judge every URL: host, path, rule, verdict (allow or block) and block_score.

    The longest rule that fits decides; other URLs get the classifier's
    verdict. It learns from `labelled` (url, blocked 0/1), or, without such a
    table, from the URLs that the rules decide. If those hold one verdict
    only, it is the verdict of all others; if there are none, all others are
    allowed with a score of 0. Null URLs and URLs without `://` have an empty
    host and path and are judged like any other. Columns of the input named
    like an output are replaced.
    """
    judged = with_rule(with_url_parts(packed(urls, url=url)), rules)
    if labelled is None:
        examples = judged.where("rule is not null").withColumn("blocked", F.expr("int(rule_verdict = 'block')"))
    else:
        examples = with_url_parts(labelled.where("blocked is not null").select("url", "blocked"))
    kinds = examples.agg(F.min("blocked"), F.max("blocked")).first()
    if kinds[0] == kinds[1]:
        scored = judged.withColumn("block_score", F.lit(float(kinds[0] or 0)))
    else:
        model = fit_url_classifier(examples, max_training_urls)
        scored = model.transform(with_grams(judged)).withColumn(
            "block_score", vector_to_array("block_probability")[1]
        )
    by_score = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    verdict = F.coalesce("rule_verdict", by_score)
    return unpacked(scored.withColumn("verdict", verdict), "host", "path", "rule", "verdict", "block_score")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).drop("url")
