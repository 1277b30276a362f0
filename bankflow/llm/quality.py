"""Quality classifier: regularised quadratic discriminant on text statistics.

Each class is a normal distribution over transformed statistics of whole texts.
Its covariance is shrunk towards the diagonal of the common one. Scores come
from the difference of the two log densities, through Cholesky factors that
are computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.labels import held_out, training_labels
from bankflow.llm.scratch import save

#: Part of a class covariance that the diagonal of the common covariance replaces.
SHRINKAGE = 0.1
#: Score from which a document counts as good.
GOOD = 0.3
PUNCTUATION = b".,;:!?'\"()-"
DIGITS = b"0123456789"
SPACE = b" \t\n\r\x0b\x0c"
LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256))
SYMBOLS = bytes(sorted(set(range(128)) - set(PUNCTUATION + DIGITS + SPACE + LETTERS)))
STATISTICS = (
    "length", "word_length", "distinct_words", "repeated_neighbours", "most_common_word", "symbols", "punctuation",
    "digits", "capitals", "line_words", "distinct_lines", "single_symbols",
)


def text_statistics(text: str) -> list[float]:
    """Statistics of a whole text, transformed towards normal distributions. Empty texts give zeros throughout."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(data)
    kinds: dict[bytes, int] = {}
    for word in words:
        kinds[word] = kinds.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]

    def without(chars: bytes) -> int:
        return size - len(data.translate(None, chars))

    share = np.sqrt
    return [
        float(np.log1p(n)),
        float(np.log(sum(map(len, words)) / n)),
        float(np.log(len(kinds) / n) / np.log1p(n)),
        float(share(sum(map(bytes.__eq__, words, words[1:])) / n)),
        float(share(max(kinds.values()) / n)),
        float(share(without(SYMBOLS) / size)),
        float(share(without(PUNCTUATION) / size)),
        float(share(without(DIGITS) / size)),
        float(share((size - len(data.translate(None, bytes(range(65, 91))))) / size)),
        float(np.log1p(n / len(lines))),
        float(len(set(lines)) / len(lines)),
        float(share(sum(c for w, c in kinds.items() if len(w) == 1 and w in SYMBOLS) / n)),
    ]


def statistics_of(text: str) -> Column:
    """`text_statistics` of a column of whole texts; null counts as empty."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return measure(F.coalesce(F.col(text), F.lit("")))


@dataclass(frozen=True)
class Gaussian:
    """Log prior, mean and inverse Cholesky factor of one class."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Log of prior times density, up to a constant."""
        white = (x - self.mean) @ self.whitening.T
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - 0.5 * (white**2).sum(axis=1)


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of outer products of `stats` per label, over all rows."""

    def moments(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                x = np.stack(rows["stats"])
                x = np.column_stack([np.ones(len(x)), x])
                yield pd.DataFrame({"label": [label], "products": [(x.T @ x).ravel()]})

    sums = (
        labelled.select("label", "stats")
        .mapInPandas(moments, "label int, products array<double>")
        .select("label", F.posexplode("products").alias("at", "product"))
        .groupBy("label", "at")
        .agg(F.sum("product").alias("product"))
    )
    found = {}
    for label, rows in sums.toPandas().sort_values("at").groupby("label"):
        width = int(np.sqrt(len(rows)))
        products = rows["product"].to_numpy().reshape(width, width)
        found[int(label)] = (products[0, 0], products[0, 1:], products[1:, 1:])
    return found


def fit_discriminant(
    moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE
) -> dict[int, Gaussian]:
    """One Gaussian per class from its count, sum and sum of outer products."""
    total = sum(n for n, _, _ in moments.values())
    scatter = {k: outer / n - np.outer(s / n, s / n) for k, (n, s, outer) in moments.items()}
    common = np.diag(sum(moments[k][0] * scatter[k] for k in moments) / total).clip(1e-6)
    classes = {}
    for k, (n, s, _) in moments.items():
        part = max(shrinkage, len(common) / (len(common) + n))
        covariance = (1 - part) * scatter[k] + part * np.diag(common)
        factor = np.linalg.cholesky(covariance + 1e-9 * np.eye(len(common)))
        classes[k] = Gaussian(float(np.log(n / total)), s / n, np.linalg.inv(factor))
    return classes


def quality_of(stats: str, classes: dict[int, Gaussian]) -> Column:
    """Probability of label 1 for a column of statistics. A class that is alone gets every row; without any, 0.5."""
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        if column.empty:
            return pd.Series([], dtype=float)
        x = np.stack(column)
        odds = classes[1].log_density(x) - classes[0].log_density(x)
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(odds, -500, 500))))

    return score(stats)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from all labels that training may use."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stats = save(docs.select("doc_id", statistics_of("text").alias("stats")), "text-statistics")
    classes = fit_discriminant(class_moments(stats.join(training_labels(spark, data_dir, "quality"), "doc_id")))
    return stats.withColumn("score", quality_of("stats", classes)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
