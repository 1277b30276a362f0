"""Toxicity by multiple-instance learning: document labels, sentence scores.

A document is toxic if any of its sentences is. Sentence probabilities are
logistic in the word features they hold and combine by noisy-or,
P(document) = 1 - product(1 - P(sentence)). Fitting that product to document
labels teaches the model which sentences offend. Sentences without any feature
tell nothing apart, so all of them together count as one; a long harmless text
doesn't become toxic by its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.labels import held_out, training_labels

#: Most labelled documents that the model is fitted on.
MAX_TRAINING_DOCS = 20_000
#: Most word features; each must occur in LEAST_DOCS toxic documents of the sample.
MAX_FEATURES = 8_192
LEAST_DOCS = 5
#: Words count whole and by their beginnings, which catch inflected forms.
PREFIX_LENGTHS = (4, 5, 6, 7)
WORD_OR_END = re.compile(r"\w+|[.!?\n]+")
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+|$)")
CACHED_WORDS = 500_000
#: Log-odds of every sentence when no toxic document is known.
NO_TOXIC_BIAS = -10.0
SCORE = "score double, offending array<struct<start:int,end:int,score:double>>"
#: Score from which a sentence or a document is toxic.
TOXIC = 0.5


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in PREFIX_LENGTHS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Feature weights and the log-odds of a sentence without features."""

    weights: dict[str, float]
    bias: float
    cache: dict[str, float] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        known = self.cache.get(word)
        if known is None:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            lower = word.lower()
            known = np.nan if lower[0] in ".!?\n" else sum(self.weights.get(f, 0.0) for f in word_features(lower))
            self.cache[word] = known
        return known

    def sentence_weights(self, text: str) -> np.ndarray:
        """Sum of weights of each sentence; NaN weights of single tokens mark the ends of sentences."""
        tokens = WORD_OR_END.findall(text)
        known = self.cache
        weights = np.array([known[t] if t in known else self.word_weight(t) for t in tokens], dtype=float)
        ends = np.isnan(weights)
        weights[ends] = 0.0
        starts = np.flatnonzero(np.concatenate(([True], ends[:-1]))) if len(weights) else np.array([], dtype=int)
        return np.add.reduceat(weights, starts) if len(starts) else np.array([])

    def score(self, text: str) -> float:
        """Noisy-or of the sentences; the probability of a bare sentence for empty texts."""
        weights = self.sentence_weights(text)
        telling = weights[weights != 0]
        if len(telling) < max(len(weights), 1):
            telling = np.append(telling, 0.0)
        return float(-np.expm1(np.log1p(-np.minimum(sigmoid(telling + self.bias), 1 - 1e-12)).sum()))

    def offending(self, text: str, least: float) -> list[dict]:
        """Start, end (code points) and score of the sentences that score `least` or more."""
        found = []
        for sentence in SENTENCE.finditer(text):
            scores = sigmoid(self.sentence_weights(sentence.group()) + self.bias)
            if len(scores) and scores.max() >= least:
                found.append({"start": sentence.start(), "end": sentence.end(), "score": float(scores.max())})
        return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def _feature_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents of this partition that hold each feature."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = set(WORD_OR_END.findall(text.lower()))
            (toxic if label else clean).update({f for w in words if w[0] not in ".!?\n" for f in word_features(w)})
    features = list(toxic | clean)
    yield pd.DataFrame(
        {"feature": features, "toxic": [toxic[f] for f in features], "clean": [clean[f] for f in features]}
    ).astype({"feature": str, "toxic": "int64", "clean": "int64"})


def _bags(features: dict[str, int]):
    """Per document, its number of sentences and the feature numbers of those that hold any."""

    def bags(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                sentences, counts, total = [], [], 0
                for sentence in SENTENCE.findall(text.lower()):
                    words = WORD_OR_END.findall(sentence)
                    total += bool(words)
                    held = [features[f] for w in words for f in word_features(w) if f in features]
                    if held:
                        sentences += held
                        counts.append(len(held))
                rows.append((label, total, counts, sentences))
            yield pd.DataFrame(rows, columns=["label", "sentences", "lengths", "held"])

    return bags


def fit_noisy_or(
    labels: np.ndarray, sentences: np.ndarray, lengths: list, held: list, n_features: int, rounds: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the penalised likelihood of the document labels.

    `lengths` has the number of features in each sentence that holds any, and
    `held` their numbers, per document. Adam on the whole (bounded) sample.
    """
    if not len(labels):
        return np.zeros(n_features), NO_TOXIC_BIAS
    per_doc = np.array([len(x) for x in lengths])
    doc = np.repeat(np.arange(len(labels)), per_doc)
    size = np.concatenate([np.asarray(x, dtype=int) for x in lengths] or [np.array([], int)])
    sentence = np.repeat(np.arange(len(size)), size)
    feature = np.concatenate([np.asarray(x, dtype=int) for x in held] or [np.array([], int)])
    bare = np.minimum(sentences - per_doc, 1)
    weights, bias = np.zeros(n_features), -6.0
    state = [np.zeros(n_features + 1), np.zeros(n_features + 1)]
    for t in range(1, rounds + 1):
        logits = bias + np.bincount(sentence, weights[feature], minlength=len(size))
        clean = np.bincount(doc, np.logaddexp(0, logits), minlength=len(labels)) + bare * np.logaddexp(0, bias)
        # d(-log likelihood)/d(log P(clean)): 1 for clean documents, -P(clean)/P(toxic) for toxic ones
        slope = np.where(labels == 1, -1.0 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-9), 1.0)
        by_sentence = slope[doc] * sigmoid(logits)
        gradient = np.bincount(feature, by_sentence[sentence], minlength=n_features)
        down = by_sentence.sum() + (slope * bare).sum() * sigmoid(np.array(bias))
        gradient = np.append(gradient / len(labels) + 1e-5 * weights, down / len(labels))
        gradient = gradient / max(1.0, np.abs(gradient).max())
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.999 * state[1] + 0.001 * gradient**2
        step = 0.1 * (state[0] / (1 - 0.9**t)) / (np.sqrt(state[1] / (1 - 0.999**t)) + 1e-8)
        weights, bias = weights - step[:-1], min(bias - step[-1], -2.0)
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, label 0/1).

    Fits on at most `max_docs` labelled documents, picked by a hash of their
    id. Features are the words and word beginnings that mark toxic documents
    most clearly. Without toxic documents every sentence scores near 0.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "label")
    )
    toxic_docs = chosen.agg(F.sum("label"), F.count("*")).first()
    if not toxic_docs[0]:
        return ToxicityModel({}, NO_TOXIC_BIAS)
    n_toxic, n_clean = toxic_docs[0], toxic_docs[1] - toxic_docs[0]
    counts = sample.mapInPandas(_feature_counts, "feature string, toxic bigint, clean bigint")
    clarity = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    best = (
        counts.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_DOCS) & (clarity > 1))
        .orderBy((clarity * F.sqrt("toxic")).desc(), "feature")
        .limit(MAX_FEATURES)
    )
    features = {row["feature"]: i for i, row in enumerate(best.select("feature").collect())}
    bags = sample.mapInPandas(
        _bags(features), "label int, sentences int, lengths array<int>, held array<int>"
    ).toPandas()
    weights, bias = fit_noisy_or(
        bags["label"].to_numpy(), bags["sentences"].to_numpy(), list(bags["lengths"]), list(bags["held"]), len(features)
    )
    return ToxicityModel({f: float(weights[i]) for f, i in features.items() if weights[i]}, bias)


def toxicity_of(text: str, model: ToxicityModel, with_sentences: bool = True) -> Column:
    """(score, offending) of each whole text of a column, by code in the executors.

    Null and empty texts score as one sentence without features. `offending`
    lists the (start, end, score) of sentences that score TOXIC or more, by
    code points; it stays empty without `with_sentences`.
    """

    @F.pandas_udf(SCORE)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.score(text) for text in batch]
            spans = [
                model.offending(text, TOXIC) if with_sentences and s >= TOXIC else []
                for text, s in zip(batch, scores, strict=True)
            ]
            yield pd.DataFrame({"score": scores, "offending": spans})

    return score(F.coalesce(F.col(text), F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text and others) whose text isn't toxic, learnt from `labels`."""
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity_of("text", model, with_sentences=False)["score"] < TOXIC)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that training may use."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    scored = docs.select("doc_id", toxicity_of("text", model).alias("found"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
        "found.offending",
    )
