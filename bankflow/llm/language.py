"""Languages of texts, with the spans of each language in mixed ones.

Every letter is scored, together with its neighbours, by how often each
language uses the three in a row; a word's scores are the sums over its
letters. The script of a word leaves only the languages that are written in it.
The best sequence of languages over all words of a text, in which every change
of language costs a penalty, then gives the spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Language of texts without a letter.
UNDETERMINED = "und"
#: Numbers that stand for three letters in a row; a language holds one weight for each.
BUCKETS = 1 << 16
#: Loss of score, in natural logarithms, for a change of language between two words.
SWITCH_PENALTY = 12.0
#: Part of a language's letters from which a script counts as one of its own.
SCRIPT_SHARE = 0.01
#: Words whose best languages are found one after the other; the pieces of a text are worked on side by side.
PIECE_WORDS = 64
#: Characters, and letters, worked on at a time.
GROUP_CHARS = 1 << 20
#: Scripts by ranges of Unicode code points. Letters outside share script 0.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x0370, 0x03FF), ("Greek", 0x1F00, 0x1FFF),
    ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F), ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F),
    ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF), ("Gurmukhi", 0x0A00, 0x0A7F), ("Gujarati", 0x0A80, 0x0AFF),
    ("Tamil", 0x0B80, 0x0BFF), ("Telugu", 0x0C00, 0x0C7F), ("Kannada", 0x0C80, 0x0CFF), ("Malayalam", 0x0D00, 0x0D7F),
    ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF), ("Hangul", 0x1100, 0x11FF), ("Ethiopic", 0x1200, 0x139F),
    ("Khmer", 0x1780, 0x17FF), ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF), ("Han", 0x20000, 0x323AF),
]
SCRIPT_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
FOUND = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case form, 0 unless it is a letter; and its script."""
    letters = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            letters[point] = ord(lower) if len(lower) == 1 else point
    scripts = np.zeros(0x110000, np.uint8)
    for name, first, last in SCRIPTS:
        scripts[first : last + 1] = SCRIPT_NAMES.index(name)
    return letters, scripts


@dataclass(frozen=True)
class Words:
    """Words, as runs of letters, of a group of texts that lie in a row."""

    text_bounds: np.ndarray  # number of the first word of each text, and of all words
    start: np.ndarray  # code points from the start of its text
    letters: np.ndarray  # number of letters
    script: np.ndarray  # of the first letter
    buckets: np.ndarray  # of all letters of all words


def read_words(texts: list[str]) -> Words:
    """All words of some texts."""
    letter_of, script_of = character_tables()
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_of[points]
    at = np.flatnonzero(letters)
    first = np.flatnonzero(letters[at - 1] == 0)  # among the letters
    begin = np.concatenate([[1], 1 + np.cumsum([len(text) + 1 for text in texts])])
    bounds = np.searchsorted(at[first], begin)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    mixed = (letters[at - 1] * np.uint32(0x9E3779B1)) ^ (letters[at] * np.uint32(0x85EBCA6B)) ^ (letters[at + 1] * np.uint32(0xC2B2AE35))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return Words(bounds, at[first] - begin[owner], np.diff(first, append=len(at)), script_of[points[at[first]]], mixed >> np.uint32(16))


def best_sequence(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Per word, its state in the sequence of states that scores best over its whole text.

    `scores` has a row per word and a column per state; text i holds the words
    from bounds[i] to bounds[i + 1]. Texts are cut into pieces. What a piece
    adds from each state before it to each state at its end is found for all
    pieces at once, and then linked up along each text. So the number of steps
    hardly grows with a text's length.
    """
    n_words, n_states = scores.shape
    pieces_of = -(-np.diff(bounds) // PIECE_WORDS)
    text = np.repeat(np.arange(len(pieces_of)), pieces_of)
    first_piece = np.cumsum(pieces_of) - pieces_of
    rank = np.arange(len(text)) - first_piece[text]
    start = bounds[text] + rank * PIECE_WORDS
    size = np.minimum(bounds[text + 1] - start, PIECE_WORDS)
    order = np.argsort(-size, kind="stable")  # pieces still running at a step come first
    starts, running = start[order], [int((size > t).sum()) for t in range(int(size.max(initial=0)))]

    gain = np.tile(np.where(np.eye(n_states, dtype=bool), 0.0, -penalty), (len(text), 1, 1))
    for t, k in enumerate(running):
        if t:
            gain[:k] = np.maximum(gain[:k], gain[:k].max(axis=2, keepdims=True) - penalty)
        gain[:k] += scores[starts[:k] + t][:, None, :]
    by_piece = np.empty_like(gain)
    by_piece[order] = gain
    before = np.zeros((len(text), n_states))
    by_rank = np.argsort(rank, kind="stable")
    ranks = np.searchsorted(rank[by_rank], np.arange(int(pieces_of.max(initial=0)) + 1))
    later = [by_rank[low:high] for low, high in zip(ranks[1:-1], ranks[2:], strict=True)]
    for now in later:
        before[now] = (before[now - 1][:, :, None] + by_piece[now - 1]).max(axis=1)

    # Once more through all pieces, now keeping the way: states stay, or come from the best one.
    state = before[order]
    stays = np.empty((n_words, n_states), bool)
    came_from = np.empty(n_words, np.int16)
    for t, k in enumerate(running):
        here, now = starts[:k] + t, state[:k]
        came_from[here] = best = now.argmax(axis=1)
        change = now[np.arange(k), best][:, None] - penalty
        stays[here] = now >= change
        state[:k] = np.maximum(now, change) + scores[here]
    last = np.empty(len(text), np.int16)
    last[order] = state.argmax(axis=1)
    way = np.empty((n_words, n_states), np.int16)  # state of each word, by the state at the end of its piece
    at_end = np.tile(np.arange(n_states, dtype=np.int16), (len(text), 1))
    for t, k in reversed(list(enumerate(running))):
        here, now = starts[:k] + t, at_end[:k]
        way[here] = now
        at_end[:k] = np.where(np.take_along_axis(stays[here], now.astype(np.intp), axis=1), now, came_from[here][:, None])
    entered = np.empty_like(at_end)
    entered[order] = at_end
    for now in reversed(later):
        last[now - 1] = entered[now, last[now]]
    return way[np.arange(n_words), np.repeat(last, size)]


@dataclass(frozen=True)
class LanguageModel:
    """Weights of letters by language, the languages of each script, and how common each language is."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray
    prior: np.ndarray

    def score_words(self, words: Words) -> np.ndarray:
        """Log likelihood of each word by language; minus infinity for languages of other scripts."""
        first = np.cumsum(words.letters) - words.letters
        scores = np.empty((len(first), len(self.languages)))
        cuts = np.unique([*np.searchsorted(first, np.arange(0, len(words.buckets), GROUP_CHARS)), len(first)])
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            end = first[high] if high < len(first) else len(words.buckets)
            by_letter = self.weights[words.buckets[first[low] : end]]
            scores[low:high] = np.add.reduceat(by_letter, first[low:high] - first[low], axis=0, dtype=np.float64)
        return np.where(self.allowed[words.script], scores, -np.inf)

    def identify(self, texts: list[str], penalty: float) -> list[tuple[str, float, list[dict]]]:
        """(language, score, spans) of each text; see `language_of`."""
        words = read_words(texts)
        bounds = words.text_bounds
        if not len(words.start) or not self.languages:
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        scores = self.score_words(words)
        filled = np.flatnonzero(np.diff(bounds))
        started = scores.copy()
        started[bounds[filled]] += self.prior
        chosen = best_sequence(started, bounds, penalty)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        n = len(self.languages)
        letters = np.bincount(owner * n + chosen, words.letters, minlength=len(texts) * n).reshape(-1, n)
        main = letters.argmax(axis=1)
        own = chosen == main[owner]
        # How much better the language explains the words it was given than the others do
        rivals = np.array([np.bincount(owner, np.where(own, s, 0), minlength=len(texts)) for s in scores.T]).T + self.prior
        with np.errstate(invalid="ignore"):
            certain = 1 / np.exp(rivals - rivals[np.arange(len(texts)), main][:, None]).sum(axis=1)
        share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
        breaks = np.union1d(np.flatnonzero(np.diff(chosen)) + 1, bounds[filled])
        ends = np.append(breaks[1:], len(chosen)) - 1
        spans: list[list[dict]] = [[] for _ in texts]
        for i, low, high, lang in zip(owner[breaks].tolist(), words.start[breaks].tolist(), (words.start + words.letters)[ends].tolist(), chosen[breaks].tolist(), strict=True):
            spans[i].append({"start": low, "end": high, "lang": self.languages[lang]})
        return [
            (self.languages[m], float(c * s), found) if found else (UNDETERMINED, 0.0, [])
            for m, c, s, found in zip(main, certain, share, spans, strict=True)
        ]


def groups(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about GROUP_CHARS characters; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _letter_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, kind, item, n): letters by bucket and by script, and texts, of each language."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        texts = np.array(batch["text"].to_pylist(), dtype=object)
        for lang in set(langs):
            own = texts[langs == lang].tolist()
            buckets, scripts = np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)
            for group in groups(own):
                words = read_words(group)
                buckets += np.bincount(words.buckets, minlength=BUCKETS)
                scripts += np.bincount(words.script, words.letters, minlength=len(scripts)).astype(np.int64)
            for kind, counts in (("bucket", buckets), ("script", scripts), ("texts", np.array([len(own)]))):
                item = np.flatnonzero(counts)
                columns = [pa.repeat(lang, len(item)), pa.repeat(kind, len(item)), pa.array(item), pa.array(counts[item])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "kind", "item", "n"])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of `docs` (text, lang) that have both.

    The counts that reach the driver are BUCKETS numbers a language at most.
    """
    known = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInArrow(_letter_counts, "lang string, kind string, item bigint, n bigint")
    found = counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    at = found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)

    def table(kind: str, size: int) -> np.ndarray:
        own = (found["kind"] == kind).to_numpy()
        out = np.zeros((size, len(languages)))
        out[found["item"][own].to_numpy(int), at[own]] = found["n"][own]
        return out

    letters, scripts, texts = table("bucket", BUCKETS), table("script", len(SCRIPT_NAMES)), table("texts", 1)
    weights = np.log(letters + 0.5) - np.log(letters.sum(axis=0) + 0.5 * BUCKETS)
    allowed = scripts >= np.maximum(SCRIPT_SHARE * scripts.sum(axis=0), 1)
    allowed |= ~allowed.any(axis=1, keepdims=True)  # a script that no language uses rules out none
    return LanguageModel(languages, weights.astype(np.float32), allowed, np.log(texts[0] / max(texts.sum(), 1)))


def language_of(text: str, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """(lang_pred, score, spans) of each whole text of a column, by code in the executors.

    `lang_pred` is the language with most letters, `spans` lists (start, end,
    lang) of all languages found, by code points. `score` is the part of the
    letters in that language, times the probability that it, rather than
    another single language, wrote them. Null texts and those without a letter
    are undetermined, with score 0, as is everything if nothing was learnt.
    """

    @F.arrow_udf(FOUND)
    def identify(texts: pa.Array) -> pa.Array:
        found = [row for group in groups(texts.to_pylist()) for row in model.identify(group, penalty)]
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        columns = [pa.array([row[i] for row in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.list_(kind)))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])

    return identify(F.coalesce(F.col(text), F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that isn't learnt from, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and language spans of every document, learnt from the documents that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_of("text", model).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.*")
