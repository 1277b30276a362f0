r"""Secret scan: credential patterns, and repeated tokens judged by who owns them.

Three patterns always count. Other long tokens that mix letters and digits are
candidates only: a token found with many owners is a copied example, while one
that a single owner holds in few places looks like a live credential.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.scratch import number_rows, save


class Kind(NamedTuple):
    """A pattern, and the least length of its whole match or of the value after its key."""

    name: str
    pattern: str
    least: int


#: The value of an assignment follows the last of these.
ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = Kind("assign", ASSIGNED + r"[A-Za-z0-9+/_.=-]+", 6)
#: In these, runs are maximal, so the least length can stand in the pattern.
ACCESS = Kind("access", r"AKIA[A-Z0-9]{16,}", 20)
HEX = Kind("hex", r"[0-9a-f]{24,}", 24)
#: Candidates: runs of 20 characters or more with a digit, a capital and a small letter.
TOKEN = Kind(
    "token",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}",
    20,
)
BASE_KINDS = (ASSIGN, ACCESS, HEX)
#: A token is live-looking with at most so many owners and repositories.
MAX_OWNERS = 1
MAX_REPOSITORIES = 5
#: Matches walked over before their results join those of others, and characters in a piece of text.
STEPS_AT_ONCE = 256
PIECE_CHARS = 1_024
SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _walked(items: Column, made: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """All that `step` makes of the items, as an array of type `made`.

    `step` takes the position reached so far and an item, and returns the next
    position and an array. Appending copies an array, so results gather in short
    ones first; the time then grows in proportion to the items.
    """
    none = F.array().cast(made)

    def over(found: Column) -> Column:
        def block(done: Column, number: Column) -> Column:
            def one(inner: Column, item: Column) -> Column:
                at, new = step(inner["at"], item)
                return F.struct(at.alias("at"), F.concat(inner["made"], new).alias("made"))

            return F.aggregate(
                F.slice(found, number * STEPS_AT_ONCE + 1, F.lit(STEPS_AT_ONCE)),
                F.struct(done["at"].alias("at"), none.alias("made")),
                one,
                lambda inner: F.struct(inner["at"].alias("at"), F.concat(done["made"], F.array(inner["made"])).alias("made")),
            )

        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{made}>").alias("made"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(found) / STEPS_AT_ONCE).cast("int"))
        return F.aggregate(numbers, start, block, lambda done: F.flatten(done["made"]))

    return _given(items, over)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """Spans of all matches, in code points, from the pieces of text between them."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), found.alias("match"))
    none = F.array().cast(SPAN)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["before"])
        end = start + F.length(pair["match"])
        value = F.regexp_replace(pair["match"], "^" + ASSIGNED, "") if kind is ASSIGN else pair["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), value.alias("value"))
        return end, F.when(F.length(value) >= kind.least, F.array(span)).otherwise(none)

    # the text after the last match has none of its own
    matched = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    return F.when(text.rlike(kind.pattern), _walked(matched, SPAN, step)).otherwise(none)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k.name) for k in (*BASE_KINDS, TOKEN)])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )


def find_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
) -> DataFrame:
    """Secret spans of every row of `docs`: (doc_id, base, added), sorted arrays of spans.

    A span is (start, kind, end, value); start and end count code points, end
    exclusive, and kind indexes assign, access, hex, token. `base` holds every
    match of the three fixed patterns. `added` holds tokens that overlap none
    of them and whose value occurs with at most MAX_OWNERS owners and
    MAX_REPOSITORIES repositories in the whole table. Rows with the same text
    count once, so copies of a document don't hide what it leaks, whoever holds
    them. A null owner or repository counts as one of its own. Null and empty texts
    have no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = save(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col(doc_id).alias("doc_id"),
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            F.xxhash64(body).alias("text_hash"),
            F.array_sort(F.concat(*[_matches(body, k, i) for i, k in enumerate(BASE_KINDS)])).alias("base"),
            _matches(body, TOKEN, len(BASE_KINDS)).alias("tokens"),
        ),
        "secret-spans",
    )
    apart = F.filter(
        "tokens",
        lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
    )
    tokens = scanned.where(F.size("tokens") > 0).select(
        "row_id", "owner", "repository", "text_hash", F.explode(apart).alias("span")
    ).withColumn("hash", F.sha2("span.value", 256))
    live = save(live_looking(tokens), "live-tokens")
    added = (
        tokens.join(live, "hash").groupBy("row_id").agg(F.array_sort(F.collect_list("span")).alias("added"))
    )
    return scanned.join(added, "row_id", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast(SPAN)).alias("added")
    )


def live_looking(tokens: DataFrame) -> DataFrame:
    """Hashes that few owners and repositories hold, from (hash, owner, repository, text_hash).

    The first owner and repository of each text stand for all that hold the same text.
    Both counts first reduce to one row per hash and holder, so a token that
    is copied everywhere never gathers in one task.
    """
    by_text = tokens.groupBy("hash", "text_hash").agg(
        F.min("owner").alias("owner"), F.min("repository").alias("repository")
    )
    owners = by_text.select("hash", F.lit("owner").alias("as"), F.col("owner").alias("id"))
    repositories = by_text.select("hash", F.lit("repository").alias("as"), F.col("repository").alias("id"))
    holders = owners.union(repositories).distinct()
    counts = holders.groupBy("hash").agg(
        F.count_if(F.col("as") == "owner").alias("owners"),
        F.count_if(F.col("as") == "repository").alias("repositories"),
    )
    return counts.where((F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES)).select("hash")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` (doc_id, text, source and others) with every secret span replaced by `mask`.

    Overlapping spans are replaced once. Documents without secrets are unchanged.
    """
    rows = number_rows(docs)
    found = find_secrets(rows, "row_id", "row.text", "row.source", "row.doc_id").select(
        F.col("doc_id").alias("found_id"), F.array_sort(F.concat("base", "added")).alias("found_spans")
    ).where(F.size("found_spans") > 0)

    def masked(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE_CHARS).cast("int")
            count = F.floor(end / PIECE_CHARS).cast("int") - first + 1
            return F.array_join(F.slice(pieces, first + 1, count), "").substr(
                (start % PIECE_CHARS + 1).cast("int"), (end - start).cast("int")
            )

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            kept = F.when(span["start"] >= at, F.array(between(at, span["start"]))).otherwise(F.array().cast("array<string>"))
            return F.greatest(at, span["end"]), kept

        length = F.length("row.text").cast("bigint")
        places = F.transform("found_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        ends = F.array(F.struct(length.alias("start"), length.alias("end")))
        return F.array_join(_walked(F.concat(places, ends), "array<string>", step), mask)

    # cutting a text far from its start takes long, so it is cut from short pieces
    pieces = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    text = F.when(F.col("found_spans").isNull(), F.col("row.text")).otherwise(_given(pieces, masked)).alias("text")
    return rows.join(found, rows["row_id"] == found["found_id"], "left").select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and digest of the fixed patterns' spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{k.name}")
        for i, k in enumerate(BASE_KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
