"""Documents linked by the Jaccard similarity of their word n-grams.

The join is a blocked sparse product of the document by n-gram incidence
matrix with itself. Each block of columns (n-grams) first finds the columns
that several documents hold; the others add nothing to any overlap. A document
whose remaining columns are fewer than its least possible overlap drops out.
For the rest, only pairs that share one of their rarest columns can reach the
bound, and their rows are multiplied in full. Columns that a sample of the
documents shows to be frequent are known to be shared, so they skip the blocks,
where all their holders would meet. Pairs that are already connected
through others need no product, so groups of copies cost little more than
their number of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.components import connected_components
from bankflow.llm.scratch import number_rows, save

NGRAM_WORDS = 5
#: Least similarity, in hundredths.
MIN_PERCENT = 80
TEXTS_AT_ONCE = 256
#: Matrix entries in one block of columns, and in one shipment to the blocks, about.
BLOCK_ENTRIES = 2_000_000
SHIPPED_ENTRIES = 1_000_000
#: Documents whose n-grams show which ones are frequent, about, and how many of them must hold such a one.
SAMPLED_DOCUMENTS = 20_000
FREQUENT_IN = 20
#: Most n-grams treated as frequent, the most frequent first; every task holds them. The others go through the blocks.
MAX_FREQUENT = 500_000
#: Bits of an n-gram's hash that tell it apart within its block; the higher ones choose the block.
COLUMN_BITS = 40
#: Spreads ids that follow a pattern over the buckets of documents.
BUCKET_PRIME = 1_000_003
MIXER = np.uint64(0x9E3779B97F4A7C15)
ENTRY_COLUMNS = "block bigint, docs binary, counts binary, low binary, high binary, frequent boolean"
NO_NGRAMS = np.array([], np.uint64)
SHARED_COLUMNS = "bucket bigint, docs binary, counts binary, holders binary, columns binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIXER
    return x ^ (x >> np.uint64(29))


def ngram_hashes(text: str | None, size: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer than `size` words has one n-gram, the whole; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.array([], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(size, len(words))
    grams = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        grams = _mixed(grams * MIXER + hashes[i : i + len(grams)])
    return np.unique(grams)


def ngram_sets(docs: DataFrame, size: int = NGRAM_WORDS, sampled: Column | None = None) -> DataFrame:
    """(doc_id, n_ngrams, signature, ngrams) of every whole text; equal sets have equal signatures.

    `ngrams` holds the hashes themselves where `sampled` is true, else null.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts, chosen = batch.slice(at, TEXTS_AT_ONCE).columns
                sets = [ngram_hashes(text, size) for text in texts.to_pylist()]
                ngrams = [s.astype("<u8").tobytes() if c else None for s, c in zip(sets, chosen.to_pylist(), strict=True)]
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(ngrams, pa.binary())],
                    ["doc_id", "n_ngrams", "signature", "ngrams"],
                )

    chosen = (F.lit(False) if sampled is None else sampled).alias("sampled")
    return docs.select("doc_id", "text", chosen).mapInArrow(measure, "doc_id bigint, n_ngrams bigint, signature binary, ngrams binary")


def frequent_ngrams(sets: DataFrame) -> np.ndarray:
    """Sorted hashes that at least FREQUENT_IN of the sampled documents hold, MAX_FREQUENT at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(np.frombuffer(b"".join(batch["ngrams"].to_pylist()), "<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts, pa.int64())], ["ngram", "n"])

    counted = sets.where("ngrams is not null").select("ngrams").mapInArrow(count, "ngram bigint, n bigint")
    held = counted.groupBy("ngram").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_IN)
    found = held.orderBy(F.desc("n"), "ngram").limit(MAX_FREQUENT).select("ngram").toArrow()
    return np.sort(found["ngram"].to_numpy().astype(np.int64).view(np.uint64))


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.append(0, np.flatnonzero(np.diff(keys)) + 1) if len(keys) else np.array([], int)


def _packed(parts: np.ndarray, docs: np.ndarray, values: dict[str, np.ndarray], part_name: str) -> pa.Table:
    """Matrix entries, sorted by part and document, as one record of packed arrays per part."""
    records = []
    edges = np.append(_starts(parts), len(parts))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        doc = docs[start:end]
        first = _starts(doc)
        counts = np.diff(np.append(first, len(doc))).astype("<u4")
        arrays = [doc[first].astype("<i8"), counts, *(v[start:end] for v in values.values())]
        records.append((int(parts[start]), *(a.tobytes() for a in arrays)))
    names = [part_name, "docs", "counts", *values]
    columns = zip(*records, strict=True) if records else [[] for _ in names]
    types = [pa.int64(), *[pa.binary()] * (len(names) - 1)]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})


def _unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _shipment(ids: list[int], sets: list[np.ndarray], n_blocks: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The entries of some rows of the matrix, one record per block of columns.

    Those of frequent columns are spread by document instead, under the column's place in `frequent`.
    """
    grams = np.concatenate(sets)
    docs = np.repeat(np.array(ids, np.int64), [len(s) for s in sets])
    places = np.searchsorted(frequent, grams)
    is_frequent = np.append(frequent, np.uint64(0))[places] == grams if len(frequent) else np.zeros(len(grams), bool)
    is_frequent &= places < len(frequent)
    blocks = ((grams >> np.uint64(COLUMN_BITS)) * np.uint64(n_blocks)) >> np.uint64(64 - COLUMN_BITS)
    for kind, parts, columns in (
        (False, blocks.astype(np.int64), grams),
        (True, _bucket(docs, n_blocks), places.astype(np.uint64)),
    ):
        order = np.flatnonzero(is_frequent == kind)
        order = order[np.argsort(parts[order], kind="stable")]
        hashes = {"low": columns[order].astype("<u4"), "high": (columns[order] >> np.uint64(32)).astype(np.uint8)}
        packed = _packed(parts[order], docs[order], hashes, "block")
        yield from packed.append_column("frequent", pa.array([kind] * len(packed), pa.bool_())).to_batches()


def matrix_entries(docs: DataFrame, n_blocks: int, frequent: np.ndarray = NO_NGRAMS, size: int = NGRAM_WORDS) -> DataFrame:
    """The incidence matrix, packed and dealt to `n_blocks` blocks of columns.

    Of equal rows that are shipped together, the one of the smallest id stands for all.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, entries = {}, 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some_ids, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                for doc_id, text in zip(some_ids.to_pylist(), texts.to_pylist(), strict=True):
                    grams = ngram_hashes(text, size)
                    if len(grams):
                        signature = xxhash.xxh3_128_digest(grams.tobytes())
                        first, _ = rows.get(signature, (doc_id, None))
                        entries += 0 if signature in rows else len(grams)
                        rows[signature] = min(first, doc_id), grams
                if entries >= SHIPPED_ENTRIES:
                    yield from _shipment(*zip(*rows.values(), strict=True), n_blocks, frequent)
                    rows, entries = {}, 0
        if rows:
            yield from _shipment(*zip(*rows.values(), strict=True), n_blocks, frequent)

    return docs.select("doc_id", "text").mapInArrow(deal, ENTRY_COLUMNS)


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Documents and columns of packed entries, sorted by column."""
    docs = np.repeat(_unpacked(table, "docs", "<i8"), _unpacked(table, "counts", "<u4"))
    columns = _unpacked(table, "low", "<u4").astype(np.int64) | (_unpacked(table, "high", "u1").astype(np.int64) << 32)
    order = np.argsort(columns, kind="stable")
    return docs[order], columns[order]


def shared_entries(n_buckets: int):
    """Of one block, the entries in columns that several documents hold, dealt to buckets of documents.

    Frequent columns pass with negative numbers and as the least rare of all.
    """

    def shared(table: pa.Table) -> pa.Table:
        docs, grams = _entries(table.filter(pc.invert(table["frequent"])))
        holders = np.diff(np.append(_starts(grams), len(grams)))
        holders = np.repeat(holders, holders)
        several = holders > 1
        of_frequent, places = _entries(table.filter(table["frequent"]))
        docs = np.concatenate([docs[several], of_frequent])
        columns = np.concatenate([grams[several] | (table["block"][0].as_py() << COLUMN_BITS), -1 - places])
        holders = np.concatenate([holders[several], np.full(len(places), np.iinfo(np.uint32).max)])
        buckets = _bucket(docs, n_buckets)
        order = np.lexsort((docs, buckets))
        values = {"holders": holders[order].astype("<u4"), "columns": columns[order].astype("<i8")}
        return _packed(buckets[order], docs[order], values, "bucket")

    return shared


def _bucket(ids, n_buckets: int):
    """Bucket of a document; the same for a column and an array."""
    return F.pmod(F.pmod(ids, F.lit(BUCKET_PRIME)), F.lit(n_buckets)) if isinstance(ids, Column) else ids % BUCKET_PRIME % n_buckets


def _candidate_rows(table: pa.Table, sizes: pa.Table) -> pa.Table:
    """The shared columns, rarest first, of the documents in one bucket that have enough of them.

    `sizes` (doc_id, n_ngrams) lists the documents that count.
    """
    docs = np.repeat(_unpacked(table, "docs", "<i8"), _unpacked(table, "counts", "<u4"))
    holders, columns = _unpacked(table, "holders", "<u4"), _unpacked(table, "columns", "<i8")
    known = np.argsort(sizes["doc_id"].to_numpy())
    ids, n_ngrams = sizes["doc_id"].to_numpy()[known], sizes["n_ngrams"].to_numpy()[known]
    at = np.searchsorted(ids, docs)
    counts = np.isin(docs, ids)
    docs, holders, columns, at = docs[counts], holders[counts], columns[counts], at[counts]
    enough = (100 * np.bincount(at, minlength=len(ids)) >= MIN_PERCENT * n_ngrams)[at]
    docs, holders, columns, at = docs[enough], holders[enough], columns[enough], at[enough]
    order = np.lexsort((columns, holders, docs))
    docs, columns = docs[order], columns[order]
    starts = _starts(docs)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(docs)), pa.int32()), pa.array(columns, pa.int64()))
    return pa.table({"doc_id": docs[starts], "n_ngrams": n_ngrams[at[order][starts]], "columns": lists})


def _least_overlap(size: Column) -> Column:
    """Overlap that a set of this size needs at least with any similar set."""
    return F.ceil(size * MIN_PERCENT / 100)


def _similar(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose rows' product reaches the least similarity."""
    # each side is fetched by itself, so that few pairs never move all rows
    pairs = save(pairs, "pairs")
    left = rows.select(F.col("doc_id").alias("a"), F.col("n_ngrams").alias("n_a"), F.col("columns").alias("row_a"))
    right = rows.select(F.col("doc_id").alias("b"), F.col("n_ngrams").alias("n_b"), F.col("columns").alias("row_b"))
    union = F.col("n_a") + F.col("n_b") - F.col("overlap")
    return (
        left.join(pairs, "a")
        .join(right.join(pairs, "b"), ["a", "b"])
        .withColumn("overlap", F.size(F.array_intersect("row_a", "row_b")))
        .where(100 * F.col("overlap") >= MIN_PERCENT * union)
        .select("a", "b")
    )


def _can_reach(left: str, right: str) -> Column:
    """Whether two documents that share this column first can be similar.

    Overlap and union of similar sets of n and m n-grams are so large that the
    overlap is at least MIN_PERCENT * (n + m) / (100 + MIN_PERCENT). It is at
    most what either row has from the column on.
    """
    sizes = F.col(f"{left}.n_ngrams") + F.col(f"{right}.n_ngrams")
    rest = F.least(f"{left}.rest", f"{right}.rest")
    return (100 + MIN_PERCENT) * rest >= MIN_PERCENT * sizes


def similar_links(rows: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar documents, from (doc_id, n_ngrams, columns).

    `columns` lists a row's shared columns, rarest first. Similar documents
    share one of their first few. In each such column all documents are first
    compared with one leader. That connects most of a group of copies; only
    documents outside a column's largest component are then compared with all
    that they aren't connected to.
    """
    spark = rows.sparkSession
    n_first = F.size("columns") - _least_overlap(F.col("n_ngrams")) + 1
    first = F.slice("columns", F.lit(1), n_first.cast("int"))
    postings = save(
        rows.select("doc_id", "n_ngrams", F.size("columns").alias("n_shared"), F.posexplode(first).alias("at", "column")).select(
            "column",
            F.struct("doc_id", "n_ngrams", (F.col("n_shared") - F.col("at")).alias("rest")).alias("member"),
            (F.col("n_shared") / F.col("n_ngrams")).alias("centrality"),
        ),
        "postings",
    )
    links = spark.createDataFrame([], "a bigint, b bigint")
    placed = postings.withColumn("component", F.col("member.doc_id"))
    ids = [f("member.doc_id", "other.doc_id").alias(name) for f, name in ((F.greatest, "a"), (F.least, "b"))]
    # the most central document first, as the original of a group of copies is, then any
    for leadership in (F.struct(-F.col("centrality"), "member.doc_id"), F.struct(F.xxhash64("member.doc_id"), "member.doc_id")):
        leaders = save(
            placed.groupBy("column")
            .agg(
                F.min_by(F.struct("member", "component"), leadership).alias("leader"),
                (F.min("component") < F.max("component")).alias("is_split"),
            )
            .where("is_split")
            .select("column", F.col("leader.member").alias("other"), F.col("leader.component").alias("other_component")),
            "leaders",
        )
        pairs = placed.join(leaders, "column").where((F.col("component") != F.col("other_component")) & _can_reach("member", "other"))
        links = save(links.union(_similar(pairs.select(ids).distinct(), rows)), "similar-pairs")
        found = connected_components(links)
        placed = save(
            postings.join(found, F.col("member.doc_id") == F.col("node"), "left").select(
                *postings.columns, F.coalesce("component", "member.doc_id").alias("component")
            ),
            "placed",
        )
    largest = save(
        placed.groupBy("column", "component")
        .agg(F.count("*").alias("n"), F.min("member.n_ngrams").alias("smallest"))
        .groupBy("column")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.min("smallest").alias("smallest"), F.count("*").alias("parts"))
        .where("parts > 1"),
        "largest-components",
    )
    reaches_any = (100 + MIN_PERCENT) * F.col("member.rest") >= MIN_PERCENT * (F.col("member.n_ngrams") + F.col("smallest"))
    outside = placed.join(largest, "column").where((F.col("component") != F.col("main")) & reaches_any)
    others = placed.select("column", F.col("member").alias("other"), F.col("component").alias("other_component"))
    pairs = outside.join(others, "column").where((F.col("component") != F.col("other_component")) & _can_reach("member", "other"))
    return links.union(_similar(pairs.select(ids).distinct(), rows))


def group_similar(docs: DataFrame, size: int = NGRAM_WORDS) -> DataFrame:
    """(doc_id, n_ngrams, component_id) of every document in `docs` (doc_id, text).

    Two documents are linked when the overlap of their n-gram sets is at least
    MIN_PERCENT of the union; component_id is the smallest id reachable by
    links. Null, empty and blank texts have no n-grams and no links.
    """
    sampled = F.rand(0) * docs.count() < SAMPLED_DOCUMENTS
    sets = save(ngram_sets(docs, size, F.col("doc_id").isNotNull() & sampled), "ngram-sets")
    classes = save(
        sets.where("n_ngrams > 0").groupBy("signature", "n_ngrams").agg(F.min("doc_id").alias("first_id")), "equal-sets"
    )
    entries = sets.agg(F.sum("n_ngrams")).first()[0] or 0
    n_blocks = max(1, -(-entries // BLOCK_ENTRIES))
    shared = (
        matrix_entries(docs.where("doc_id is not null"), n_blocks, frequent_ngrams(sets), size)
        .repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(shared_entries(n_blocks), SHARED_COLUMNS)
    )
    sizes = classes.select(F.col("first_id").alias("doc_id"), "n_ngrams", _bucket(F.col("first_id"), n_blocks).alias("bucket"))
    rows = (
        shared.groupBy("bucket")
        .cogroup(sizes.where("doc_id is not null").groupBy("bucket"))
        .applyInArrow(_candidate_rows, "doc_id bigint, n_ngrams bigint, columns array<bigint>")
    )
    found = connected_components(similar_links(save(rows, "candidate-rows")))
    grouped = save(
        classes.join(found, classes["first_id"] == found["node"], "left").select(
            "signature", "n_ngrams", F.coalesce("component", "first_id").alias("component_id")
        ),
        "classes",
    )
    return sets.join(grouped, ["signature", "n_ngrams"], "left").select(
        "doc_id", "n_ngrams", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text and others) with only the row of the smallest id from each group of similar ones.

    Of rows that share an id and a text, one stays, also if the text has no
    words. Rows without an id all stay.
    """
    rows = number_rows(docs)
    known = rows.where("row.doc_id is not null")
    groups = group_similar(known.select(F.col("row_id").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "row_id")
    members = known.select("row_id", F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("text")).join(groups, "row_id")
    wordless = F.col("n_ngrams") == 0
    first = (
        members.groupBy(
            F.when(~wordless, F.col("component_id")).alias("component"),
            F.when(wordless, F.struct("id", "text")).alias("same"),
        )
        .agg(F.min(F.struct("id", "text", "row_id")).alias("first"))
        .select("first.row_id")
    )
    kept = first.union(rows.where("row.doc_id is null").select("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its set of 5-word shingles and the group of similar documents it is in."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("n_ngrams", "n_shingles")
