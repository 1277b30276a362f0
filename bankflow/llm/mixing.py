r"""Mixing sources to target weights by a low-discrepancy schedule.

Golden-ratio points, mapped through the cumulative targets, say which source
fills each slot of the mix. Each source's documents, in shuffled order, form a
stream of words that is cut into blocks of equal length, one for each of its
slots. A source whose target exceeds its size starts again from the front.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.llm.scratch import number_rows, save

GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
#: Slots of the source with the smallest target, about, and the most of all.
SLOTS_OF_SMALLEST = 200
MAX_SLOTS = 50_000_000
LEAST_BLOCK_WORDS = 32
#: Rows whose running sum one task forms at a time, about.
PIECE_ROWS = 1_000
#: Equal parts of the unit interval in which points look for their source.
INTERVAL_PARTS = 4_096


class Mix(NamedTuple):
    """documents: (doc_id, size, source, source_size, target); blocks: (doc_id, slot, repeat, start, words)."""

    documents: DataFrame
    blocks: DataFrame


def count_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Words that each source gives to the mix: `sizes` (source, source_size) with source_no and target.

    Sources in code-point order, null last, get the weights in turn and share
    `share` times the total. Targets stop at `max_repeats` times the source's
    size, and the excess is reshared by weight until none is above. The
    sources with the least room for their weight fill up first, so the common
    rate of the others follows from running sums in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room_per_weight", "source_no")
    fuller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    others = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rated = (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", cycle[F.col("source_no") % len(weights)])
        .withColumn("room", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everyone) * F.lit(float(share)))
        .withColumn("left", F.col("left") - F.coalesce(F.sum("room").over(fuller), F.lit(0.0)))
        .withColumn("rate", F.col("left") / F.sum("weight").over(others))
        .withColumn("rate", F.max(F.when(F.col("rate") < F.col("room_per_weight"), F.col("rate"))).over(everyone))
    )
    target = F.least("room", F.coalesce(F.col("rate") * F.col("weight"), F.col("room")))
    return rated.withColumn("target", target).select(*sizes.columns, "source_no", "target")


def with_sum_before(df: DataFrame, order: str, amount: Column, name: str) -> DataFrame:
    """Add the sum of `amount` over the earlier rows of the same source_no.

    `piece` numbers stretches of the order. Each is summed by itself and then
    shifted by the sum of those before it, so no source is sorted in one task.
    """
    at_piece = Window.partitionBy("source_no").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    in_piece = Window.partitionBy("source_no", "piece").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy("source_no", "piece").agg(F.sum(amount).alias("piece_sum"))
    shifts = sums.select("source_no", "piece", F.coalesce(F.sum("piece_sum").over(at_piece), F.lit(0)).alias("shift"))
    within = df.withColumn(name, F.coalesce(F.sum(amount).over(in_piece), F.lit(0)))
    return within.join(shifts, ["source_no", "piece"]).withColumn(name, F.col(name) + F.col("shift")).drop("shift", "piece")


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix, (source_no, slot, rank), from (source_no, target).

    Slot n goes to the source whose part of the cumulative targets holds the
    fraction of n times the golden ratio; rank counts the source's earlier
    slots. A source too small to be hit gets one slot at the end.
    """
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = targets.where("target >= 0.5").withColumn("until", F.sum("target").over(up_to))
    total, smallest = wanted.agg(F.max("until"), F.min("target")).first()
    total = total or 0.0
    block_words = max(LEAST_BLOCK_WORDS, (smallest or 0) / SLOTS_OF_SMALLEST, total / MAX_SLOTS)
    n_slots = math.ceil(total / block_words)
    parts = wanted.select(
        "source_no",
        ((F.col("until") - F.col("target")) / total).alias("from"),
        F.when(F.col("until") >= total, 1.0).otherwise(F.col("until") / total).alias("until"),
    ).withColumn(
        "part", F.explode(F.sequence(F.floor(F.col("from") * INTERVAL_PARTS), F.floor(F.col("until") * INTERVAL_PARTS)))
    )
    points = (
        targets.sparkSession.range(n_slots)
        .select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN_RATIO) % 1.0).alias("point"))
        .withColumn("part", F.floor(F.col("point") * INTERVAL_PARTS))
    )
    hit = points.join(parts, "part").where("point >= from and point < until").select("source_no", "slot")
    missed = wanted.join(hit, "source_no", "left_anti").select("source_no", (F.col("source_no") + n_slots).alias("slot"))
    slots = hit.union(missed).withColumn("piece", F.floor(F.col("slot") / PIECE_ROWS))
    return with_sum_before(slots, "slot", F.lit(1), "rank")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mix:
    """Plan a mix of `docs` in which every source has its target number of words.

    Documents without words (null, empty or blank texts) get no block. A long
    document may lie in several blocks, and one that repeats in several slots.
    The same rows give the same mix: documents are shuffled by a hash of their
    id, or of their text if they have none.
    """
    mix = plan_mix(measure_rows(docs, F.monotonically_increasing_id(), doc_id, text, source), weights, share, max_repeats)
    return Mix(mix.documents.drop("row_id"), mix.blocks.drop("row_id"))


def measure_rows(
    docs: DataFrame, row_id: Column, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """(row_id, doc_id, source, size, text_hash) of every row, as a written table."""
    return save(
        docs.select(
            row_id.alias("row_id"),
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            count_words(F.col(text)).alias("size"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "word-counts",
    )


def plan_mix(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> Mix:
    """The mix of measured rows; both of its tables also have the row_id, as ids may be null or repeated."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = save(source_targets(sizes, weights, share, max_repeats), "source-targets")
    slots = save(slot_schedule(targets), "mix-slots")
    streams = targets.join(slots.groupBy("source_no").agg(F.count("*").alias("n_slots")), "source_no").withColumns(
        {
            "stream_words": F.round("target").cast("bigint"),
            "block_words": F.ceil(F.round("target") / F.col("n_slots")),
            "name": F.col("source"),
        }
    ).drop("source")

    shuffle_hash = F.when(F.col("doc_id").isNull(), F.col("text_hash")).otherwise(F.xxhash64("doc_id"))
    place = F.pmod(shuffle_hash, F.lit(1 << 40)) / float(1 << 40)
    shuffled = (
        sized.where("size > 0")
        .join(streams, sized["source"].eqNullSafe(F.col("name")))
        .withColumn("piece", F.floor(place * F.ceil(F.col("n_docs") / PIECE_ROWS)))
        .withColumn("order", F.struct(place, "doc_id", "text_hash", "row_id"))
    )
    placed = with_sum_before(shuffled, "order", F.col("size"), "at")
    repeats = F.sequence(F.lit(0), F.ceil(F.lit(float(max_repeats))).cast("int") - 1)
    begin, end = F.col("begin"), F.col("end")
    laid = (
        placed.withColumn("repeat", F.explode(repeats))
        .withColumn("begin", F.col("at") + F.col("repeat") * F.col("source_size"))
        .withColumn("end", F.least(begin + F.col("size"), F.col("stream_words")))
        .where("begin < end")
        .withColumn("rank", F.explode(F.sequence(F.expr("begin div block_words"), F.expr("(end - 1) div block_words"))))
    )
    block_begin = F.greatest(begin, F.col("rank") * F.col("block_words"))
    block_end = F.least(end, (F.col("rank") + 1) * F.col("block_words"))
    blocks = laid.join(slots, ["source_no", "rank"]).select(
        "row_id", "doc_id", "slot", "repeat", (block_begin - begin).alias("start"), (block_end - block_begin).alias("words")
    )
    known = targets.select(F.col("source").alias("name"), "source_size", "target")
    documents = sized.join(known, sized["source"].eqNullSafe(known["name"])).drop("name", "text_hash")
    return Mix(documents, blocks)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """`docs` as the mix orders them: one row each time a document's first word is taken.

    Needs the columns doc_id, text and source.
    """
    rows = number_rows(docs)
    blocks = plan_mix(measure_rows(rows, F.col("row_id"), "row.doc_id", "row.text", "row.source"), **options).blocks
    order = blocks.where("start = 0").select("row_id", F.col("doc_id").alias("mix_id"), "slot")
    mixed = rows.join(order, "row_id").repartitionByRange("slot", "mix_id")
    return mixed.sortWithinPartitions("slot", "mix_id").select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of the documents: its size, its source's size and target, and the words that the mix takes from it."""
    mix = plan_mix(measure_rows(spark.read.parquet(f"{data_dir}/documents.parquet"), F.monotonically_increasing_id()))
    taken = mix.blocks.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, "row_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )
