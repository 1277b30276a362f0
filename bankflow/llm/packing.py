"""Packing documents into fixed-length sequences with little padding.

Each partition packs online in bounded space: it keeps a fixed number of open
windows, puts every piece where it fits best, and closes the fullest window
when none fits. The windows still open at the end of the partitions are merged
and cut anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.llm.scratch import save
from bankflow.llm.tokenizer import default_rank_file, encode, load_encoding

SEQUENCE_TOKENS = 2_048
END_ID = 1
OPEN_WINDOWS = 64
#: Partitions whose leftovers are merged together.
MERGED_PARTITIONS = 64
TEXTS_AT_ONCE = 256
ID_BYTES = 4
PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("packer", pa.int32()),
        ("window", pa.int64()),
        ("offset", pa.int64()),
        ("closed", pa.bool_()),
    ]
)
PIECE_COLUMNS = (
    "doc_id bigint, start bigint, ids binary, doc_tokens bigint, packer int, window bigint, offset bigint, closed boolean"
)


@dataclass
class OpenWindow:
    """Pieces (doc_id, start, ids, doc_tokens) placed so far, and the tokens they fill."""

    pieces: list[tuple[int, int, bytes, int]] = field(default_factory=list)
    filled: int = 0

    def add(self, piece: tuple[int, int, bytes, int], tokens: int) -> None:
        self.pieces.append(piece)
        self.filled += tokens


class WindowPacker:
    """Best-fit packing into at most `open_windows` open windows; `add` yields closed ones."""

    def __init__(self, size: int, open_windows: int) -> None:
        self.size, self.open_windows = size, open_windows
        self.open: list[OpenWindow] = []

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[OpenWindow]:
        """Place a document: whole windows as they are, the rest where it fits best."""
        total = len(ids)
        for start in range(0, total, self.size):
            part = ids[start : start + self.size]
            piece = (doc_id, start, part.astype("<u4").tobytes(), total)
            fitting = [w for w in self.open if w.filled + len(part) <= self.size]
            if len(part) == self.size:
                window = OpenWindow()
            elif fitting:
                window = max(fitting, key=lambda w: w.filled)
                self.open.remove(window)
            else:
                window = OpenWindow()
                if len(self.open) == self.open_windows:
                    fullest = max(self.open, key=lambda w: w.filled)
                    self.open.remove(fullest)
                    yield fullest
            window.add(piece, len(part))
            if window.filled == self.size:
                yield window
            else:
                self.open.append(window)


def _rows(packer: int, windows: Iterable[tuple[int, OpenWindow, bool]]) -> pa.RecordBatch:
    rows = []
    for number, window, closed in windows:
        offset = 0
        for doc_id, start, ids, total in window.pieces:
            rows.append((doc_id, start, ids, total, packer, number, offset, closed))
            offset += len(ids) // ID_BYTES
    columns = zip(*rows, strict=True) if rows else [[] for _ in PIECE]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE.types, strict=True)], schema=PIECE)


def pack_documents(
    docs: DataFrame,
    rank_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `sequence_tokens` tokens.

    Returns one row per piece of a document: (doc_id, start, ids, doc_tokens,
    sequence_id, offset). `ids` holds little-endian 32-bit token ids, `start`
    the document's tokens before the piece, `offset` the tokens before it in
    its sequence. A special token's string in a text becomes that token. Each document ends with `end_id`; a null or empty text
    consists of that alone. Only documents longer than a sequence and those in
    the merged leftovers are cut.
    """
    rank_file = rank_file or default_rank_file()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(rank_file), WindowPacker(sequence_tokens, open_windows)
        part, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                closed = []
                for doc_id, text in zip(ids.to_pylist(), texts.to_pylist(), strict=True):
                    tokens = np.append(encode(encoding, text, with_special=True), np.uint32(end_id))
                    for window in packer.add(doc_id, tokens):
                        closed.append((made, window, True))
                        made += 1
                yield _rows(part, closed)
        yield _rows(part, [(made + i, window, False) for i, window in enumerate(packer.open)])

    pieces = save(docs.select("doc_id", "text").mapInArrow(pack, PIECE_COLUMNS), "packed-pieces")
    whole = pieces.where("closed").withColumn("sequence_id", F.shiftleft(F.col("packer").cast("bigint"), 32) + F.col("window"))
    columns = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    return whole.select(columns).union(merge_leftovers(pieces.where("not closed"), sequence_tokens).select(columns))


def merge_leftovers(pieces: DataFrame, sequence_tokens: int) -> DataFrame:
    """Lay the pieces of open windows end to end and cut them into full sequences.

    Every group of MERGED_PARTITIONS partitions does so by itself and leaves
    one sequence at most that is not full.
    """
    group = F.col("packer").cast("bigint").bitwiseAND(-MERGED_PARTITIONS)
    before = Window.partitionBy("group").orderBy("packer", "window", "offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumns({"group": group, "tokens": F.expr(f"octet_length(ids) div {ID_BYTES}")}).withColumn(
        "begin", F.coalesce(F.sum("tokens").over(before), F.lit(0))
    )
    size = F.lit(sequence_tokens)
    first, last = F.floor(F.col("begin") / size), F.floor((F.col("begin") + F.col("tokens") - 1) / size)
    cut = placed.withColumn("number", F.explode(F.sequence(first, last))).withColumn(
        "skipped", F.greatest(F.col("number") * size - F.col("begin"), F.lit(0))
    )
    taken = F.least((F.col("number") + 1) * size, F.col("begin") + F.col("tokens")) - F.col("begin") - F.col("skipped")
    return cut.select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("ids").substr((F.col("skipped") * ID_BYTES + 1).cast("int"), (taken * ID_BYTES).cast("int")).alias("ids"),
        "doc_tokens",
        (F.lit(1 << 62) + F.shiftleft("group", 32) + F.col("number")).alias("sequence_id"),
        (F.col("begin") + F.col("skipped") - F.col("number") * size).alias("offset"),
    )


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select(
        "doc_id",
        "start",
        F.expr(f"octet_length(ids) div {ID_BYTES}").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
