"""Compression of vectors to short codes, in exact integer arithmetic.

Vectors are scaled to integers and cut into parts. Each part is replaced by the
number of the nearest entry in a small codebook, which is learnt in rounds of
assigning all parts and averaging those assigned to an entry. Distances come
from matrix products of floating-point numbers, which are fast but exact only
up to 2^53. So integers are split into limbs of few enough bits, and the
products of limbs are put together again as 64-bit integers. Results don't
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.scratch import save
from bankflow.llm.vectors import is_finite, matrix

SCALE = 1_024
PARTS = 4
#: Entries of a codebook; a code holds one byte per part.
ENTRIES = 256
ROUNDS = 4
#: Scaled components stay below this, so that squared distances of up to 4,096 components fit in 64 bits.
LARGEST = 1 << 24
#: Vectors compared with the codebooks at a time.
BLOCK_ROWS = 4_096


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as sums of limbs, the i-th times 2^(i * bits); only the last one holds signs."""
    found = []
    while x.size and np.abs(x).max() >= 1 << bits:
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def exact_dots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of all rows of x with all rows of y, as 64-bit integers."""
    # Sums of `width` products of two limbs stay within 2^53, up to which floating-point integers are exact.
    width = max(1, x.shape[1])
    bits = (53 - (width - 1).bit_length()) // 2
    total = np.zeros((len(x), len(y)), np.int64)
    y_limbs = limbs(y, bits)
    for i, a in enumerate(limbs(x, bits)):
        for j, b in enumerate(y_limbs):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and position within the part."""

    entries: np.ndarray

    def assign(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest entry, squared distance to it) of every part; the first of equally near entries."""
        parts, _, width = self.entries.shape
        nearest = np.empty((len(x), parts), np.int64)
        errors = np.empty((len(x), parts), np.int64)
        for part, book in enumerate(self.entries):
            own = x[:, part * width : (part + 1) * width]
            distances = (book * book).sum(axis=1) - 2 * exact_dots(own, book)
            nearest[:, part] = distances.argmin(axis=1)
            errors[:, part] = (own * own).sum(axis=1) + distances[np.arange(len(x)), nearest[:, part]]
        return nearest, errors

    def decode(self, code: str) -> np.ndarray:
        """The scaled vector that a code stands for."""
        return np.concatenate([book[i] for book, i in zip(self.entries, bytes.fromhex(code), strict=True)])

    def checksum(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def scaled_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """Vectors as integers, floor(scale * x) of each component, in a written table (vec_id, label, vector).

    Left out are vectors that are null or empty or hold a component that is
    null, not finite or too large for exact distances (LARGEST). Shorter
    vectors are filled up with zeros, to one length that all parts share.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = is_finite("embedding") & ~F.exists("embedding", lambda x: F.abs(x.cast("double") * scale) >= LARGEST - 1)
    kept = save(
        vectors.where(usable).select("vec_id", "label", F.transform(whole, lambda x: x.cast("int")).alias("vector")),
        "scaled-vectors",
    )
    low, high = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    width = -(-(high or parts) // parts) * parts
    if low == width:
        return kept
    zeros = F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))
    return kept.withColumn("vector", F.concat("vector", zeros))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            rows = pa.Table.from_batches([batch.slice(low, BLOCK_ROWS)])
            yield rows, matrix(rows, "vector").astype(np.int64)


def mean_entries(kept: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean of the parts assigned to it, rounded down; unused ones stay."""
    shape = books.entries.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*shape[:2], shape[2] + 1), np.int64)  # a count before each sum
        for _, x in _blocks(batches):
            nearest, _ = books.assign(x)
            for part in range(shape[0]):
                own = np.column_stack([np.ones(len(x)), x[:, part * shape[2] : (part + 1) * shape[2]]])
                # Exact as well: a block sums at most BLOCK_ROWS integers below LARGEST.
                chosen = nearest[:, part] == np.arange(shape[1])[:, None]
                total[part] += (chosen.astype(np.float64) @ own).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "total"])

    found = kept.select("vector").mapInArrow(sums, "at bigint, total bigint").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((*shape[:2], shape[2] + 1), np.int64)
    total.ravel()[found["at"].to_numpy()] = found["total"].to_numpy()
    count = total[:, :, :1]
    return Codebooks(np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), books.entries))


def fit_codebooks(kept: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for `scaled_vectors`, learnt from all of them.

    They begin as the vectors with the smallest ids; of repeated ids, the
    smaller vectors come first. With fewer vectors than entries there are
    fewer entries. Without any vector there is a single entry of zeros.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code holds one byte per part, so a codebook has 1 to 256 entries")
    first = [row["vector"] for row in kept.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    start = np.array(first or [[0] * parts], np.int64)
    books = Codebooks(np.stack(np.split(start, parts, axis=1)))
    for _ in range(rounds):
        books = mean_entries(kept, books)
    return books


def encode_vectors(kept: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error) of `scaled_vectors`: the code in hex digits, and its squared distance from the vector."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _blocks(batches):
            nearest, errors = books.assign(x)
            codes = pa.array([code.tobytes() for code in nearest.astype(np.uint8)], pa.binary())
            ids, labels = (rows[c].combine_chunks() for c in ("vec_id", "label"))
            yield pa.RecordBatch.from_arrays([ids, labels, codes, pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"])

    kinds = dict(kept.dtypes)
    coded = kept.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error bigint")
    return coded.withColumn("code", F.lower(F.hex("code")))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of all embeddings of its label, and the codebooks' checksum."""
    kept = scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    books = fit_codebooks(kept)
    coded = save(encode_vectors(kept, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.checksum()).alias("codebooks_sha256")
    )
