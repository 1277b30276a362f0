"""Near-duplicate vectors by an exact metric range join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other.
A few pivots partition the vectors into cells. By the triangle inequality, a
vector can only have neighbours in a cell whose pivot is at most twice that
distance farther away than its own, and is copied to those cells alone. Pairs
of blocks within cells are then joined independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.components import connected_components
from bankflow.llm.scratch import save
from bankflow.llm.vectors import is_finite, matrix

MIN_COSINE = 0.93
#: Vectors in one cell and in one block of a cell, about.
CELL_ROWS = 4_096
BLOCK_ROWS = 2_048
#: Most pivots; they are held by every task.
MAX_PIVOTS = 64
PLACED = "vec_id bigint, vector array<double>, copies bigint, kind string, cell int, near array<int>"
LINKED = "vec_id bigint, links bigint, leader bigint"


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest component so that no square over- or underflows."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _as_lists(x: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())


def assign_cells(vectors: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Each vector's unit form, the cell of its nearest pivot, and the cells within reach."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for width in set(table["width"].to_pylist()):
                rows = table.filter(pa.compute.equal(table["width"], width))
                units = unit_rows(matrix(rows, "vector"))
                centres = np.zeros((len(pivots), width))
                shared = min(width, pivots.shape[1])
                centres[:, :shared] = pivots[:, :shared]
                squares = 1.0 + (centres**2).sum(axis=1) - 2.0 * units @ centres.T
                distances = np.sqrt(np.maximum(squares, 0.0))
                near = distances <= distances.min(axis=1, keepdims=True) + 2 * reach + 1e-6
                lists = pa.array([np.flatnonzero(n) for n in near], pa.list_(pa.int32()))
                cells = pa.array(distances.argmin(axis=1), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c].combine_chunks() for c in ("vec_id",)), _as_lists(units), *(rows[c].combine_chunks() for c in ("copies", "kind")), cells, lists],
                    ["vec_id", "vector", "copies", "kind", "cell", "near"],
                )

    return vectors.mapInArrow(assign, PLACED)


def link_blocks(min_cosine: float):
    """Join two blocks (or one with itself): links of each vector, and a spanning set of them."""

    def link(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        x, side = matrix(table, "vector"), table["side"].to_numpy()
        alone = side[0] == 0
        low, high = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        close = x[low] @ x[high].T >= min_cosine - 1e-15
        if alone:
            np.fill_diagonal(close, False)
        rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        close, low, high = close[np.ix_(rows, columns)], low[rows], high[columns]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, low, close @ copies[high])
        if not alone:
            np.add.at(links, high, copies[low] @ close)
        leader, before = ids.copy(), None
        while len(low) and not np.array_equal(leader, before):
            before = leader.copy()
            far = np.iinfo(np.int64).max
            leader[low] = np.minimum(leader[low], np.where(close, leader[high][None, :], far).min(axis=1))
            leader[high] = np.minimum(leader[high], np.where(close, leader[low][:, None], far).min(axis=0))
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "leader": leader[found]})

    return link


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and groups of similar vectors, from (vec_id, embedding, label).

    Vectors are compared when their labels are equal and not null, by cosine in
    double precision. Null, empty and zero vectors, those with a null or
    non-finite component, and those of another length link with nothing.
    Returns (vec_id, n_links, component_id) for every row: how many other
    vectors it is linked to directly, and the smallest vec_id reachable by
    links, itself included. Equal vectors are joined once and counted by their
    number of copies.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("label").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        "vec_id",
        F.when(usable, F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))).alias("kind"),
        F.when(usable, value).alias("vector"),
    )
    distinct = save(
        rows.where("kind is not null")
        .groupBy("kind", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector")),
        "distinct-vectors",
    )
    largest = distinct.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    n_pivots = max(1, min(MAX_PIVOTS, -(-largest // CELL_ROWS)))
    chosen = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").collect()
    width = max((len(row[0]) for row in chosen), default=1)
    pivots = np.zeros((max(1, len(chosen)), width))
    for pivot, row in zip(pivots, chosen, strict=False):
        pivot[: len(row[0])] = unit_rows(np.array([row[0]]))[0]
    placed = save(assign_cells(distinct, pivots, float(np.sqrt(2 - 2 * min_cosine))), "placed-vectors")

    blocks = save(
        placed.groupBy("kind", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks")), "cells"
    )
    own = F.struct("cell", F.pmod(F.xxhash64("vec_id"), "n_blocks").cast("int").alias("block"))
    homes = placed.join(blocks, ["kind", "cell"]).withColumn("home", own)
    visits = (
        homes.select("vec_id", "vector", "copies", "kind", "home", F.explode("near").alias("cell"))
        .join(blocks, ["kind", "cell"])
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("visited", F.struct("cell", "block"))
    )
    found = save(
        visits.select(
            "vec_id",
            "vector",
            "copies",
            "kind",
            F.least("home", "visited").alias("low"),
            F.greatest("home", "visited").alias("high"),
            # -1 and 1 for the two blocks of a pair, 0 for a block that meets itself
            F.when(F.col("home") == F.col("visited"), 0).when(F.col("home") < F.col("visited"), -1).otherwise(1).alias("side"),
        )
        .groupBy("kind", "low", "high")
        .applyInArrow(link_blocks(min_cosine), LINKED),
        "vector-links",
    )
    groups = connected_components(found.select("vec_id", "leader"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_distinct = save(
        distinct.join(counts, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "kind",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "distinct-groups",
    )
    return rows.join(of_distinct, ["kind", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one its group keeps."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
