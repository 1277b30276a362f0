"""Exact top-k search by inner product, with a ball tree per shard.

A node's ball bounds the inner product of any query with its vectors. Each
query visits nodes in the order of that bound and skips those below its current
k-th score. Queries search one shard first; the k-th scores found there are
shared with the search of all other shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.llm.scratch import save
from bankflow.llm.vectors import is_finite, matrix

K = 5
SCALE = 256
QUERY_STEP = 50
#: Vectors in one shard and queries in one block, about.
SHARD_ROWS = 8_192
BLOCK_QUERIES = 2_048
LEAF_ROWS = 256
FOUND = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Ball:
    """A node: the centre and radius of its vectors, and either these or two halves."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple[Ball, Ball] | None = None


def build_ball_tree(x: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Ball:
    """Halve the vectors along the line between two far ones until they fit in leaves."""
    points = x[rows]
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    ball = Ball(centre, float(distances.max()), rows)
    if len(rows) > leaf_rows and ball.radius > 0:
        one = points[distances.argmax()]
        other = points[np.linalg.norm(points - one, axis=1).argmax()]
        order = np.argsort(points @ (other - one), kind="stable")
        middle = len(rows) // 2
        ball.halves = tuple(build_ball_tree(x, rows[part], leaf_rows) for part in (order[:middle], order[middle:]))
    return ball


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point while every sum is exact there."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class BestScores:
    """The k best (score, then smaller id) of each query so far, and its k-th score."""

    def __init__(self, n_queries: int, k: int, known: np.ndarray) -> None:
        self.k, self.kth = k, known
        self.query, self.score, self.id = (np.array([], np.int64) for _ in range(3))
        self.n_queries = n_queries

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.query, self.score, self.id = query[best], score[best], ids[best]
        last = rank == self.k - 1
        self.kth[query[last]] = np.maximum(self.kth[query[last]], score[last])


def search_ball(
    ball: Ball, active: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, best: BestScores
) -> None:
    """Search a node for the `active` queries whose k-th score its bound reaches."""
    norms = np.linalg.norm(queries[active].astype(np.float64), axis=1)

    def bound(node: Ball, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        value = queries[rows] @ node.centre + lengths * node.radius
        return value + 1e-9 * np.abs(value) + 1e-6

    reached = bound(ball, active, norms) >= best.kth[active]
    active, norms = active[reached], norms[reached]
    if not len(active):
        return
    if ball.halves:
        first = bound(ball.halves[0], active, norms) >= bound(ball.halves[1], active, norms)
        for half, some in ((0, first), (1, ~first), (1, first), (0, ~first)):
            search_ball(ball.halves[half], active[some], queries, query_ids, x, ids, best)
        return
    scores = inner_products(queries[active], x[ball.rows])
    good = (scores >= best.kth[active][:, None]) & (query_ids[active][:, None] != ids[ball.rows][None, :])
    row, column = np.nonzero(good)
    best.offer(active[row], scores[row, column], ids[ball.rows][column])


def search_shard(k: int):
    """Best k of one shard for one block of queries, given the k-th scores known so far."""

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        best = BestScores(0, k, np.array([]))
        query_ids = block["vec_id"].to_numpy()
        if shard.num_rows and block.num_rows:
            x, ids, queries = matrix(shard, "vector"), shard["vec_id"].to_numpy(), matrix(block, "vector")
            known = block["kth"].to_numpy().astype(np.float64)
            best = BestScores(len(queries), k, np.where(np.isnan(known), -np.inf, known))
            tree = build_ball_tree(x.astype(np.float64), np.arange(len(x)))
            search_ball(tree, np.arange(len(queries)), queries, query_ids, x, ids, best)
        return pa.table({"query_id": query_ids[best.query], "vec_id": best.id, "score": best.score})

    return search


def _dealt(rows: Column, salt: int, parts: Column) -> Column:
    return F.pmod(F.xxhash64(rows, F.lit(salt)), parts).cast("int")


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The k best other vectors of every query: (query_id, rank, vec_id, score).

    `vectors` has (vec_id, vector), with integer components; `is_query` tells
    which rows are queries. Every other row of the same length is a candidate.
    Ties go to the smaller vec_id; with fewer candidates than k, all are returned.
    """
    kept = save(vectors.select("vec_id", "vector", F.size("vector").alias("width"), is_query.alias("is_query")), "integer-vectors")
    rows, n_queries = kept.agg(F.count("*"), F.count_if("is_query")).first()
    n_shards, n_blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-n_queries // BLOCK_QUERIES))
    shards = kept.select(
        "vec_id", "vector", "width", _dealt(F.col("vec_id"), 1, F.lit(n_shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    )
    queries = kept.where("is_query").withColumn("block", _dealt(F.col("vec_id"), 2, F.lit(n_blocks)))
    home = F.col("block") % n_shards
    key = ["width", "shard", "block"]

    def searched(some_shards: DataFrame, some_queries: DataFrame) -> DataFrame:
        # toDF gives the two sides, which stem from one table, columns of their own
        renamed = some_queries.toDF(*some_queries.columns)
        grouped = some_shards.groupBy(key).cogroup(renamed.groupBy(key))
        return save(grouped.applyInArrow(search_shard(k), FOUND), "best-of-shards")

    unknown = F.lit(None).cast("bigint").alias("kth")
    found = searched(shards.where(F.col("shard") == home), queries.select("vec_id", "vector", *key[:1], home.alias("shard"), "block", unknown))
    if n_shards > 1:
        kth = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
        others = F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: s != home)
        informed = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "vector", "width", F.explode(others).alias("shard"), "block", "kth"
        )
        found = found.union(searched(shards.where(F.col("shard") != home), informed))
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest other embeddings of every QUERY_STEP-th one, on an integer scale."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite("embedding"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return top_k(embeddings.select("vec_id", scaled.alias("vector")), F.col("vec_id") % QUERY_STEP == 0)
