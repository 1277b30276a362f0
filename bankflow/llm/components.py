"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.scratch import save


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    `links` has two columns of ids in any order; rows with a null and self
    links are ignored. Returns (node, component) for every node that is not
    itself the smallest of its component; every other id is its own component.

    Alternates two star operations until the graph is a forest of stars: each
    node hands its larger neighbours, then its smaller ones, to the smallest
    id it knows. The rounds grow with the logarithm of the longest path. Every
    round is written out, so hub nodes meet their rows in joins that Spark can
    split, and a lost executor costs one round at most.
    """
    left, right = links.columns
    edges = save(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "links",
    )
    while not _is_star_forest(edges):
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        lowest = save(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u")), "lowest")
        larger = save(
            both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct(),
            "larger",
        )
        root = save(larger.groupBy("a").agg(F.min("b").alias("m")), "root")
        smaller = larger.join(root, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = save(smaller.union(root).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node with a smaller neighbour has one, which has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(
        edges.select("b", F.lit(0)).distinct()
    )
    seen = ends.groupBy("id").agg(F.sum("up").alias("ups"), F.count("*").alias("n"))
    return seen.where("ups > 1 or (ups = 1 and n > 1)").isEmpty()
