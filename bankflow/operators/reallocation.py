"""The next reallocation: every customer to another node, nodes evenly filled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.operators.allocations import current_allocation
from bankflow.operators.sequence import walk

#: Parts that a node's customers are numbered in, so that no task holds a whole region.
PARTS = 1_024


def _ranked_nodes(nodes: DataFrame, held: DataFrame) -> DataFrame:
    """Every node of every region, the fullest first, with its region's totals.

    `first_gets` is how many customers the fullest node receives: an even share,
    or all customers of the other nodes if these are fewer.
    """
    every = nodes.where("node_id is not null").select("region_id", "node_id").distinct()
    filled = held.groupBy(F.col("region_id").alias("_region"), F.col("node_id").alias("_node")).agg(F.count("*").alias("n"))
    same = F.col("region_id").eqNullSafe(F.col("_region")) & (F.col("node_id") == F.col("_node"))
    region = Window.partitionBy("region_id")
    n = F.coalesce("n", F.lit(0))
    ranked = every.join(filled, same, "left").select(
        F.col("region_id").alias("region"),
        F.col("node_id").alias("node"),
        (F.row_number().over(region.orderBy(n.desc(), "node_id")) - 1).alias("rank"),
        F.count("*").over(region).alias("n_nodes"),
        F.sum(n).over(region).alias("total"),
        F.max(n).over(region).alias("fullest"),
    )
    return ranked.where("n_nodes > 1").withColumn(
        "first_gets", F.least(F.ceil(F.col("total") / F.col("n_nodes")), F.col("total") - F.col("fullest"))
    )


def plan_reallocation(nodes: DataFrame, as_of: dt.date | str = dt.date(2020, 4, 30)) -> DataFrame:
    """For each customer allocated on `as_of`, another node of the region to move to.

    The numbers of customers that a region's nodes receive differ by at most 1,
    unless one node holds too many for that: it then receives all customers of
    the others, and they share its own evenly. Customers of regions with a
    single node are left out.

    A region's customers stand in a circle, those of the fullest node first. Its
    places stand in the same order of nodes, turned by as many as the fullest
    node receives. As no node holds more than the first, nobody meets a place on
    their own node.
    """
    held = current_allocation(nodes, as_of).select("customer_id", "region_id", "node_id")
    ranked = _ranked_nodes(nodes, held)
    on_node = F.col("region_id").eqNullSafe(F.col("region")) & (F.col("node_id") == F.col("node"))
    part = F.pmod(F.xxhash64("customer_id"), F.lit(PARTS))
    placed = held.join(ranked, on_node).select(
        *held.columns, "n_nodes", "total", "first_gets", (F.col("rank") * PARTS + part).alias("part")
    )
    numbered = walk(placed, "region_id", ["part", "customer_id"], piece=F.col("part"), position="number")

    place = (F.col("number") - 1 + F.col("first_gets")) % F.col("total")
    after = F.col("place") - F.col("first_gets")
    left, others = F.col("total") - F.col("first_gets"), F.col("n_nodes") - 1
    # the other nodes receive `each` customers, the first `extra` of them one more
    each, extra = F.floor(left / others), left % others
    to_larger = extra * (each + 1)
    rank = (
        F.when(after < 0, 0)
        .when(after < to_larger, 1 + F.floor(after / (each + 1)))
        .otherwise(1 + extra + F.floor((after - to_larger) / F.greatest(each, F.lit(1))))
    )
    moved = numbered.withColumn("place", place).select(*held.columns, rank.cast("int").alias("new_rank"))
    targets = ranked.select("region", F.col("node").alias("new_node_id"), "rank")
    return moved.join(
        targets, F.col("region_id").eqNullSafe(F.col("region")) & (F.col("new_rank") == F.col("rank"))
    ).select(*held.columns, "new_node_id")
