"""How far the study's averages could be off by the mere choice of customers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Redrawn sets of customers. With so many, the share beyond a 2.5% bound is off by about 0.2%.
DRAWS = 5_000


def ratio_intervals(ratios: DataFrame, draws: int = DRAWS) -> DataFrame:
    """95% intervals of sum(top) / sum(bottom) per `name`, when customers are redrawn with replacement.

    `ratios` has a row (name, top, bottom) of integers per customer. In each
    redrawn set, a customer occurs as often as a Poisson number with mean 1
    says, so one pass over the rows serves all sets and none needs to meet
    another. Customers with equal numbers are drawn together. The numbers follow
    from the row itself, so a repeated task draws the same.
    """
    groups = ratios.groupBy("name", "top", "bottom").agg(F.count("*").alias("customers"))
    seeded = groups.withColumn("seed", F.shiftrightunsigned(F.xxhash64("name", "top", "bottom"), 1))
    # Few bytes but much work: spread over all cores, whatever the size.
    seeded = seeded.repartition(ratios.sparkSession.sparkContext.defaultParallelism, "seed")

    def redraw(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, top, bottom, customers, seed in batch.itertuples(index=False):
                times = np.random.default_rng(seed).poisson(customers, draws)
                total = sums.setdefault(name, np.zeros((2, draws), np.int64))
                total[0] += times * top
                total[1] += times * bottom
        for name, (top, bottom) in sums.items():
            yield pd.DataFrame({"name": name, "draw": np.arange(draws), "top": top, "bottom": bottom})

    redrawn = seeded.mapInPandas(redraw, "name string, draw int, top bigint, bottom bigint").groupBy("name", "draw").agg(F.sum("top").alias("top"), F.sum("bottom").alias("bottom"))
    ratio = F.try_divide("top", "bottom")
    bounds = redrawn.groupBy("name").agg(F.percentile(ratio, F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    estimates = ratios.groupBy("name").agg(F.try_divide(F.sum("top"), F.sum("bottom")).alias("estimate"))
    return estimates.join(bounds, "name").select("name", "estimate", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high"))


def study_average_intervals(moves: DataFrame, deposits: DataFrame) -> DataFrame:
    """Intervals of the average days to a reallocation, the deposits of a customer and the amount of a deposit.

    Takes the rows of `node_moves` and `customer_deposit_totals`. An average of
    nothing has NULL bounds.
    """
    moved = moves.where("duration is not null").groupBy("customer_id").agg(F.sum("duration").cast("bigint").alias("days"), F.count("*").alias("moves"))
    names = ["average_to_change_node", "avg_count_deposit", "avg_deposit"]
    count, total = F.col("count_deposit"), F.coalesce("total_amt", F.lit(0))
    per_customer = moved.select(F.lit(names[0]).alias("name"), F.col("days").alias("top"), F.col("moves").alias("bottom")).unionByName(
        deposits.select(
            F.inline(
                F.array(
                    F.struct(F.lit(names[1]).alias("name"), count.alias("top"), F.lit(1).cast("bigint").alias("bottom")),
                    F.struct(F.lit(names[2]).alias("name"), total.alias("top"), count.alias("bottom")),
                )
            )
        )
    )
    every = moves.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("average_name"))
    found = ratio_intervals(per_customer)
    return every.join(found, F.col("average_name") == F.col("name"), "left").select("average_name", "estimate", "low", "high")
