"""Approximate variants for very large histories.

They trade exactness for bounded memory per group: `percentile_approx`
keeps a quantile summary of fixed size, `approx_count_distinct` a
HyperLogLog++ sketch. Both merge partial states map-side, so a dominant
region or month is summarised before the shuffle. Returned quantiles are
actual values of the group, never interpolated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators import activity, allocations
from bankflow.operators.balances import STUDY_FIRST_MONTH_END, STUDY_MONTHS, monthly_closing_balance

# Summary size for percentile_approx: rank error at most 1/ACCURACY of n.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# count well inside 5% of the exact value.
DISTINCT_RSD = 0.01


def approx_reallocation_percentiles(moves: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per region: approximate median, 80th and 95th percentile of move days."""
    q = F.percentile_approx("duration", list(allocations.REALLOCATION_LEVELS), accuracy)
    return (
        moves.groupBy("region_id")
        .agg(q.alias("_q"))
        .select(
            "region_id",
            *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(allocations.REALLOCATION_COLUMNS)],
        )
    )


def approx_customers_per_region(nodes: DataFrame, regions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per region name: approximate distinct customers."""
    return (
        nodes.join(regions.select("region_id", "region_name"), "region_id", "inner")
        .groupBy("region_name")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def approx_monthly_active_customers(txns: DataFrame) -> DataFrame:
    """Monthly active customers. Monthly activity has one row per customer and
    month already, so counting its rows is exact and cheaper than a sketch."""
    return activity.monthly_active_customers(activity.monthly_activity(txns))


def approx_balance_quantiles(
    txns: DataFrame,
    first_month_end: dt.date | str = STUDY_FIRST_MONTH_END,
    months: int = STUDY_MONTHS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per month end: exact count of non-NULL balances and approximate quartiles and 99th percentile."""
    levels = [0.25, 0.5, 0.75, 0.99]
    names = ["q25", "q50", "q75", "q99"]
    balances = monthly_closing_balance(txns, first_month_end, months).where(
        F.col("closing_balance").isNotNull()
    )
    q = F.percentile_approx("closing_balance", levels, accuracy)
    return (
        balances.groupBy("month_end")
        .agg(F.count(F.lit(1)).alias("n_customers"), q.alias("_q"))
        .select("month_end", "n_customers", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
