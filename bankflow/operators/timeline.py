"""A clean history of which node held each customer when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import stay_order_key

#: The last day there is; open stays end then.
LAST_DAY = dt.date(9999, 12, 31)
STAY = "struct<end: date, region_id: int, node_id: int>"
RUN = "struct<day: date, region_id: int, node_id: int>"


def _holder_changes(steps: Column) -> Column:
    """Sweep over a customer's sorted steps (day, starts, stay); the days on which its holder changes.

    `open` holds the stays that have begun and not ended, in the order of their
    first days, so the last of them holds the customer. A day's ends come
    before the stay that starts on it, which then replaces what they found.
    """

    def sweep(state: Column, step: Column) -> Column:
        begun = F.when(step["starts"], F.array_append(state["open"], step["stay"])).otherwise(state["open"])
        still_open = F.filter(begun, lambda stay: stay["end"] >= step["day"])
        holder = F.try_element_at(still_open, F.lit(-1))
        earlier = F.filter(state["runs"], lambda run: run["day"] < step["day"])
        last = F.try_element_at(earlier, F.lit(-1))
        same = last["region_id"].eqNullSafe(holder["region_id"]) & last["node_id"].eqNullSafe(holder["node_id"])
        run = F.struct(step["day"].alias("day"), holder["region_id"].alias("region_id"), holder["node_id"].alias("node_id"))
        runs = F.when(same, earlier).otherwise(F.array_append(earlier, run))
        return F.struct(still_open.alias("open"), runs.alias("runs"))

    start = F.struct(F.array().cast(f"array<{STAY}>").alias("open"), F.array().cast(f"array<{RUN}>").alias("runs"))
    return F.aggregate(steps, start, sweep, lambda state: state["runs"])


def allocation_timeline(nodes: DataFrame) -> DataFrame:
    """Per customer, the periods that one node held it; they never overlap.

    The last stay in stay order that covers a day holds it, so an earlier stay
    that outlasts a later one holds again afterwards. Stays without a node are
    ignored, as are those that end before they start.

    Of the stays that begin on one day, the last in stay order covers all days
    of the others, so one per customer and day is enough. However often stays
    repeat, a customer then has no more of them than the calendar has days,
    and one sweep over their first and last days finds all periods.
    """
    end = F.coalesce("end_date", F.lit(LAST_DAY))
    stays = (
        nodes.where(F.col("node_id").isNotNull() & (F.col("start_date") <= end))
        .groupBy("customer_id", "start_date")
        .agg(F.max_by(F.struct(end.alias("end"), "region_id", "node_id"), stay_order_key()).alias("stay"))
    )
    begins = F.struct(F.col("start_date").alias("day"), F.lit(True).alias("starts"), "stay")
    ends = F.struct(F.date_add("stay.end", 1).alias("day"), F.lit(False).alias("starts"), F.lit(None).cast(STAY).alias("stay"))
    both = F.when(F.col("stay.end") < F.lit(LAST_DAY), F.array(begins, ends)).otherwise(F.array(begins))
    runs = stays.groupBy("customer_id").agg(F.array_sort(F.flatten(F.collect_list(both))).alias("steps")).select(
        "customer_id", _holder_changes(F.col("steps")).alias("runs")
    )
    following = F.slice("runs", 2, F.size("runs"))
    periods = F.zip_with(
        "runs", following, lambda run, after: F.struct(run["region_id"].alias("region_id"), run["node_id"].alias("node_id"), run["day"].alias("valid_from"), after["day"].alias("next"))
    )
    return (
        runs.select("customer_id", F.inline(periods))
        .where(F.col("node_id").isNotNull())
        .select("customer_id", "region_id", "node_id", "valid_from", F.coalesce(F.date_sub("next", 1), F.lit(LAST_DAY)).alias("valid_to"))
    )


def node_survival_curve(periods: DataFrame, as_of: dt.date = dt.date(2020, 4, 30)) -> DataFrame:
    """Per region, the share of stays that last longer than so many days, from the rows of `allocation_timeline`.

    This is the product-limit estimate: a stay that hasn't ended by `as_of`
    counts among those at risk up to its length so far, and never as ended.
    Stays are counted per region and length before they are put in order.
    """
    begun = periods.where(F.col("valid_from") <= F.lit(as_of))
    days = (F.datediff(F.least("valid_to", F.lit(as_of)), "valid_from") + 1).alias("days")
    lengths = begun.groupBy("region_id", days).agg(F.count("*").alias("stays"), F.count_if(F.col("valid_to") < F.lit(as_of)).alias("ended"))
    longest_first = Window.partitionBy("region_id").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("region_id").orderBy("days")
    return (
        lengths.withColumn("at_risk", F.sum("stays").over(longest_first))
        .withColumn("share_staying", F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first))
        .where("ended > 0")
        .select("region_id", "days", "at_risk", "ended", "share_staying")
    )
