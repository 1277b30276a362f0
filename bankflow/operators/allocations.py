"""Allocation history analyses: which node and region serves each customer,
and how long customers stay on a node before they are moved.

All functions are lazy DataFrame transformations over `customer_nodes`
(customer_id, region_id, node_id, start_date, end_date) and, where named,
the `regions` dimension. Joins with regions are plain equi-joins: the planner
broadcasts the dimension when its measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import month_ends, round_half_away_div, stay_order_key
from bankflow.operators.sequence import walk_stays

# Percentile levels of the reallocation study: median, 80th and 95th.
REALLOCATION_LEVELS = (0.5, 0.8, 0.95)
REALLOCATION_COLUMNS = ("median", "pctil80", "pctil95")


def total_unique_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct node ids times distinct region ids (the study's node count).

    A product of two counts, not a count of observed pairs; 0 on no rows.
    """
    return nodes.agg(
        (F.count_distinct("node_id") * F.count_distinct("region_id"))
        .cast("long")
        .alias("total_unique_nodes")
    )


def observed_node_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct (region_id, node_id) pairs present; a node id in two regions counts twice."""
    return nodes.where(F.col("node_id").isNotNull()).agg(
        F.count_distinct("region_id", "node_id").cast("long").alias("observed_node_pairs")
    )


def _with_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    return nodes.join(regions.select("region_id", "region_name"), "region_id", "inner")


def nodes_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region name: allocation rows and distinct non-NULL node ids."""
    return (
        _with_region(nodes, regions)
        .groupBy("region_name")
        .agg(
            F.count(F.lit(1)).alias("number_of_nodes"),
            F.count_distinct("node_id").alias("num_unique_nodes"),
        )
    )


def customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region name: distinct customers ever allocated there."""
    return (
        _with_region(nodes, regions)
        .groupBy("region_name")
        .agg(F.count_distinct("customer_id").alias("num_unique_customer"))
    )


def region_switch_check(nodes: DataFrame) -> DataFrame:
    """Customer-region pairs beyond each customer's first (0 when none switch)."""
    return nodes.agg(
        (F.count_distinct("customer_id", "region_id") - F.count_distinct("customer_id"))
        .cast("long")
        .alias("extra_region_count")
    )


def region_switch_customers(nodes: DataFrame) -> DataFrame:
    """Customers seen in two or more regions, with their first and last region."""
    key = stay_order_key()
    return (
        nodes.groupBy("customer_id")
        .agg(
            F.count_distinct("region_id").alias("region_count"),
            F.min_by("region_id", key).alias("first_region_id"),
            F.max_by("region_id", key).alias("last_region_id"),
        )
        .where(F.col("region_count") >= 2)
    )


def allocation_history(nodes: DataFrame) -> DataFrame:
    """Every stay with its length in days and its 1-based position, sorted by customer.

    Within a customer the rows come in position order, which also lets the
    final sort split one customer's long history across partitions.
    """
    walked = walk_stays(nodes, position="row_num")
    return walked.select(
        *nodes.columns,
        F.datediff("end_date", "start_date").alias("diff_date"),
        "row_num",
    ).orderBy(F.asc_nulls_last("customer_id"), "row_num")


def _next_stay(nodes: DataFrame) -> DataFrame:
    walked = walk_stays(nodes, ["node_id", "region_id", "start_date"], next="_next")
    return walked.select(
        "customer_id",
        "region_id",
        "node_id",
        "start_date",
        F.col("_next.node_id").alias("next_node_id"),
        F.col("_next.region_id").alias("next_region_id"),
        F.col("_next.start_date").alias("next_start_date"),
    )


def node_moves(nodes: DataFrame) -> DataFrame:
    """Stays followed by a stay on a different (non-NULL) node id.

    Duration is the next start minus this start, in the region being left.
    Only the last stay of a run on one node counts, and the region is not
    compared (see region_node_moves for that variant).
    """
    return (
        _next_stay(nodes)
        .where(F.col("next_node_id") != F.col("node_id"))
        .select(
            "customer_id",
            "region_id",
            F.datediff("next_start_date", "start_date").alias("duration"),
        )
    )


def region_node_moves(nodes: DataFrame) -> DataFrame:
    """Moves that also count a change of region with the same node id."""
    changed = (F.col("next_node_id") != F.col("node_id")) | ~F.col("next_region_id").eqNullSafe(
        F.col("region_id")
    )
    return (
        _next_stay(nodes)
        .where(F.col("next_node_id").isNotNull() & F.col("node_id").isNotNull() & changed)
        .select(
            "customer_id",
            "region_id",
            "next_region_id",
            F.datediff("next_start_date", "start_date").alias("duration"),
        )
    )


def region_transfer_matrix(nodes: DataFrame) -> DataFrame:
    """Per (region left, region entered): moves, distinct customers, mean days.

    Built on region_node_moves, so a change of region counts even when the
    node id stays the same; the diagonal holds moves within one region.
    """
    moves = region_node_moves(nodes)
    return moves.groupBy("region_id", "next_region_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("customer_id").alias("customers"),
        round_half_away_div(F.sum("duration"), F.count("duration")).alias("avg_days"),
    )


def node_run_moves(nodes: DataFrame) -> DataFrame:
    """Moves measured from the start of a whole run on one (region, node).

    Consecutive stays on the same region and node form a run; identical rows
    fall into the same run, so they count once. Each run followed by another
    run is a move lasting from this run's start to the next run's start.
    """
    stays = walk_stays(nodes.where(F.col("node_id").isNotNull()), ["node_id", "region_id"], prev="_prev")
    starts = stays.where(
        ~(
            F.col("_prev.node_id").eqNullSafe(F.col("node_id"))
            & F.col("_prev.region_id").eqNullSafe(F.col("region_id"))
        )
    ).drop("_prev")
    return (
        walk_stays(starts, ["start_date"], next="_next_run")
        .where(F.col("_next_run").isNotNull())
        .select(
            "customer_id",
            "region_id",
            F.datediff("_next_run.start_date", "start_date").alias("duration"),
        )
    )


def avg_reallocation_days(moves: DataFrame) -> DataFrame:
    """Mean move duration, rounded half away from zero; NULL with no moves."""
    return moves.agg(
        round_half_away_div(F.sum("duration"), F.count("duration")).alias("average_to_change_node")
    )


def _percentile_columns(values: str, levels, names) -> tuple[list, list]:
    arr = F.percentile(values, list(levels))
    return arr, [F.col("_p")[i].alias(n) for i, n in enumerate(names)]


def reallocation_percentiles(moves: DataFrame) -> DataFrame:
    """Per region id: exact interpolated median, 80th and 95th percentile of move days.

    `percentile` keeps a value-to-count map per group and merges partial maps,
    so a region holding most moves is still aggregated map-side first; the
    map stays small because durations are whole days.
    """
    arr, cols = _percentile_columns("duration", REALLOCATION_LEVELS, REALLOCATION_COLUMNS)
    return moves.groupBy("region_id").agg(arr.alias("_p")).select("region_id", *cols)


def stay_length_percentiles(nodes: DataFrame) -> DataFrame:
    """Per region: completed stays, median and 90th percentile length, longest stay."""
    completed = nodes.where(
        F.col("end_date").isNotNull()
        & (F.col("end_date") != F.lit(dt.date(9999, 12, 31)))
        & (F.col("end_date") >= F.col("start_date"))
    ).select("region_id", F.datediff("end_date", "start_date").alias("days"))
    arr, cols = _percentile_columns("days", (0.5, 0.9), ("p50", "p90"))
    return (
        completed.groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("stays"), arr.alias("_p"), F.max("days").alias("max_days"))
        .select("region_id", "stays", *cols, "max_days")
    )


def current_allocation(nodes: DataFrame, as_of: dt.date | str = dt.date(2020, 4, 30)) -> DataFrame:
    """Each customer's stay covering `as_of` (the last in stay order if several)."""
    day = F.lit(as_of).cast("date")
    covering = nodes.where(
        F.col("node_id").isNotNull()
        & (F.col("start_date") <= day)
        & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    )
    chosen = F.max_by(F.struct("region_id", "node_id", "start_date"), stay_order_key())
    return (
        covering.groupBy("customer_id")
        .agg(chosen.alias("_s"))
        .select("customer_id", "_s.region_id", "_s.node_id", "_s.start_date")
    )


def node_monthly_occupancy(
    nodes: DataFrame, first_month_end: dt.date | str = dt.date(2020, 1, 31), months: int = 4
) -> DataFrame:
    """Per month end and (region, node): distinct customers allocated on that day.

    Each stay generates only the month ends it covers (a filtered literal
    array), so the expansion is bounded by the number of months.
    """
    days = F.array(*[F.lit(d) for d in month_ends(first_month_end, months)])
    covered = F.filter(
        days,
        lambda d: (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d)),
    )
    return (
        nodes.where(F.col("node_id").isNotNull())
        .select("customer_id", "region_id", "node_id", F.explode(covered).alias("month_end"))
        .groupBy("month_end", "region_id", "node_id")
        .agg(F.count_distinct("customer_id").alias("customer_count"))
    )


def validate_customer_nodes(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Data-quality report: one row per rule with its independent violation count.

    One scan feeds all rules. Stays of a customer and start date stand in order,
    so that copies follow each other; then each customer's violations are added
    up. Stays meet before anything is counted: few rows of a file are alike, so
    counting them there would only take memory.
    """
    known = regions.select(F.col("region_id").alias("known_region")).distinct()
    rest = [c for c in nodes.columns if c not in ("customer_id", "start_date")]
    in_order = Window.partitionBy("customer_id", "start_date").orderBy(*rest)
    stay = F.struct(*rest)
    before = F.lag(stay).over(in_order)
    stays = nodes.repartition("customer_id", "start_date").select(
        "*", stay.eqNullSafe(before).alias("is_copy"), before.isNotNull().alias("follows")
    )
    broken = {
        "null_node": F.col("node_id").isNull(),
        "null_end": F.col("end_date").isNull(),
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "duplicate_row": F.col("is_copy"),
        "unknown_region": F.col("known_region").isNull(),
        "same_start": F.col("follows") & ~F.col("is_copy"),
    }
    by_customer = (
        stays.join(known, F.col("region_id") == F.col("known_region"), "left")
        .groupBy("customer_id")
        .agg(
            *[F.count_if(violation).alias(rule) for rule, violation in broken.items()],
            F.when(F.min("region_id") < F.max("region_id"), 1).alias("region_switch"),
        )
    )
    rules = [*broken, "region_switch"]
    totals = by_customer.agg(*[F.coalesce(F.sum(rule), F.lit(0)).cast("long").alias(rule) for rule in rules])
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules]))
    )


__all__ = [
    "REALLOCATION_LEVELS",
    "allocation_history",
    "avg_reallocation_days",
    "current_allocation",
    "customers_per_region",
    "node_monthly_occupancy",
    "node_moves",
    "node_run_moves",
    "nodes_per_region",
    "observed_node_pairs",
    "reallocation_percentiles",
    "region_node_moves",
    "region_switch_check",
    "region_switch_customers",
    "region_transfer_matrix",
    "stay_length_percentiles",
    "total_unique_nodes",
    "validate_customer_nodes",
]
