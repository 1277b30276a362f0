"""End-to-end study reports: a main per-group table plus the single-figure
answers written beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.operators import activity, allocations, balances
from bankflow.sources import publish


def region_overview(nodes: DataFrame, regions: DataFrame, moves: DataFrame | None = None) -> DataFrame:
    """Per known region with stays: stays, distinct nodes and customers, and
    the exact reallocation percentiles (NULL when the region has no move).

    `moves` are the node moves of `nodes`, when already computed."""
    per_region = nodes.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("number_of_nodes"),
        F.count_distinct("node_id").alias("num_unique_nodes"),
        F.count_distinct("customer_id").alias("num_unique_customer"),
    )
    if moves is None:
        moves = allocations.node_moves(nodes)
    pct = allocations.reallocation_percentiles(moves)
    return (
        regions.select("region_id", "region_name")
        .join(per_region, "region_id", "inner")
        .join(pct, "region_id", "left")
        .select(
            "region_id",
            "region_name",
            "number_of_nodes",
            "num_unique_nodes",
            "num_unique_customer",
            "median",
            "pctil80",
            "pctil95",
        )
    )


def node_exploration_report(nodes: DataFrame, regions: DataFrame, out_dir: str) -> DataFrame:
    """Write the allocation study's single figures, the node moves behind them
    and the per-region report; return the report."""
    spark = nodes.sparkSession
    base = out_dir.rstrip("/")
    publish.publish(allocations.total_unique_nodes(nodes), f"{base}/total_unique_nodes")
    publish.publish(allocations.region_switch_check(nodes), f"{base}/region_switch_check")
    # The moves feed two results; writing them once runs the ordered walk once.
    moves = spark.read.parquet(publish.publish(allocations.node_moves(nodes), f"{base}/node_moves"))
    publish.publish(allocations.avg_reallocation_days(moves), f"{base}/avg_reallocation_days")
    version = publish.publish(region_overview(nodes, regions, moves), f"{base}/node_exploration_report")
    return spark.read.parquet(version)


def transaction_report(txns: DataFrame, out_dir: str) -> DataFrame:
    """Write the transaction study's side results and per-type summary; return the summary."""
    base = out_dir.rstrip("/")
    publish.publish(
        activity.deposit_averages(activity.customer_deposit_totals(txns)), f"{base}/deposit_averages"
    )
    publish.publish(
        activity.monthly_active_customers(activity.monthly_activity(txns)),
        f"{base}/monthly_active_customers",
    )
    publish.publish(activity.txn_date_range(txns), f"{base}/txn_date_range")
    version = publish.publish(activity.txn_type_summary(txns), f"{base}/transaction_report")
    return txns.sparkSession.read.parquet(version)


def balance_study_report(history: DataFrame, out_dir: str) -> DataFrame:
    """Write the cohort counts and shares of a saved closing-balance history and
    each customer's cohorts; return the latter."""
    spark = history.sparkSession
    base = out_dir.rstrip("/")
    counts = spark.read.parquet(publish.publish(balances.balance_cohort_counts(history), f"{base}/balance_cohort_counts"))
    publish.publish(balances.balance_cohort_percentages(counts), f"{base}/balance_cohort_percentages")
    version = publish.publish(balances.customer_cohorts(history), f"{base}/balance_study_report")
    return spark.read.parquet(version)
