"""Run every analysis of both studies over one data folder.

Each result is written to `<out_dir>/<result_name>` through a staging folder
and renamed into place once committed, so a result is either complete or
absent. A rerun after a stop skips the results already present and writes
the rest. The closing-balance history is written before the closing balances and
the cohort shares, which are taken from that written table; the node moves are written once
below `_work/` and both move summaries read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bankflow.operators import activity, allocations, balances
from bankflow.sources import publish, tables

RESULT_NAMES = (
    "total_unique_nodes",
    "nodes_per_region",
    "customers_per_region",
    "region_switch_check",
    "allocation_history",
    "avg_reallocation_days",
    "reallocation_percentiles",
    "txn_type_summary",
    "deposit_averages",
    "monthly_active_customers",
    "txn_date_range",
    "monthly_closing_balance",
    "closing_balance_history",
    "balance_cohort_percentages",
)

RUN_SCHEMA = T.StructType(
    [T.StructField("result_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def _analyses(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, Callable[[], DataFrame]]:
    nodes = tables.customer_nodes(spark, data_dir)
    regions = tables.regions(spark, data_dir)
    txns = tables.customer_transactions(spark, data_dir)
    def written_moves() -> DataFrame:
        # Both move summaries read one written copy of the moves, so the
        # ordered walk runs once and a resumed run does not repeat it.
        target = f"{out_dir.rstrip('/')}/_work/node_moves"
        publish.publish_once(allocations.node_moves(nodes), target)
        return spark.read.parquet(target)

    def written_history() -> DataFrame:
        target = f"{out_dir.rstrip('/')}/closing_balance_history"
        publish.publish_once(balances.closing_balance_history(txns), target)
        return spark.read.parquet(target)

    def cohort_shares() -> DataFrame:
        return balances.balance_cohort_percentages(balances.balance_cohort_counts(written_history()))

    return {
        "total_unique_nodes": lambda: allocations.total_unique_nodes(nodes),
        "nodes_per_region": lambda: allocations.nodes_per_region(nodes, regions),
        "customers_per_region": lambda: allocations.customers_per_region(nodes, regions),
        "region_switch_check": lambda: allocations.region_switch_check(nodes),
        "allocation_history": lambda: allocations.allocation_history(nodes),
        "avg_reallocation_days": lambda: allocations.avg_reallocation_days(written_moves()),
        "reallocation_percentiles": lambda: allocations.reallocation_percentiles(written_moves()),
        "txn_type_summary": lambda: activity.txn_type_summary(txns),
        "deposit_averages": lambda: activity.deposit_averages(activity.customer_deposit_totals(txns)),
        "monthly_active_customers": lambda: activity.monthly_active_customers(activity.monthly_activity(txns)),
        "txn_date_range": lambda: activity.txn_date_range(txns),
        "monthly_closing_balance": lambda: written_history().select("customer_id", "month_end", "monthly_txn", "closing_balance"),
        "closing_balance_history": lambda: balances.closing_balance_history(txns),
        "balance_cohort_percentages": cohort_shares,
    }


def run_all_analyses(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each missing result, then report every result's row count."""
    base = out_dir.rstrip("/")
    analyses = _analyses(spark, data_dir, base)
    counts = []
    for name in RESULT_NAMES:
        target = f"{base}/{name}"
        publish.publish_once(analyses[name](), target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, RUN_SCHEMA)
