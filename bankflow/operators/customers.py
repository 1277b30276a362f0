"""Analyses joining the two fact tables at customer grain.

Both sides are first reduced to one row per customer (hash-partitioned on
customer_id by their aggregations), so the joins are between co-partitioned
aggregates and never between raw rows. Neither side is broadcast: both grow
with the number of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions import DEPOSIT, is_type, month_ends, stay_order_key
from bankflow.operators.sequence import walk_stays
from bankflow.operators.balances import STUDY_FIRST_MONTH_END, STUDY_MONTHS, balance_arrays


def last_stay_region(nodes: DataFrame) -> DataFrame:
    """Per customer: the region of its last stay in stay order."""
    return nodes.groupBy("customer_id").agg(F.max_by("region_id", stay_order_key()).alias("region_id"))


def region_monthly_balances(
    txns: DataFrame,
    nodes: DataFrame,
    first_month_end: dt.date | str = STUDY_FIRST_MONTH_END,
    months: int = STUDY_MONTHS,
) -> DataFrame:
    """Per region (of the last stay) and month end: customers, funded customers,
    total closing balance and customers in the red.

    Balances are joined to regions at customer grain, before the months are
    exploded, so the join moves one row per customer. Customers without a
    stay fall in the NULL region.
    """
    ends_arr = F.array(*[F.lit(d) for d in month_ends(first_month_end, months)])
    arrays = balance_arrays(txns, first_month_end, months)
    joined = arrays.join(last_stay_region(nodes), "customer_id", "left")
    rows = joined.select(
        "region_id",
        F.posexplode("balances").alias("pos", "closing_balance"),
    ).select("region_id", F.get(ends_arr, F.col("pos")).alias("month_end"), "closing_balance")
    cb = F.col("closing_balance")
    return rows.groupBy("region_id", "month_end").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(cb).alias("funded_customers"),
        F.sum(cb).alias("total_balance"),
        F.count(F.when(cb < 0, 1)).alias("negative_customers"),
    )


def customer_profile(
    txns: DataFrame,
    nodes: DataFrame,
    first_month_end: dt.date | str = STUDY_FIRST_MONTH_END,
    months: int = STUDY_MONTHS,
) -> DataFrame:
    """One row per customer in either table: last region, stays, moves,
    ledger rows, deposits and the closing balance of the last month.

    The allocation side needs one window (for moves) and one aggregation on
    the same partitioning; the ledger side is the balance pivot with the
    per-customer counts added to the same aggregation.
    """
    nodes_side = (
        walk_stays(nodes, ["node_id"], next="_next")
        .select(
            "customer_id",
            "region_id",
            "node_id",
            "start_date",
            "end_date",
            (F.col("_next.node_id") != F.col("node_id")).alias("is_move"),
        )
        .groupBy("customer_id")
        .agg(
            F.max_by("region_id", stay_order_key()).alias("region_id"),
            F.count(F.lit(1)).alias("stay_count"),
            F.count(F.when(F.col("is_move"), 1)).alias("move_count"),
        )
    )
    txn_side = balance_arrays(
        txns,
        first_month_end,
        months,
        extra_aggs={
            "txn_count": F.count(F.lit(1)),
            "deposit_count": F.count(F.when(is_type("txn_type", DEPOSIT), 1)),
            "deposit_total": F.sum(F.when(is_type("txn_type", DEPOSIT), F.col("txn_amount"))),
        },
    ).select(
        "customer_id",
        "txn_count",
        "deposit_count",
        "deposit_total",
        F.element_at("balances", -1).alias("final_balance"),
    )
    zero = F.lit(0).cast("long")
    return nodes_side.join(txn_side, "customer_id", "full_outer").select(
        "customer_id",
        "region_id",
        F.coalesce("stay_count", zero).alias("stay_count"),
        F.coalesce("move_count", zero).alias("move_count"),
        F.coalesce("txn_count", zero).alias("txn_count"),
        F.coalesce("deposit_count", zero).alias("deposit_count"),
        "deposit_total",
        "final_balance",
    )


def unallocated_customers(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Customers present in only one fact table, with their row count there."""
    t = txns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("txn_rows"))
    n = nodes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("stay_rows"))
    return (
        t.join(n, "customer_id", "full_outer")
        .where(F.col("txn_rows").isNull() | F.col("stay_rows").isNull())
        .select(
            "customer_id",
            F.when(F.col("stay_rows").isNull(), F.lit("no_allocation"))
            .otherwise(F.lit("no_transactions"))
            .alias("side"),
            F.coalesce("txn_rows", "stay_rows").alias("rows"),
        )
    )


def node_transaction_volume(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per month and node: transactions booked while the node held the customer.

    The holding stay is the last in stay order that covers the booking date.
    Entries without such a stay or without a date count under NULL. The ledger
    is first reduced to one row per customer and day, so a busy account meets
    its stays once a day instead of once an entry.
    """
    days = txns.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("txn_amount").alias("amount")
    )
    stays = nodes.where(F.col("node_id").isNotNull()).select(
        F.col("customer_id").alias("holder"), "region_id", "node_id", "start_date", "end_date"
    )
    covers = (F.col("start_date") <= F.col("txn_date")) & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("txn_date"))
    )
    held = (
        days.join(stays, (F.col("customer_id") == F.col("holder")) & covers, "left")
        .groupBy("customer_id", "txn_date")
        .agg(
            F.first("txns").alias("txns"),
            F.first("amount").alias("amount"),
            F.max_by(F.struct("region_id", "node_id"), stay_order_key()).alias("node"),
        )
    )
    return held.groupBy(F.last_day("txn_date").alias("month_end"), "node.region_id", "node.node_id").agg(
        F.sum("txns").alias("txn_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("amount").alias("total_amt"),
    )
