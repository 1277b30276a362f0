"""Transaction ledger analyses: per-type totals, deposits, monthly activity,
and ledger quality checks.

Every aggregation is written so Spark combines map-side before shuffling
(plain sums and counts), which matters because one house account holds a
large share of the ledger. Type text is compared exactly: 'Deposit' and
'deposit ' are their own types here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import (
    DEPOSIT,
    PURCHASE,
    STUDY_TYPES,
    WITHDRAWAL,
    is_type,
    month_end,
    month_number_name_padded,
    round_half_away_div,
)
from bankflow.sources.loaders import first_failure

# The study period of the ledger: January to April 2020.
STUDY_START = dt.date(2020, 1, 1)
STUDY_END = dt.date(2020, 4, 30)


def txn_type_summary(txns: DataFrame) -> DataFrame:
    """Per exact type text (NULL is one group): non-NULL type rows and total amount."""
    return txns.groupBy("txn_type").agg(
        F.count("txn_type").alias("count_type"),
        F.sum("txn_amount").alias("total_amt"),
    )


def monthly_type_summary(txns: DataFrame) -> DataFrame:
    """Per calendar month end and type: rows and total amount."""
    return txns.groupBy(month_end("txn_date").alias("month_end"), "txn_type").agg(
        F.count("txn_type").alias("count_type"),
        F.sum("txn_amount").alias("total_amt"),
    )


def customer_deposit_totals(txns: DataFrame) -> DataFrame:
    """Per depositing customer: deposit rows (NULL amounts counted) and their sum."""
    return (
        txns.where(is_type("txn_type", DEPOSIT))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("count_deposit"),
            F.sum("txn_amount").alias("total_amt"),
        )
    )


def deposit_averages(deposit_totals: DataFrame) -> DataFrame:
    """Mean deposits per depositing customer and mean amount per deposit, rounded.

    The amount average divides the summed amounts by the number of deposit
    rows (fractional division, then rounded half away from zero).
    """
    return deposit_totals.agg(
        round_half_away_div(F.sum("count_deposit"), F.count(F.lit(1))).alias("avg_count_deposit"),
        round_half_away_div(F.sum("total_amt"), F.sum("count_deposit")).alias("avg_deposit"),
    )


def _type_counts():
    return [
        F.count(F.when(is_type("txn_type", DEPOSIT), 1)).alias("count_deposit"),
        F.count(F.when(is_type("txn_type", PURCHASE), 1)).alias("count_purchase"),
        F.count(F.when(is_type("txn_type", WITHDRAWAL), 1)).alias("count_withdraw"),
    ]


def monthly_activity(txns: DataFrame) -> DataFrame:
    """Per customer and month of year (years merged): counts of each study type."""
    return (
        txns.groupBy("customer_id", F.month("txn_date").alias("month_num"))
        .agg(*_type_counts())
        .select(
            "customer_id",
            "month_num",
            month_number_name_padded("month_num").alias("month_txn"),
            "count_deposit",
            "count_purchase",
            "count_withdraw",
        )
    )


def _qualifies(min_deposits: int, min_spends: int):
    return (F.col("count_deposit") >= min_deposits) & (
        F.col("count_purchase") + F.col("count_withdraw") >= min_spends
    )


def monthly_active_customers(
    activity: DataFrame, min_deposits: int = 2, min_spends: int = 1
) -> DataFrame:
    """Per month of year: customers with >= 2 deposits and >= 1 purchase or withdrawal.

    `activity` has one row per customer and month, so counting rows counts
    distinct customers. Sorted by month number, NULL last.
    """
    return (
        activity.where(_qualifies(min_deposits, min_spends))
        .groupBy("month_num", "month_txn")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.asc_nulls_last("month_num"))
    )


def monthly_active_customers_by_year(
    txns: DataFrame, min_deposits: int = 2, min_spends: int = 1
) -> DataFrame:
    """Monthly active customers keeping months of different years apart."""
    activity = (
        txns.where(F.col("txn_date").isNotNull())
        .groupBy(
            "customer_id",
            F.year("txn_date").alias("txn_year"),
            F.month("txn_date").alias("month_num"),
        )
        .agg(*_type_counts())
    )
    return (
        activity.where(_qualifies(min_deposits, min_spends))
        .groupBy("txn_year", "month_num")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .select("txn_year", "month_num", month_number_name_padded("month_num").alias("month_txn"), "customer_count")
    )


def txn_date_range(txns: DataFrame) -> DataFrame:
    """Latest and earliest non-NULL transaction date."""
    return txns.agg(
        F.max("txn_date").alias("max_txn_date"),
        F.min("txn_date").alias("min_txn_date"),
    )


def duplicate_transactions(txns: DataFrame) -> DataFrame:
    """Groups of identical ledger rows (NULLs matching) with two or more copies."""
    return (
        txns.groupBy("customer_id", "txn_date", "txn_type", "txn_amount")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def invalid_transaction_rules(start: dt.date = STUDY_START, end: dt.date = STUDY_END):
    """Ledger validity rules, in the order they are reported."""
    d = F.col("txn_date")
    return [
        ("null_date", d.isNull()),
        ("null_type", F.col("txn_type").isNull()),
        ("null_amount", F.col("txn_amount").isNull()),
        ("non_positive_amount", F.col("txn_amount") <= 0),
        ("unknown_type", ~F.col("txn_type").isin(*STUDY_TYPES)),
        ("out_of_range", (d < F.lit(start)) | (d > F.lit(end))),
    ]


def invalid_transactions(
    txns: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END
) -> DataFrame:
    """Every ledger row breaking a rule, with the first rule it breaks."""
    reason = first_failure(invalid_transaction_rules(start, end))
    return txns.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def customer_retention(txns: DataFrame) -> DataFrame:
    """Of the customers who started in a month, how many transact in each month from then on.

    The ledger is reduced to one row per customer and month, and then to one
    per start month and month, before months without active customers are added.
    """
    months = txns.where("txn_date is not null").groupBy("customer_id", F.last_day("txn_date").alias("month_end")).agg(F.lit(1))
    started = F.min("month_end").over(Window.partitionBy("customer_id")).alias("start_month_end")
    active = months.select("month_end", started).groupBy("start_month_end", "month_end").agg(F.count("*").alias("active"))
    every = F.sequence(F.trunc("start_month_end", "month"), F.trunc("last_month", "month"), F.expr("interval 1 month"))
    spine = (
        active.withColumn("last_month", F.max("month_end").over(Window.partitionBy()))
        .where(F.col("month_end") == F.col("start_month_end"))
        .select("start_month_end", F.col("active").alias("customers"), F.explode(every).alias("month"))
        .select("start_month_end", F.last_day("month").alias("month_end"), "customers")
    )
    counted = F.coalesce("active", F.lit(0))
    return spine.join(active, ["start_month_end", "month_end"], "left").select(
        "start_month_end", "month_end", "customers", counted.alias("active_customers"), (counted / F.col("customers")).alias("retained")
    )
