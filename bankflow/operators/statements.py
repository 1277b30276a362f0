"""What customers see of their accounts, and how long money stays in them.

Running sums go in two steps, over a customer's days and within each day, so
that a busy account's entries are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import DEPOSIT, PURCHASE, STUDY_TYPES, WITHDRAWAL, month_end, signed_amount

LINE = ["customer_id", "month_end", "line_no", "txn_date", "txn_type", "txn_amount", "balance"]


def account_statements(txns: DataFrame) -> DataFrame:
    """Every customer's monthly statements: the balance brought forward, then each entry with the balance after it.

    Statements run from a customer's first month to the ledger's last one.
    Entries of a day are in order of type, then amount.
    """
    counts = F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull() & F.col("txn_amount").isNotNull() & F.col("txn_type").isin(*STUDY_TYPES)
    # A day's entries meet once, for its lines and for its sums.
    entries = (
        txns.where(counts)
        .select("customer_id", "txn_date", "txn_type", "txn_amount")
        .repartition("customer_id", "txn_date")
        .withColumn("change", signed_amount(F.col("txn_type"), F.col("txn_amount")))
    )
    by_day = Window.partitionBy("customer_id").orderBy("month_end", "txn_date")
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    earlier_in_month = Window.partitionBy("customer_id", "month_end").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        entries.groupBy("customer_id", "txn_date")
        .agg(F.sum("change").alias("day_change"), F.count("*").alias("lines"))
        .withColumn("month_end", month_end("txn_date"))
        .select(
            "*",
            F.coalesce(F.sum("day_change").over(earlier_days), F.lit(0)).alias("opening"),
            F.sum("lines").over(earlier_days).isNull().alias("is_first"),
            F.lead("month_end").over(by_day).alias("next_month_end"),
            F.coalesce(F.sum("lines").over(earlier_in_month), F.lit(0)).alias("lines_before"),
        )
    )
    in_day = Window.partitionBy("customer_id", "txn_date").orderBy("txn_type", "txn_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = (
        entries.withColumns({"so_far": F.sum("change").over(in_day), "line_in_day": F.count("*").over(in_day)})
        .join(days.select("customer_id", "txn_date", "month_end", "opening", "lines_before"), ["customer_id", "txn_date"])
        .withColumns({"line_no": F.col("lines_before") + F.col("line_in_day"), "balance": F.col("opening") + F.col("so_far")})
    )

    last_month = txns.where(counts).agg(F.last_day(F.max("txn_date"))).first()[0]
    # A month's last day brings its balance forward to the next month with entries and to those between.
    month = F.trunc("month_end", "month")
    until = F.trunc(F.coalesce("next_month_end", F.lit(last_month)), "month")
    following = F.when(until > month, F.sequence(F.add_months(month, 1), until, F.expr("interval 1 month")))
    opened = F.when(F.col("is_first"), F.array(month))
    closing = F.col("opening") + F.col("day_change")

    def brought(months: Column, balance: Column) -> Column:
        return F.coalesce(F.transform(months, lambda m: F.struct(F.last_day(m).alias("month_end"), balance.alias("balance"))), F.array())

    first_lines = days.select("customer_id", F.inline(F.concat(brought(opened, F.lit(0).cast("bigint")), brought(following, closing))))
    return lines.select(*LINE).unionByName(first_lines.withColumn("line_no", F.lit(0).cast("bigint")), allowMissingColumns=True)


def deposit_runoff(txns: DataFrame) -> DataFrame:
    """How long deposited money stays before it is taken out again, by month of deposit.

    Money leaves in the order in which it came. Both ways are added up by day.
    The sums of either cut the customer's money into stretches, and each
    stretch came in on the day of the next sum in, and left on that of the next
    sum out.
    """
    money = txns.where(F.col("txn_date").isNotNull() & (F.col("txn_amount") > 0) & F.col("txn_type").isin(DEPOSIT, PURCHASE, WITHDRAWAL))
    way = ["customer_id", "comes_in"]
    sums = (
        money.groupBy("customer_id", (F.col("txn_type") == DEPOSIT).alias("comes_in"), "txn_date")
        .agg(F.sum("txn_amount").alias("amount"))
        .withColumn("upto", F.sum("amount").over(Window.partitionBy(*way).orderBy("txn_date")))
    )
    # Rows with equal sums are one frame's peers, so each sees the other's day.
    from_above = Window.partitionBy("customer_id").orderBy(F.desc("upto"))
    came, left = F.when(F.col("comes_in"), F.col("txn_date")), F.when(~F.col("comes_in"), F.col("txn_date"))
    stretches = sums.select(
        "customer_id",
        F.last(came, ignorenulls=True).over(from_above).alias("came_on"),
        F.last(left, ignorenulls=True).over(from_above).alias("left_on"),
        (F.col("upto") - F.coalesce(F.lead("upto").over(from_above), F.lit(0))).alias("amount"),
    )
    held = F.greatest(F.datediff("left_on", "came_on"), F.lit(0))
    return (
        stretches.where("came_on is not null and amount > 0")
        .groupBy("customer_id", month_end("came_on").alias("month_end"), F.when(F.col("left_on").isNotNull(), held).alias("days_held"))
        .agg(F.sum("amount").alias("amount"))
        .groupBy("month_end", "days_held")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("customers"))
    )
