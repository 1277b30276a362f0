"""How far ledger entries depart from what their customer usually does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weight of all customers' entries, in entries, beside a customer's own.
PRIOR_ENTRIES = 5.0
#: Least spread of log amounts, so that small changes of regular payments don't stand out.
LEAST_SPREAD = 0.25


def _log_amount() -> Column:
    """Logarithm of the amount that keeps its sign; 0 for 0."""
    return F.signum("txn_amount") * F.log1p(F.abs("txn_amount"))


def score_unusual_transactions(txns: DataFrame) -> DataFrame:
    """Every ledger entry with a score that grows the less usual it is.

    `amount_score` is the distance of the log amount from the customer's mean
    for the type, in standard deviations (NULL without an amount).
    `type_score` is -ln of the type's share of the customer's entries. `score`
    adds the two. Each entry is compared with the customer's other entries,
    never with itself, and with those of all customers, which weigh as much as
    `PRIOR_ENTRIES` of its own; a new customer is therefore judged by what is
    usual for everyone. A NULL type is a type of its own; repeated rows stay.

    The ledger is summed to one row per customer and type before any join; the
    final join with those rows is one whose hot keys Spark splits at run time.
    """
    size = _log_amount()
    own = txns.groupBy(F.col("customer_id").alias("customer"), F.col("txn_type").alias("type")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(size).alias("sized"),
        F.coalesce(F.sum(size), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(size * size), F.lit(0.0)).alias("squares"),
    )
    general = own.groupBy(F.col("type").alias("any_type")).agg(
        (F.sum("n") / F.lit(max(txns.count(), 1))).alias("share"),
        F.coalesce(F.try_divide(F.sum("total"), F.sum("sized")), F.lit(0.0)).alias("mean"),
        F.coalesce(F.try_divide(F.sum("squares"), F.sum("sized")), F.lit(0.0)).alias("mean_square"),
    )
    usual = own.withColumn("entries", F.sum("n").over(Window.partitionBy("customer"))).join(
        general, F.col("type").eqNullSafe(F.col("any_type"))
    )

    weight = F.col("sized") - 1 + PRIOR_ENTRIES
    mean = (F.col("total") - size + PRIOR_ENTRIES * F.col("mean")) / weight
    mean_square = (F.col("squares") - size * size + PRIOR_ENTRIES * F.col("mean_square")) / weight
    spread = F.greatest(F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0))), F.lit(LEAST_SPREAD))
    share = (F.col("n") - 1 + PRIOR_ENTRIES * F.col("share")) / (F.col("entries") - 1 + PRIOR_ENTRIES)
    return (
        txns.join(usual, F.col("customer_id").eqNullSafe(F.col("customer")) & F.col("txn_type").eqNullSafe(F.col("type")))
        .select(*txns.columns, (F.abs(size - mean) / spread).alias("amount_score"), (-F.log(share)).alias("type_score"))
        .withColumn("score", F.coalesce("amount_score", F.lit(0.0)) + F.col("type_score"))
    )
