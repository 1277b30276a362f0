"""Reconciling the ingested feed ledger with the booked transaction ledger.

Both sides are reduced to valid study entries (customer, date and a positive
amount present; type text trimmed and lower-cased and one of deposit,
purchase, withdrawal), then counted and netted per customer and month end.
Each side is a partially combined aggregation, so a house account holding a
large share of either ledger reaches the join as at most one row per month
and task; the join itself is between the two aggregates on their grouping
keys, which are already hash-partitioned alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions import month_end
from bankflow.operators.feed import feed_validity_rules, normalise_feed, signed_event_amount
from bankflow.sources.loaders import first_failure

KEY = ["customer_id", "month_end"]

# Status of a customer-month.
ONLY_IN_FEED = "only_in_feed"
ONLY_IN_LEDGER = "only_in_ledger"
MATCHED = "matched"
DIFFERS = "differs"


def _monthly_entries(valid: DataFrame, prefix: str) -> DataFrame:
    return valid.groupBy("customer_id", month_end("txn_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_count"),
        F.sum(signed_event_amount()).alias(f"{prefix}_net"),
    )


def valid_ledger_entries(txns: DataFrame) -> DataFrame:
    """Ledger rows that pass the feed's validity rules, type text normalised."""
    rows = normalise_feed(txns.select("customer_id", "txn_date", "txn_type", "txn_amount"))
    return rows.where(first_failure(feed_validity_rules()).isNull())


def feed_ledger_reconciliation(feed_ledger: DataFrame, txns: DataFrame) -> DataFrame:
    """Per customer and month end on either side: entries and net flow of the
    ingested feed ledger and of the booked ledger, their differences
    (feed minus ledger, a missing side counting as zero) and a status:
    only_in_feed, only_in_ledger, matched (same count and net) or differs.

    `feed_ledger` is the ingested ledger (latest valid version per event).
    """
    feed_side = _monthly_entries(feed_ledger, "feed")
    ledger_side = _monthly_entries(valid_ledger_entries(txns), "ledger")
    joined = feed_side.join(ledger_side, KEY, "full_outer")
    status = (
        F.when(F.col("ledger_count").isNull(), F.lit(ONLY_IN_FEED))
        .when(F.col("feed_count").isNull(), F.lit(ONLY_IN_LEDGER))
        .when(
            (F.col("feed_count") == F.col("ledger_count")) & (F.col("feed_net") == F.col("ledger_net")),
            F.lit(MATCHED),
        )
        .otherwise(F.lit(DIFFERS))
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        *KEY,
        "feed_count",
        "feed_net",
        "ledger_count",
        "ledger_net",
        (F.coalesce("feed_count", zero) - F.coalesce("ledger_count", zero)).alias("count_diff"),
        (F.coalesce("feed_net", zero) - F.coalesce("ledger_net", zero)).alias("net_diff"),
        status.alias("status"),
    )


__all__ = ["feed_ledger_reconciliation", "valid_ledger_entries"]
