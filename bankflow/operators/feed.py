"""The raw transaction feed: versions, redeliveries, corrections and lateness.

An event may arrive several times: exact redeliveries repeat (event_id,
received_at); corrections repeat event_id with a later received_at. The
current version of an event is the one with the greatest received_at.
Choosing it is a `max_by` aggregation per event_id: partial aggregation
collapses redeliveries map-side, and each event's group is tiny, however
large a customer's share of the feed is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow import schemas
from bankflow.functions import DEPOSIT, PURCHASE, STUDY_TYPES, WITHDRAWAL, normalised_type
from bankflow.sources.loaders import QUARANTINE, VALID, first_failure, split_valid

FEED_COLUMNS = schemas.TXN_FEED.fieldNames()


def latest_versions(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: the version with the greatest received_at."""
    cols = columns or [c for c in feed.columns]
    others = [c for c in cols if c != "event_id"]
    return (
        feed.groupBy("event_id")
        .agg(F.max_by(F.struct(*others), F.col("received_at")).alias("_v"))
        .select("event_id", *[F.col(f"_v.{c}").alias(c) for c in others])
    )


def dedupe_txn_feed(feed: DataFrame) -> DataFrame:
    """The current version of every event, all columns unchanged."""
    return latest_versions(feed, FEED_COLUMNS).select(*FEED_COLUMNS)


def late_feed_events(feed: DataFrame, min_days: int = 3) -> DataFrame:
    """Distinct versions that arrived `min_days` or more after their booking date."""
    lateness = F.datediff(F.to_date("received_at"), F.col("txn_date"))
    return (
        feed.where(F.col("txn_date").isNotNull())
        .select("event_id", "received_at", "customer_id", "txn_date", lateness.alias("lateness_days"))
        .where(F.col("lateness_days") >= min_days)
        .dropDuplicates(["event_id", "received_at"])
    )


def feed_delivery_report(feed: DataFrame, late_days: int = 3) -> DataFrame:
    """Per day of arrival and channel: rows, versions, corrections, and invalid and late versions.

    Copies of a version are counted before the shuffle and become one row.
    """
    versions = normalise_feed(feed).groupBy("event_id", "received_at", "customer_id", "txn_date", "txn_type", "txn_amount", "channel").agg(F.count("*").alias("copies"))
    first = F.min("received_at").over(Window.partitionBy("event_id"))
    received_on = F.to_date("received_at")
    return (
        versions.withColumn("first", first)
        .groupBy(received_on.alias("received_on"), "channel")
        .agg(
            F.sum("copies").alias("rows_received"),
            F.count("*").alias("versions"),
            F.count_if(F.col("received_at") > F.col("first")).alias("corrections"),
            F.count_if(first_failure(feed_validity_rules()).isNotNull()).alias("invalid"),
            F.count_if(F.datediff(received_on, "txn_date") >= late_days).alias("late"),
        )
    )


def feed_validity_rules() -> list[tuple[str, Column]]:
    """Rules a feed event must pass to enter the ledger, in reporting order.

    Applied to normalised type text (trimmed, lower-cased).
    """
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_txn_date", F.col("txn_date").isNull()),
        ("null_txn_amount", F.col("txn_amount").isNull()),
        ("non_positive_amount", F.col("txn_amount") <= 0),
        ("unknown_type", F.col("txn_type").isNull() | ~F.col("txn_type").isin(*STUDY_TYPES)),
    ]


def normalise_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with type text trimmed and lower-cased."""
    return feed.withColumn("txn_type", normalised_type("txn_type"))


def signed_event_amount() -> Column:
    """Deposit amounts count in, purchase and withdrawal amounts out."""
    t = F.col("txn_type")
    a = F.col("txn_amount")
    return F.when(t == DEPOSIT, a).when(t.isin(PURCHASE, WITHDRAWAL), -a)


LEDGER_COLUMNS = ["event_id", "customer_id", "txn_date", "txn_type", "txn_amount", "received_at"]


def classified_events(feed: DataFrame) -> DataFrame:
    """The latest version of each event, normalised, with `reason` and `status`.

    An event whose latest version is invalid isn't in the ledger, even when an
    earlier version was valid; it is quarantined with its reason instead.
    """
    return split_valid(latest_versions(normalise_feed(feed), LEDGER_COLUMNS), feed_validity_rules())


def feed_ledger(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger, quarantine) from feed versions; see `classified_events`."""
    events = classified_events(feed)
    ledger = events.where(F.col("status") == VALID).select(*LEDGER_COLUMNS)
    quarantine = events.where(F.col("status") == QUARANTINE).select(*LEDGER_COLUMNS, "reason")
    return ledger, quarantine


def stream_type_summary(current: DataFrame) -> DataFrame:
    """Per normalised type (NULL one group): current events and total amount."""
    return current.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amount").alias("total_amt")
    )


def monthly_active_from_events(current: DataFrame, min_deposits: int = 2, min_spends: int = 1) -> DataFrame:
    """Per month end: customers with >= 2 deposit and >= 1 purchase/withdrawal events."""
    t = F.col("txn_type")
    per_customer = (
        current.where(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy("customer_id", F.last_day("txn_date").alias("month_end"))
        .agg(
            F.count(F.when(t == DEPOSIT, 1)).alias("deposits"),
            F.count(F.when(t.isin(PURCHASE, WITHDRAWAL), 1)).alias("spends"),
        )
    )
    return (
        per_customer.where((F.col("deposits") >= min_deposits) & (F.col("spends") >= min_spends))
        .groupBy("month_end")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def month_close(month_end: Column, grace_days: int = 7) -> Column:
    """When a month closes: midnight starting day `grace_days + 1` after its end."""
    return F.date_add(month_end, grace_days + 1).cast("timestamp_ntz")


def is_on_time(grace_days: int = 7) -> Column:
    """True for versions received before their month closed; NULL without a booking date."""
    return F.col("received_at") < month_close(F.last_day("txn_date"), grace_days)


def counted_amount() -> Column:
    """What a version adds to its customer's balance; NULL unless customer, date,
    amount and a known type are all there. For normalised type text."""
    return F.when(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull(), signed_event_amount())


def distinct_versions(feed: DataFrame) -> DataFrame:
    """Each version of an event once, with normalised type and only the columns
    of the ledger. Redeliveries are combined before the shuffle."""
    return normalise_feed(feed.select(*LEDGER_COLUMNS)).dropDuplicates(["event_id", "received_at"])


def restate_closed_months(feed: DataFrame, grace_days: int = 7) -> DataFrame:
    """Closed months whose net flow has changed since: flow at close, flow now, difference.

    A version counts at its month's close if it had arrived and its successor
    had not; it counts now if it has no successor. So each version decides by
    itself for which of the two it counts, and one sum per customer and month
    gives both.
    """
    in_order = Window.partitionBy("event_id").orderBy("received_at")
    close_at = month_close(F.last_day("txn_date"), grace_days)
    followed_at = F.lead("received_at").over(in_order)
    at_close = (F.col("received_at") < close_at) & (F.col("followed_at").isNull() | (F.col("followed_at") >= close_at))
    amount = F.col("amount")
    flows = (
        distinct_versions(feed)
        .select("*", followed_at.alias("followed_at"), counted_amount().alias("amount"))
        .where(amount.isNotNull())
        .groupBy("customer_id", F.last_day("txn_date").alias("month_end"))
        .agg(
            F.sum(F.when(at_close, amount).otherwise(0)).alias("flow_at_close"),
            F.sum(F.when(F.col("followed_at").isNull(), amount).otherwise(0)).alias("flow_now"),
        )
    )
    return flows.where(F.col("flow_at_close") != F.col("flow_now")).select(
        "*", (F.col("flow_now") - F.col("flow_at_close")).alias("adjustment")
    )


def overdraft_alerts(feed: DataFrame) -> DataFrame:
    """Every time at which a customer's running balance fell below zero.

    A version adds its amount when received and takes back that of the version
    it replaces, which may be another customer's.
    """
    in_order = Window.partitionBy("event_id").orderBy("received_at")
    counted = F.struct("customer_id", counted_amount().alias("amount"))
    changes = (
        distinct_versions(feed)
        .select("received_at", counted.alias("now"), F.lag(counted).over(in_order).alias("before"))
        .select(
            "received_at",
            F.inline(
                F.array(
                    F.struct("now.customer_id", "now.amount"),
                    F.struct(F.col("before.customer_id"), (-F.col("before.amount")).alias("amount")),
                )
            ),
        )
        .where(F.col("amount").isNotNull())
        .select("customer_id", "received_at", F.col("amount").alias("change"))
    )
    return overdrafts(changes)


def overdrafts(changes: DataFrame) -> DataFrame:
    """When a running balance fell below zero, from its changes (customer_id, received_at, change).

    Balances run in two steps, over a customer's days and within each day, so
    that a busy account's history is spread over many tasks. Changes move once,
    to the other ones of their customer's day; after that only days do.
    """
    day = ["customer_id", "day"]
    changes = (
        changes.select("customer_id", F.to_date("received_at").alias("day"), "received_at", "change")
        .where("customer_id is not null and day is not null")  # said once for both sides of the join below, so that they share one shuffle
        .repartition(*day)
        .groupBy(*day, "received_at")
        .agg(F.sum("change").alias("change"))
    )
    earlier_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        changes.groupBy(*day)
        .agg(F.sum("change").alias("change"))
        .select(*day, F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("opening"))
    )
    within_day = Window.partitionBy(*day).orderBy("received_at")
    balance = F.col("opening") + F.col("so_far")
    return (
        changes.withColumn("so_far", F.sum("change").over(within_day))
        .join(days, day)
        .where((balance < 0) & (balance - F.col("change") >= 0))
        .select("customer_id", F.col("received_at").alias("alert_at"), balance.alias("balance"))
    )
