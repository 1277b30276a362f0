"""Customers' balances kept up to date by the transaction feed.

Two streaming queries keep keyed state in their checkpoints. The first holds
the versions of every event. When a batch brings a new version, it works out
what that adds to one customer's balance and takes from another's, and writes
these changes as one folder of a log. The second holds every customer's totals,
adds the changes to them and writes the rows of the customers it touched.

Batches are numbered by Spark and each is written once, by a rename, so a batch
that is repeated after a stop leaves nothing twice. Alerts and closed months
follow the same log, batch by batch.

A change says how an event counts at one time of receipt. Versions may arrive
in any order: one that belongs between two others changes both what it follows
and what it precedes, and the sums come out the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow.operators import feed
from bankflow.sources import publish
from bankflow.streaming.feed_stream import stream_source

#: What changes are summed for: all versions, or only those that came before their month closed.
ALL, ON_TIME = "all", "on_time"
CHANGES = "counts string, customer_id bigint, txn_date date, received_at timestamp_ntz, change bigint, events bigint"
TOTALS = "customer_id bigint, balance bigint, txn_count bigint, last_txn_date date"
ALERTS = "customer_id bigint, alert_at timestamp_ntz, balance bigint, raised bigint"
MONTHS = "customer_id bigint, month_end date, net_flow bigint, events bigint"


def event_versions(feed_rows: DataFrame) -> DataFrame:
    """Every touched event's versions so far, each with the times of the batches that brought it.

    On a stream this is keyed state. An event has few versions, and a version
    that is delivered again adds one small entry at most for each batch.
    """
    version = F.struct("received_at", "arrived_at", "customer_id", "txn_date", "amount", "on_time")
    return (
        feed.normalise_feed(feed_rows)
        .select(
            "event_id",
            "received_at",
            "customer_id",
            "txn_date",
            feed.counted_amount().alias("amount"),
            F.coalesce(feed.is_on_time(), F.lit(False)).alias("on_time"),
            F.current_timestamp().alias("arrived_at"),  # one time for a whole batch, also when it is repeated
        )
        .groupBy("event_id")
        .agg(F.collect_set(version).alias("versions"), F.max("arrived_at").alias("batch_at"))
    )


def balance_changes(touched: DataFrame) -> DataFrame:
    """How a batch's new versions change the balances, by customer, booking date and time of receipt.

    A version counts from its receipt until that of the next. So a new one adds
    its amount and takes off that of the version before. A known one that now
    follows a new one takes that off instead of the known version before. All
    versions of an event stand in one row, so this takes no shuffle and no sort
    of the batch.
    """
    content = ["received_at", "customer_id", "txn_date", "amount", "on_time"]
    in_order = F.sort_array(F.transform("versions", lambda v: F.struct(*[v[c].alias(c) for c in [*content, "arrived_at"]])))
    events = touched.select("batch_at", in_order.alias("arrived"))

    def first_arrival(version: Column, i: Column) -> Column:
        before = F.get("arrived", i - 1)
        return (i == 0) | ~F.struct(*[version[c] for c in content]).eqNullSafe(F.struct(*[before[c] for c in content]))

    def steps(versions: str) -> Column:
        def step(version: Column, i: Column) -> Column:
            known_before = F.filter(F.slice(versions, F.lit(1), i), lambda v: v["arrived_at"] < F.col("batch_at"))
            added = F.when(version["arrived_at"] < F.col("batch_at"), F.try_element_at(known_before, F.lit(-1))).otherwise(version)
            return F.struct(version["received_at"].alias("received_at"), added.alias("added"), F.get(versions, i - 1).alias("taken"))

        return F.transform(versions, step)

    versions = events.select("batch_at", F.filter("arrived", first_arrival).alias(ALL)).withColumn(ON_TIME, F.filter(ALL, lambda v: v["on_time"]))
    sums = F.array(*[F.struct(F.lit(counts).alias("counts"), steps(counts).alias("steps")) for counts in (ALL, ON_TIME)])
    added, taken = F.col("added.amount"), F.col("taken.amount")

    def entry(version: str, change: Column, number: int) -> Column:
        return F.struct(f"{version}.customer_id", f"{version}.txn_date", change.alias("change"), F.lit(number).cast("bigint").alias("events"))

    same_day = (F.col("added.customer_id") == F.col("taken.customer_id")) & (F.col("added.txn_date") == F.col("taken.txn_date"))
    entries = F.when(same_day & added.isNotNull() & taken.isNotNull(), F.array(entry("added", added - taken, 0))).otherwise(
        F.array(entry("added", added, 1), entry("taken", -taken, -1))
    )
    return (
        versions.select(F.inline(sums))
        .select("counts", F.inline("steps"))
        .select("counts", "received_at", F.inline(entries))
        .where("change is not null and (change != 0 or events != 0)")
        .select("counts", "customer_id", "txn_date", "received_at", "change", "events")
    )


def _log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches of a log, with their numbers."""
    with_batch = T.StructType.fromDDL(f"{schema}, batch bigint")
    if not publish.path_exists(spark, folder):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(folder)


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in publish.folder_names(spark, folder) if name.startswith("batch="))


def _run(stream: DataFrame, checkpoint: str, write_batch) -> None:
    """Work through what has arrived since the last run, then stop."""
    query = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def _write_once(rows: DataFrame, batch: DataFrame, folder: str) -> None:
    if not publish.publish_once(rows, folder):
        # Written before a stop; the batch still has to run for its state to be kept.
        batch.write.format("noop").mode("overwrite").save()


def follow_feed(spark: SparkSession, source_path: str, schema: T.StructType, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in everything new of the feed; returns the log of changes."""
    log = f"{work_dir}/changes"

    def write_batch(touched: DataFrame, batch: int) -> None:
        _write_once(balance_changes(touched), touched, f"{log}/batch={batch}")

    versions = event_versions(stream_source(spark, source_path, schema, max_files_per_trigger))
    _run(versions, f"{work_dir}/_changes_checkpoint", write_batch)
    return _log(spark, log, CHANGES)


def last_dates(changes: DataFrame) -> DataFrame:
    """Per customer, the greatest booking date on which an event still counts."""
    days = changes.groupBy("customer_id", "txn_date").agg(F.sum("events").alias("events")).where("events > 0")
    return days.groupBy("customer_id").agg(F.max("txn_date").alias("found_date"))


def update_balances(spark: SparkSession, work_dir: str) -> DataFrame:
    """Add new changes to the customers' totals; returns the log of the customers' rows.

    A row is written for each customer that a batch touches. The last booking
    date follows from the dates added, unless an event on or after it was taken
    off again. Only then are the changes of these customers read once more.
    """
    changes_dir, log = f"{work_dir}/changes", f"{work_dir}/balances"
    if not publish.path_exists(spark, changes_dir):
        return _log(spark, log, TOTALS)

    def write_batch(totals: DataFrame, batch: int) -> None:
        folder = f"{work_dir}/_totals/batch={batch}"
        _write_once(totals, totals, folder)
        written = spark.read.schema(totals.schema).parquet(folder)
        unsure = written.where("removed_date >= last_txn_date")
        if not unsure.isEmpty():
            seen = _log(spark, changes_dir, CHANGES).where((F.col("counts") == ALL) & (F.col("batch") <= written.agg(F.max("last_batch")).first()[0]))
            found = last_dates(seen.join(unsure.select("customer_id"), "customer_id", "left_semi"))
            dated = F.when(F.col("removed_date") >= F.col("last_txn_date"), F.col("found_date")).otherwise(F.col("last_txn_date"))
            written = written.join(found, "customer_id", "left").withColumn("last_txn_date", dated)
        publish.publish_once(written.select("customer_id", "balance", "txn_count", "last_txn_date"), f"{log}/batch={batch}")

    date = F.col("txn_date")
    totals = (
        spark.readStream.schema(T.StructType.fromDDL(f"{CHANGES}, batch bigint"))
        .parquet(changes_dir)
        .where(F.col("counts") == ALL)
        .groupBy("customer_id")
        .agg(
            F.sum("change").alias("balance"),
            F.sum("events").alias("txn_count"),
            F.max(F.when(F.col("events") > 0, date)).alias("last_txn_date"),
            F.max(F.when(F.col("events") < 0, date)).alias("removed_date"),
            F.max("batch").alias("last_batch"),
        )
    )
    _run(totals, f"{work_dir}/_balances_checkpoint", write_batch)
    return _log(spark, log, TOTALS)


def current_balances(balances: DataFrame) -> DataFrame:
    """Each customer's latest row, for customers with a counted event."""
    row = F.struct("balance", "txn_count", "last_txn_date")
    latest = balances.groupBy("customer_id").agg(F.max_by(row, "batch").alias("row"))
    return latest.select("customer_id", "row.*").where("txn_count > 0")


def raise_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Write the overdraft alerts that each new batch of changes raises; returns the log of alerts.

    Only customers that a batch touches are looked at. An alert that versions
    received earlier, but arriving later, prove wrong is taken back by a row
    with raised = -1.
    """
    log = f"{work_dir}/alerts"
    changes = _log(spark, f"{work_dir}/changes", CHANGES).where(F.col("counts") == ALL)
    batches = _batches(spark, f"{work_dir}/changes")
    for batch in sorted({*batches} - {*_batches(spark, log)}):
        history, sent = changes.where(F.col("batch") <= batch), _log(spark, log, ALERTS).where(F.col("batch") < batch)
        if batch > batches[0]:  # the first batch touches every customer there is
            touched = changes.where(F.col("batch") == batch).select("customer_id").distinct()
            history, sent = (rows.join(touched, "customer_id", "left_semi") for rows in (history, sent))
        due = feed.overdrafts(history)
        news = (
            due.withColumn("raised", F.lit(1))
            .unionByName(sent.select(*due.columns, (-F.col("raised")).alias("raised")))
            .groupBy(*due.columns)
            .agg(F.sum("raised").alias("raised"))
            .where("raised != 0")
        )
        publish.publish_once(news, f"{log}/batch={batch}")
    return _log(spark, log, ALERTS)


def standing_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts that were raised and not taken back."""
    return alerts.groupBy("customer_id", "alert_at", "balance").agg(F.sum("raised").alias("raised")).where("raised > 0").drop("raised")


def close_months(spark: SparkSession, work_dir: str, grace_days: int = 7) -> DataFrame:
    """Write each month's net flows once it has closed; returns the log of closed months.

    A month closes when the feed has reached the end of its grace days. Versions
    that were received before, but arrive after that, add small rows to it.
    """
    log = f"{work_dir}/closed_months"
    changes = _log(spark, f"{work_dir}/changes", CHANGES).withColumn("month_end", F.last_day("txn_date"))
    for batch in sorted({*_batches(spark, f"{work_dir}/changes")} - {*_batches(spark, log)}):
        so_far = changes.where(F.col("batch") <= batch)
        reached = so_far.agg(F.max("received_at").cast("string")).first()[0]
        closed = _closed_months(_log(spark, log, MONTHS).where(F.col("batch") < batch))
        on_time = so_far.where((F.col("counts") == ON_TIME) & (feed.month_close(F.col("month_end"), grace_days) <= F.lit(reached).cast("timestamp_ntz")))
        # whole months that close now, and what this batch adds to those closed before
        news = on_time.join(closed, "month_end", "left").where(F.col("closed").isNull() | (F.col("batch") == batch))
        publish.publish_once(monthly_sums(news), f"{log}/batch={batch}")
    return _log(spark, log, MONTHS)


def _closed_months(closed: DataFrame) -> DataFrame:
    """The months in a log of closed months; a short list, so the changes need not be shuffled by month to meet it."""
    return F.broadcast(closed.select("month_end", F.lit(True).alias("closed")).distinct())


def monthly_sums(changes: DataFrame) -> DataFrame:
    """Net flow and events per customer and month."""
    sums = changes.groupBy("customer_id", "month_end").agg(F.sum("change").alias("net_flow"), F.sum("events").alias("events"))
    return sums.where("net_flow != 0 or events != 0")


def monthly_net_flow(changes: DataFrame, closed: DataFrame) -> DataFrame:
    """Net flows of the closed months as written, and of the open ones as they stand."""
    on_time = changes.where(F.col("counts") == ON_TIME).withColumn("month_end", F.last_day("txn_date"))
    still_open = on_time.join(_closed_months(closed), "month_end", "left_anti")
    written = closed.withColumnRenamed("net_flow", "change").select("customer_id", "month_end", "change", "events")
    return monthly_sums(written.unionByName(still_open.select(*written.columns))).where("events > 0")
