"""Jobs: each analysis run over a data folder, as `job(spark, data_dir) -> DataFrame`.

A data folder holds one Parquet dataset per table (`<dir>/<table>.parquet`).
Jobs that publish tables or keep stream state write below the session's
shared folder (`spark.checkpoint.dir`), in a sub-folder derived from the data
folder's path so that different data folders never share state.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bankflow import schemas
from bankflow.operators import activity, allocations, approx, balances, changes, customers, feed, habits, intervals, reallocation, reconcile, statements, timeline, unusual
from bankflow.plans import reports
from bankflow.plans import run_all as run_all_plan
from bankflow.session import shared_dir
from bankflow.sources import loaders, publish, tables
from bankflow.streaming import balance_stream, feed_stream

SNAPSHOT_VIEW = "temp_closing_balance"


def work_dir(spark: SparkSession, data_dir: str, kind: str, *inputs: str) -> str:
    """Folder under the shared folder for outputs of `kind` derived from `data_dir`.

    With `inputs`, tables of the data folder, changed files lead to another
    folder, so that nothing made from the old rows is taken for a result.
    """
    states = [publish.files_state(spark, tables.table_path(data_dir, name)) for name in inputs]
    scope = hashlib.sha1("\n".join([data_dir.rstrip("/"), *states]).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/bankflow/{kind}/{scope}"


def stream_dir(spark: SparkSession, data_dir: str, feed_name: str) -> str:
    """State of the capture of one feed. A folder of arriving files keeps one
    state; a feed in a single file starts anew when that file is replaced."""
    path = tables.table_path(data_dir, feed_name)
    return work_dir(spark, data_dir, f"streams/{feed_name}", *([feed_name] if publish.is_file(spark, path) else []))


def _nodes(spark, d):
    return tables.customer_nodes(spark, d)


def _txns(spark, d):
    return tables.customer_transactions(spark, d)


def _regions(spark, d):
    return tables.regions(spark, d)


# Loading and publishing


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_regions(spark, data_dir, work_dir(spark, data_dir, "tables"))


def load_customer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_customer_nodes(spark, data_dir, work_dir(spark, data_dir, "tables")).valid


def load_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_customer_transactions(spark, data_dir, work_dir(spark, data_dir, "tables")).valid


def merge_node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply node_changes to customer_nodes and replace the published allocation table by the result.

    As on loading, structurally invalid stays are kept apart within the table;
    all merged rows are returned.
    """
    merged = changes.merge_node_changes(_nodes(spark, data_dir), tables.node_changes(spark, data_dir))
    labelled = loaders.split_valid(merged, loaders.customer_nodes_rules())
    version = publish.publish(labelled, f"{work_dir(spark, data_dir, 'tables')}/customer_nodes", partition_by=["status"])
    return _stored(spark, version, schemas.CUSTOMER_NODES)


def _stored(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of a stored table of any status."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def refresh_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ledger and allocations up to date, publish both at once, and report each region's balances from them.

    The ledger table keeps invalid events apart, with the reason. Readers find
    the tables of the last finished run below `releases`.
    """
    merged = changes.merge_node_changes(_nodes(spark, data_dir), tables.node_changes(spark, data_dir))
    release = publish.publish_together(
        {
            "ledger": feed.classified_events(tables.txn_feed(spark, data_dir)),
            "allocations": loaders.split_valid(merged, loaders.customer_nodes_rules()),
        },
        work_dir(spark, data_dir, "releases"),
        partition_by="status",
    )
    ledger = loaders.read_part(spark, f"{release}/ledger", loaders.VALID, schemas.CUSTOMER_TRANSACTIONS)
    return customers.region_monthly_balances(ledger, _stored(spark, f"{release}/allocations", schemas.CUSTOMER_NODES))


# Reports


def node_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.node_exploration_report(
        _nodes(spark, data_dir), _regions(spark, data_dir), work_dir(spark, data_dir, "reports")
    )


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transaction_report(_txns(spark, data_dir), work_dir(spark, data_dir, "reports"))


def balance_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the saved balance history, then derive all cohort results from it.

    The earlier rows are dropped only once the new ones are in place.
    """
    history = save_closing_balance_history(spark, data_dir)
    publish.drop_replaced(spark, f"{work_dir(spark, data_dir, 'tables')}/{SNAPSHOT_VIEW}")
    return reports.balance_study_report(history, work_dir(spark, data_dir, "reports"))


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_all_plan.run_all_analyses(spark, data_dir, work_dir(spark, data_dir, "results", "regions", "customer_nodes", "customer_transactions"))


# Allocation study


def total_unique_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.total_unique_nodes(_nodes(spark, data_dir))


def nodes_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.nodes_per_region(_nodes(spark, data_dir), _regions(spark, data_dir))


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.customers_per_region(_nodes(spark, data_dir), _regions(spark, data_dir))


def region_switch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.region_switch_check(_nodes(spark, data_dir))


def allocation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.allocation_history(_nodes(spark, data_dir))


def node_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.node_moves(_nodes(spark, data_dir))


def avg_reallocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.avg_reallocation_days(allocations.node_moves(_nodes(spark, data_dir)))


def reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.reallocation_percentiles(allocations.node_moves(_nodes(spark, data_dir)))


def observed_node_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.observed_node_pairs(_nodes(spark, data_dir))


def node_run_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.node_run_moves(_nodes(spark, data_dir))


def region_node_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.region_node_moves(_nodes(spark, data_dir))


def region_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.region_transfer_matrix(_nodes(spark, data_dir))


def region_switch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.region_switch_customers(_nodes(spark, data_dir))


def current_allocation(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 4, 30)) -> DataFrame:
    return allocations.current_allocation(_nodes(spark, data_dir), as_of)


def plan_reallocation(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 4, 30)) -> DataFrame:
    """Which node each customer moves to next, so that nodes end up evenly filled."""
    return reallocation.plan_reallocation(_nodes(spark, data_dir), as_of)


def allocation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish which node held each customer when, for joins by date."""
    periods = timeline.allocation_timeline(_nodes(spark, data_dir))
    version = publish.publish(periods, f"{work_dir(spark, data_dir, 'tables')}/allocation_timeline")
    return spark.read.parquet(version)


def node_survival_curve(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 4, 30)) -> DataFrame:
    return timeline.node_survival_curve(timeline.allocation_timeline(_nodes(spark, data_dir)), as_of)


def node_monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.node_monthly_occupancy(_nodes(spark, data_dir))


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.stay_length_percentiles(_nodes(spark, data_dir))


def validate_customer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocations.validate_customer_nodes(_nodes(spark, data_dir), _regions(spark, data_dir))


def node_move_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from bankflow.operators import markov

    return markov.node_move_steady_state(_nodes(spark, data_dir))


# Transaction study


def txn_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.txn_type_summary(_txns(spark, data_dir))


def customer_deposit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.customer_deposit_totals(_txns(spark, data_dir))


def deposit_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.deposit_averages(activity.customer_deposit_totals(_txns(spark, data_dir)))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_activity(_txns(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_active_customers(activity.monthly_activity(_txns(spark, data_dir)))


def monthly_active_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_active_customers_by_year(_txns(spark, data_dir))


def txn_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.txn_date_range(_txns(spark, data_dir))


def monthly_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_type_summary(_txns(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duplicate_transactions(_txns(spark, data_dir))


def invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.invalid_transactions(_txns(spark, data_dir))


# Balances


def monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.monthly_flows(_txns(spark, data_dir))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.month_spine(_txns(spark, data_dir))


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.monthly_net_flow(_txns(spark, data_dir))


def monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.monthly_closing_balance(_txns(spark, data_dir))


def save_closing_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the balance history as a snapshot and register it as `temp_closing_balance`.

    Any earlier view of that name is dropped first, so reruns succeed; the
    view then reads the written files, not the lineage.
    """
    spark.catalog.dropTempView(SNAPSHOT_VIEW)
    history = balances.closing_balance_history(_txns(spark, data_dir))
    publish.publish_and_register(history, f"{work_dir(spark, data_dir, 'tables')}/{SNAPSHOT_VIEW}", SNAPSHOT_VIEW)
    return spark.table(SNAPSHOT_VIEW)


def closing_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_closing_balance_history(spark, data_dir)


def balance_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort counts computed from the saved closing-balance snapshot table."""
    return balances.balance_cohort_counts(save_closing_balance_history(spark, data_dir))


def balance_cohort_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort shares computed from the saved closing-balance snapshot table."""
    history = save_closing_balance_history(spark, data_dir)
    return balances.balance_cohort_percentages(balances.balance_cohort_counts(history))


def balance_cohort_decimal_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = balance_cohort_counts(spark, data_dir)
    return balances.balance_cohort_decimal_percentages(counts)


def customer_start_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.customer_start_cohorts(_txns(spark, data_dir))


def closing_balance_full_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.closing_balance_full_range(_txns(spark, data_dir))


def balance_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.balance_month_over_month(_txns(spark, data_dir))


def negative_balance_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.negative_balance_months(_txns(spark, data_dir))


def monthly_interest(spark: SparkSession, data_dir: str, annual_rate: float = 0.06) -> DataFrame:
    return balances.monthly_interest(_txns(spark, data_dir), annual_rate)


def data_allocation_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.data_allocation_options(_txns(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.customer_retention(_txns(spark, data_dir))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all customers' statements as a table, in files by month."""
    lines = statements.account_statements(_txns(spark, data_dir))
    version = publish.publish(lines, f"{work_dir(spark, data_dir, 'tables')}/account_statements", partition_by=["month_end"])
    return spark.read.schema(lines.schema).parquet(version).select(*statements.LINE)


def deposit_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.deposit_runoff(_txns(spark, data_dir))


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual.score_unusual_transactions(_txns(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)  # series are put together in checkpoints
    return habits.recurring_payments(_txns(spark, data_dir))


def spending_shifts(spark: SparkSession, data_dir: str, threshold: float = 1.36) -> DataFrame:
    return habits.spending_shifts(_txns(spark, data_dir), threshold)


# Both fact tables


def region_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.region_monthly_balances(_txns(spark, data_dir), _nodes(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_profile(_txns(spark, data_dir), _nodes(spark, data_dir))


def node_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.node_transaction_volume(_txns(spark, data_dir), _nodes(spark, data_dir))


def study_average_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    moves, deposits = allocations.node_moves(_nodes(spark, data_dir)), activity.customer_deposit_totals(_txns(spark, data_dir))
    return intervals.study_average_intervals(moves, deposits)


def unallocated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.unallocated_customers(_txns(spark, data_dir), _nodes(spark, data_dir))


# Feed (batch)


def dedupe_txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe_txn_feed(tables.txn_feed(spark, data_dir))


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_delivery_report(tables.txn_feed(spark, data_dir))


def late_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_feed_events(tables.txn_feed(spark, data_dir))


def restate_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.restate_closed_months(tables.txn_feed(spark, data_dir))


# Feed (streaming)


def _captured_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    wd = stream_dir(spark, data_dir, "txn_feed")
    log_dir = feed_stream.capture(spark, tables.table_path(data_dir, "txn_feed"), schemas.TXN_FEED, wd)
    return feed_stream.captured(spark, log_dir, schemas.TXN_FEED)


def _current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.latest_versions(feed.normalise_feed(_captured_feed(spark, data_dir)), feed.LEDGER_COLUMNS)


def ingest_txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the version log, then publish ledger and quarantine as one table."""
    events = feed.classified_events(_captured_feed(spark, data_dir))
    version = publish.publish(events, f"{work_dir(spark, data_dir, 'tables')}/txn_ledger", partition_by=["status"])
    return loaders.read_part(spark, version, loaders.VALID, events.drop("status").schema).select(*feed.LEDGER_COLUMNS)


def feed_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's ledger (latest valid version per event, from the feed table)
    against customer_transactions, per customer and month end."""
    ledger, _ = feed.feed_ledger(tables.txn_feed(spark, data_dir))
    return reconcile.feed_ledger_reconciliation(ledger, _txns(spark, data_dir))


def stream_txn_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.stream_type_summary(_current_events(spark, data_dir))


def _balance_stream(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Bring the log of balance changes up to date with the feed."""
    folder = stream_dir(spark, data_dir, "txn_feed")
    return folder, balance_stream.follow_feed(spark, tables.table_path(data_dir, "txn_feed"), schemas.TXN_FEED, folder)


def stream_customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's balance after everything that has arrived."""
    folder, _ = _balance_stream(spark, data_dir)
    return balance_stream.current_balances(balance_stream.update_balances(spark, folder))


def stream_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.monthly_active_from_events(_current_events(spark, data_dir))


def stream_monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flows per month; a month that has closed is written once and read back."""
    folder, log = _balance_stream(spark, data_dir)
    return balance_stream.monthly_net_flow(log, balance_stream.close_months(spark, folder))


def stream_overdraft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All standing alerts, after writing those that are new since the last run."""
    folder, _ = _balance_stream(spark, data_dir)
    return balance_stream.standing_alerts(balance_stream.raise_alerts(spark, folder))


def _captured_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    wd = stream_dir(spark, data_dir, "node_changes")
    log_dir = feed_stream.capture(spark, tables.table_path(data_dir, "node_changes"), schemas.NODE_CHANGES, wd)
    return feed_stream.captured(spark, log_dir, schemas.NODE_CHANGES)


def stream_current_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.current_stays_from_changes(_captured_changes(spark, data_dir))


def stream_node_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end node occupancy of the allocation history with the streamed
    changes applied: the batch occupancy, kept current by the change stream."""
    merged = changes.merge_node_changes(_nodes(spark, data_dir), _captured_changes(spark, data_dir))
    return allocations.node_monthly_occupancy(merged)


# Approximate variants


def approx_reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_reallocation_percentiles(allocations.node_moves(_nodes(spark, data_dir)))


def approx_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_per_region(_nodes(spark, data_dir), _regions(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_txns(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_balance_quantiles(_txns(spark, data_dir))


# Predictive views


def balance_drop_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    from bankflow.operators import models

    return models.balance_drop_classifier_evaluation(_txns(spark, data_dir))


def balance_drop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from bankflow.operators import models

    return models.balance_drop_classifier(_txns(spark, data_dir))


def net_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from bankflow.operators import models

    shared_dir(spark)  # the forecasts are kept in a checkpoint
    return models.net_flow_forecast(_txns(spark, data_dir), _nodes(spark, data_dir))
