"""Physical plan checks: no row-at-a-time Python, no Cartesian products,
filters and column pruning reach the scan, and the balance pipeline shuffles once."""

from __future__ import annotations

import re

import pytest

from bankflow.operators import allocations, feed, statements
from bankflow.plans import jobs
from bankflow.sources import tables
from bankflow.streaming import balance_stream
from tests.conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython")
CARTESIAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs that write files or run streams as a side effect are left out: their
# returned plans only read back what was written.
PLAIN_JOBS = [
    "total_unique_nodes",
    "nodes_per_region",
    "customers_per_region",
    "region_switch_check",
    "allocation_history",
    "node_moves",
    "avg_reallocation_days",
    "reallocation_percentiles",
    "observed_node_pairs",
    "node_run_moves",
    "region_node_moves",
    "region_switch_customers",
    "current_allocation",
    "node_monthly_occupancy",
    "stay_length_percentiles",
    "validate_customer_nodes",
    "txn_type_summary",
    "customer_deposit_totals",
    "deposit_averages",
    "monthly_activity",
    "monthly_active_customers",
    "monthly_active_customers_by_year",
    "txn_date_range",
    "monthly_type_summary",
    "duplicate_transactions",
    "invalid_transactions",
    "monthly_flows",
    "month_spine",
    "monthly_net_flow",
    "monthly_closing_balance",
    "balance_cohort_counts",
    "balance_cohort_decimal_percentages",
    "customer_start_cohorts",
    "balance_month_over_month",
    "negative_balance_months",
    "region_monthly_balances",
    "customer_profile",
    "unallocated_customers",
    "dedupe_txn_feed",
    "late_feed_events",
    "approx_reallocation_percentiles",
    "approx_customers_per_region",
    "approx_monthly_active_customers",
    "approx_balance_quantiles",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_rows_and_no_cartesian(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for op in PYTHON_OPERATORS + CARTESIAN_OPERATORS:
        assert op not in plan, f"{name} uses {op}"


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)\(", plan)


def test_closing_balances_shuffle_once(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name in ("monthly_closing_balance", "monthly_net_flow", "negative_balance_months"):
            plan = plan_of(getattr(jobs, name)(spark, folder))
            assert _exchanges(plan) == ["hashpartitioning"], name
            assert "SortMergeJoin" not in plan and "Window" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_type_filter_is_pushed_to_the_scan(spark, folder):
    plan = plan_of(jobs.customer_deposit_totals(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(txn_type,deposit\)", plan)


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_of(jobs.total_unique_nodes(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<region_id:int,node_id:int>" for s in schemas)
    plan = plan_of(jobs.txn_date_range(spark, folder))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<txn_date:date>"]


def test_stay_walks_split_customers_into_pieces(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name in ("node_moves", "node_run_moves", "allocation_history", "customer_profile"):
            plan = plan_of(getattr(jobs, name)(spark, folder))
            assert re.search(r"hashpartitioning\(customer_id#\d+L, _piece", plan), name
            assert "SinglePartition" not in plan, name
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_reconciliation_joins_the_aggregates_without_another_shuffle(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.feed_ledger_reconciliation(spark, folder))
        # Latest version per event, then one aggregate per side; the full
        # outer join reuses the aggregates' partitioning.
        assert _exchanges(plan) == ["hashpartitioning", "hashpartitioning", "hashpartitioning"]
        schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
        assert schemas and not any("memo" in s or "channel" in s for s in schemas)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_validation_scans_the_stays_once(spark):
    folder = data_dir("sf0.001")
    plan = jobs.validate_customer_nodes(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("customer_nodes.parquet") == 1


def _moved(spark, job, *args) -> int:
    """How often the plan moves rows by key; results that are used again count once."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = plan_of(job(*args)).splitlines()
        return sum("Exchange hashpartitioning" in line and "ReusedExchange" not in line for line in lines)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_walks_and_statements_move_their_rows_once(spark, folder):
    nodes, txns = tables.customer_nodes(spark, folder), tables.customer_transactions(spark, folder)
    # all stays, their pieces by customer, and the pieces back to the stays
    assert _moved(spark, allocations.node_moves, nodes) <= 3
    # the same again for the first stays of runs
    assert _moved(spark, allocations.node_run_moves, nodes) <= 6
    # all entries, their days by customer, and the days back to the entries
    assert _moved(spark, statements.account_statements, txns) <= 3


def test_changes_of_balances_follow_from_each_event_alone(spark, folder):
    versions = balance_stream.event_versions(tables.txn_feed(spark, folder))
    # only to put the versions of an event together
    assert _moved(spark, balance_stream.balance_changes, versions) == 1


def test_overdrafts_move_changes_once(spark, folder):
    # a customer's changes of a day meet once, for the sums by time, by day and within the day
    assert _moved(spark, feed.overdraft_alerts, tables.txn_feed(spark, folder)) <= 6


@pytest.mark.parametrize(("name", "table"), [("validate_customer_nodes", "customer_nodes"), ("spending_shifts", "customer_transactions")])
def test_rows_meet_before_they_are_grouped(spark, folder, name, table):
    above_scan = plan_of(getattr(jobs, name)(spark, folder)).partition(f"{table}.parquet")[0]
    assert re.findall("Exchange|Aggregate", above_scan)[-1] == "Exchange"


def test_forecast_is_made_once_for_customers_and_regions(spark, folder):
    plan = plan_of(jobs.net_flow_forecast(spark, folder))
    assert "customer_transactions.parquet" not in plan and "customer_nodes.parquet" not in plan
