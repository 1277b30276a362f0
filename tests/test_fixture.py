"""Golden values on the hand-made bank (values worked out by hand)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from bankflow.plans import jobs
from tests.fixture_data import write_fixture

D = dt.date
MONTHS = [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)]


@pytest.fixture(scope="module")
def bank(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="run-"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_total_unique_nodes_is_a_product(spark, bank):
    assert rows(jobs.total_unique_nodes(spark, bank)) == [(9,)]
    assert rows(jobs.observed_node_pairs(spark, bank)) == [(6,)]


def test_nodes_and_customers_per_region(spark, bank):
    assert sorted(rows(jobs.nodes_per_region(spark, bank))) == [("North", 7, 3), ("South", 2, 2)]
    assert sorted(rows(jobs.customers_per_region(spark, bank))) == [("North", 3), ("South", 2)]


def test_region_switch(spark, bank):
    assert rows(jobs.region_switch_check(spark, bank)) == [(1,)]
    assert rows(jobs.region_switch_customers(spark, bank)) == [(4, 2, 2, 1)]


def test_allocation_history_of_customer_1(spark, bank):
    got = [(r["diff_date"], r["row_num"]) for r in jobs.allocation_history(spark, bank).where("customer_id = 1").collect()]
    assert sorted(got, key=lambda x: x[1]) == [(9, 1), (4, 2), (15, 3), (2914603, 4)]


def test_node_moves_count_last_stay_of_a_run(spark, bank):
    assert sorted(rows(jobs.node_moves(spark, bank))) == [(1, 1, 5), (1, 1, 16), (2, 1, 3), (4, 2, 10)]


def test_average_rounds_half_away_from_zero(spark, bank):
    assert rows(jobs.avg_reallocation_days(spark, bank)) == [(9,)]


def test_reallocation_percentiles_interpolate(spark, bank):
    got = {r[0]: tuple(round(v, 4) for v in r[1:]) for r in rows(jobs.reallocation_percentiles(spark, bank))}
    assert got == {1: (5.0, 11.6, 14.9), 2: (10.0, 10.0, 10.0)}


def test_node_run_moves_measure_whole_runs(spark, bank):
    assert sorted(rows(jobs.node_run_moves(spark, bank))) == [(1, 1, 15), (1, 1, 16), (2, 1, 3), (4, 2, 10)]


def test_txn_type_summary_keeps_unknown_types(spark, bank):
    assert sorted(rows(jobs.txn_type_summary(spark, bank))) == [
        ("deposit", 16, 1951),
        ("fee", 1, 7),
        ("purchase", 5, 441),
        ("withdrawal", 4, 355),
    ]


def test_deposit_averages_divide_fractionally(spark, bank):
    assert rows(jobs.deposit_averages(spark, bank)) == [(2, 122)]


def test_monthly_active_customers_pads_names(spark, bank):
    assert rows(jobs.monthly_active_customers(spark, bank)) == [(1, "January  ", 2)]


def test_txn_date_range_covers_stray_dates(spark, bank):
    assert rows(jobs.txn_date_range(spark, bank)) == [(D(2021, 1, 9), D(2019, 12, 31))]


EXPECTED_BALANCES = {
    1: [100, 105, 105, -95],
    2: [200, -100, -100, -100],
    3: [-50, -50, -50, -50],
    4: [None, 80, 80, 80],
    5: [0, 0, 0, 0],
    6: [100, 106, 106, 106],
    7: [None, None, None, None],
    8: [100, 95, 95, 95],
    9: [100, 94, 94, 94],
    10: [100, 0, 0, 0],
    11: [10, 20, 20, 20],
}

EXPECTED_PREVIOUS_TXN = {
    1: [None, 100, 5, None],
    2: [None, 200, -300, None],
    3: [None, -50, None, None],
    4: [None, None, 80, None],
    5: [None, 0, None, 0],
    6: [None, 100, 6, None],
    7: [None, None, None, None],
    8: [None, 100, -5, None],
    9: [None, 100, -6, None],
    10: [None, 100, -100, None],
    11: [None, 10, 10, None],
}


def test_closing_balance_history(spark, bank):
    got = jobs.closing_balance_history(spark, bank).collect()
    assert len(got) == 44
    by_customer: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r["customer_id"], r["month_end"])):
        by_customer.setdefault(r["customer_id"], []).append(r)
    for cid, months in by_customer.items():
        assert [r["month_end"] for r in months] == MONTHS
        assert [r["row_num"] for r in months] == [1, 2, 3, 4]
        assert [r["closing_balance"] for r in months] == EXPECTED_BALANCES[cid]
        assert [r["previous_txn"] for r in months] == EXPECTED_PREVIOUS_TXN[cid]
        assert [r["previous_cb"] for r in months] == [None] + EXPECTED_BALANCES[cid][:3]
        assert all(r["monthly_txn"] is not None for r in months)


def test_cohort_counts_and_shares(spark, bank):
    assert rows(jobs.balance_cohort_counts(spark, bank)) == [(11, 1, 7, 2, 3, 1)]
    assert rows(jobs.balance_cohort_percentages(spark, bank)) == [(9, 63, 28, 42, 14)]
    assert rows(jobs.balance_cohort_decimal_percentages(spark, bank)) == [
        (Decimal("9.09"), Decimal("63.64"), Decimal("28.57"), Decimal("42.86"), Decimal("14.29"))
    ]


def test_customer_start_cohorts_use_first_active_month(spark, bank):
    # Customer 4 starts in February (80, then 80: no change); customer 7 has no active month.
    assert rows(jobs.customer_start_cohorts(spark, bank)) == [(10, 1, 8, 2, 3, 1)]


def test_negative_balance_months(spark, bank):
    got = {r[0]: tuple(r[1:]) for r in rows(jobs.negative_balance_months(spark, bank))}
    assert got[1] == (1, D(2020, 4, 30), -95)
    assert got[2] == (3, D(2020, 2, 29), -100)
    assert got[7] == (0, None, None)


def test_customer_profile(spark, bank):
    got = {r[0]: tuple(r[1:]) for r in rows(jobs.customer_profile(spark, bank))}
    assert got[1] == (1, 4, 2, 5, 3, 205, -95)
    assert got[4] == (1, 2, 1, 2, 2, 80, 80)
    assert got[7] == (None, 0, 0, 1, 0, None, None)
    assert len(got) == 11


def test_unallocated_customers(spark, bank):
    got = sorted(rows(jobs.unallocated_customers(spark, bank)))
    assert got == [(c, "no_allocation", n) for c, n in [(6, 3), (7, 1), (8, 2), (9, 2), (10, 2), (11, 2)]]


def test_validate_customer_nodes(spark, bank):
    got = dict(rows(jobs.validate_customer_nodes(spark, bank)))
    assert got == {
        "null_node": 0,
        "null_end": 0,
        "end_before_start": 0,
        "unknown_region": 1,
        "duplicate_row": 0,
        "same_start": 0,
        "region_switch": 1,
    }


def test_current_allocation(spark, bank):
    got = sorted(rows(jobs.current_allocation(spark, bank)))
    assert got == [
        (1, 1, 3, D(2020, 2, 1)),
        (2, 1, 1, D(2020, 1, 8)),
        (3, 2, 1, D(2020, 1, 2)),
        (4, 1, 1, D(2020, 3, 1)),
        (5, 9, 1, D(2020, 1, 1)),
    ]
