"""Results worked out by hand on small made-up tables."""

import datetime as dt

from bankflow import schemas
from bankflow.operators import balances, feed, timeline

OPEN = dt.date(9999, 12, 31)


def day(month, number):
    return dt.date(2020, month, number)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def events(spark, *versions):
    """Feed rows from (event, customer, date, type, amount, time of receipt)."""
    full = [(e, c, d, t, a, "atm", at, None) for e, c, d, t, a, at in versions]
    return spark.createDataFrame(full, schemas.TXN_FEED)


def test_an_outlasting_stay_holds_again(spark):
    stays = [
        (1, 3, 1, day(1, 1), day(1, 31)),
        (1, 3, 2, day(1, 10), day(1, 12)),
        (1, 3, 2, day(1, 10), day(1, 12)),
        (1, 3, 4, day(1, 10), day(1, 11)),  # ends before the other stay that begins that day
        (1, 3, None, day(1, 20), None),
        (1, 3, 1, day(2, 1), day(2, 3)),  # goes on without a gap
        (1, 3, 5, day(3, 1), None),
        (2, 3, 5, day(3, 2), day(3, 1)),  # covers no day
    ]
    assert rows(timeline.allocation_timeline(spark.createDataFrame(stays, schemas.CUSTOMER_NODES))) == [
        (1, 3, 1, day(1, 1), day(1, 9)),
        (1, 3, 1, day(1, 13), day(2, 3)),
        (1, 3, 2, day(1, 10), day(1, 12)),
        (1, 3, 5, day(3, 1), OPEN),
    ]


def test_only_months_that_changed_after_their_close_are_restated(spark):
    on_time, late = dt.datetime(2020, 2, 7, 23, 59), dt.datetime(2020, 2, 8)
    found = feed.restate_closed_months(
        events(
            spark,
            (1, 1, day(1, 5), "deposit", 100, on_time),
            (1, 1, day(1, 5), " Deposit", 70, late),  # a correction
            (1, 1, day(1, 5), " Deposit", 70, late),
            (2, 2, day(1, 6), "purchase", 30, late),  # a late arrival
            (3, 3, day(1, 7), "deposit", 10, on_time),
            (4, 4, None, "deposit", 10, late),
        )
    )
    assert rows(found) == [(1, day(1, 31), 100, 70, -30), (2, day(1, 31), 0, -30, -30)]


def test_an_alert_each_time_the_balance_falls_below_zero(spark):
    at = [dt.datetime(2020, 1, 1, 23, 0), dt.datetime(2020, 1, 1, 23, 30), *(dt.datetime(2020, 1, d) for d in (2, 3, 4))]
    found = feed.overdraft_alerts(
        events(
            spark,
            (1, 1, day(1, 1), "withdrawal", 50, at[0]),  # -50: alert
            (2, 1, day(1, 1), "purchase", 10, at[1]),  # -60: still below
            (1, 1, day(1, 1), "fee", 50, at[2]),  # no longer counts: -10
            (3, 1, day(1, 2), "deposit", 10, at[3]),  # 0
            (3, 2, day(1, 2), "deposit", 10, at[4]),  # another customer's after all: -10, alert
        )
    )
    assert rows(found) == [(1, at[0], -50), (1, at[4], -10)]


def test_storage_by_month_end_average_and_peak(spark):
    ledger = [
        (1, day(1, 31), "deposit", 300),
        (1, day(2, 10), "withdrawal", 400),
        (2, day(2, 10), "deposit", 60),
        (2, day(2, 10), "fee", 5),
        (2, None, "deposit", 5),
        (3, day(3, 1), None, None),
    ]
    txns = spark.createDataFrame(ledger, schemas.CUSTOMER_TRANSACTIONS)
    # Customer 1 averages (10 * 300 - 20 * 100) / 30 over the 30 days to 29 February, customer 2 20 * 60 / 30.
    assert rows(balances.data_allocation_options(txns)) == [
        (day(1, 31), 0, 0.0, 300),
        (day(2, 29), 300, 10.0, 300),
        (day(3, 31), 60, (10 * 300 - 20 * 100 + 20 * 60) / 30, 60),
    ]
