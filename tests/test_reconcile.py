"""Feed-to-ledger reconciliation on a few hand-built rows with odd cases."""

from __future__ import annotations

import datetime as dt

from bankflow import schemas
from bankflow.operators import feed, reconcile

D = dt.date
T = dt.datetime


def test_reconciliation_statuses(spark):
    # Made-up events: a redelivery, a correction, a late invalid version and a
    # customer that only the feed knows.
    events = [
        (1, 10, D(2020, 1, 5), "deposit", 100, "atm", T(2020, 1, 5, 9), None),
        (1, 10, D(2020, 1, 5), "deposit", 100, "atm", T(2020, 1, 5, 9), None),
        (2, 10, D(2020, 1, 9), " Purchase", 40, "card", T(2020, 1, 9, 9), None),
        (2, 10, D(2020, 1, 9), "purchase", 30, "card", T(2020, 1, 20, 9), None),
        (3, 10, D(2020, 2, 1), "deposit", 50, "online", T(2020, 2, 1, 9), None),
        (3, 10, D(2020, 2, 1), "deposit", -50, "online", T(2020, 2, 3, 9), None),
        (4, 11, D(2020, 3, 3), "withdrawal", 20, "branch", T(2020, 3, 3, 9), None),
        (5, 12, D(2020, 1, 2), "deposit", 7, "mobile", T(2020, 1, 2, 9), None),
    ]
    ledger_rows = [
        (10, D(2020, 1, 5), "deposit", 100),
        (10, D(2020, 1, 9), "purchase", 30),
        (10, D(2020, 1, 9), "fee", 5),
        (10, D(2020, 1, 9), None, 5),
        (None, D(2020, 1, 9), "deposit", 5),
        (12, D(2020, 1, 2), "Deposit", 9),
        (13, D(2020, 4, 1), "deposit", 8),
        (13, None, "deposit", 8),
    ]
    feed_df = spark.createDataFrame(events, schemas.TXN_FEED)
    txns = spark.createDataFrame(ledger_rows, schemas.CUSTOMER_TRANSACTIONS)
    ledger, _ = feed.feed_ledger(feed_df)
    got = {
        (r["customer_id"], r["month_end"]): tuple(r)[2:]
        for r in reconcile.feed_ledger_reconciliation(ledger, txns).collect()
    }
    assert got == {
        (10, D(2020, 1, 31)): (2, 70, 2, 70, 0, 0, "matched"),
        (11, D(2020, 3, 31)): (1, -20, None, None, 1, -20, "only_in_feed"),
        (12, D(2020, 1, 31)): (1, 7, 1, 9, 0, -2, "differs"),
        (13, D(2020, 4, 30)): (None, None, 1, 8, -1, -8, "only_in_ledger"),
    }
