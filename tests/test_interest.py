"""Monthly interest against a day-by-day count."""

import datetime as dt

import pytest

from bankflow.operators import balances
from bankflow.sources import tables
from tests.conftest import data_dir


def day_by_day(rows, rate):
    """Balance, day after day, of every customer."""
    dated = [r for r in rows if r.txn_date]
    last = max(r.txn_date for r in dated)
    last = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    changes = {}
    for r in dated:
        sign = {"deposit": 1, "purchase": -1, "withdrawal": -1}.get(r.txn_type, 0)
        days = changes.setdefault(r.customer_id, {})
        days[r.txn_date] = days.get(r.txn_date, 0) + sign * (r.txn_amount or 0)
    found = {}
    for customer, days in changes.items():
        balance, day = 0, min(days)
        while day <= last:
            balance += days.get(day, 0)
            if balance > 0:
                n, interest = found.get((customer, day.year, day.month), (0, 0.0))
                found[customer, day.year, day.month] = (n + 1, interest + balance * rate / 365)
            day += dt.timedelta(days=1)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_interest_equals_a_day_by_day_count(spark, folder):
    txns = tables.customer_transactions(spark, data_dir(folder))
    found = balances.monthly_interest(txns, 0.05).collect()
    expected = day_by_day(txns.collect(), 0.05)
    assert {(r.customer_id, r.month_end.year, r.month_end.month): r.earning_days for r in found} == {
        key: days for key, (days, _) in expected.items()
    }
    for r in found:
        assert r.interest == pytest.approx(expected[r.customer_id, r.month_end.year, r.month_end.month][1])
