"""Transactions per node against a search through each customer's stays."""

import calendar

import pytest

from bankflow.operators import customers
from bankflow.sources import tables
from tests.conftest import data_dir


def holding_node(stays, day):
    """Region and node of the last stay in stay order that covers the day."""
    covering = [s for s in stays if s.node_id is not None and s.start_date <= day and (s.end_date is None or s.end_date >= day)]
    if not covering:
        return None, None
    parts = ("start_date", "end_date", "node_id", "region_id")
    last = max(covering, key=lambda s: [(getattr(s, p) is None, getattr(s, p) or 0) for p in parts])
    return last.region_id, last.node_id


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_volume_equals_a_search_per_entry(spark, folder):
    txns = tables.customer_transactions(spark, data_dir(folder))
    nodes = tables.customer_nodes(spark, data_dir(folder))
    stays, expected = {}, {}
    for s in nodes.collect():
        stays.setdefault(s.customer_id, []).append(s)
    for t in txns.collect():
        day = t.txn_date
        month = day and day.replace(day=calendar.monthrange(day.year, day.month)[1])
        key = (month, *(holding_node(stays.get(t.customer_id, []), day) if day else (None, None)))
        expected.setdefault(key, []).append(t)
    found = customers.node_transaction_volume(txns, nodes).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        key: (
            len(rows),
            len({t.customer_id for t in rows}),
            sum(t.txn_amount for t in rows if t.txn_amount is not None) if any(t.txn_amount is not None for t in rows) else None,
        )
        for key, rows in expected.items()
    }
    assert len(found) == len(expected)
