"""Property tests on generated ledgers and allocation histories."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bankflow import schemas
from bankflow.operators import allocations, balances

DAYS = st.dates(min_value=dt.date(2019, 12, 1), max_value=dt.date(2020, 5, 31))
TYPES = st.sampled_from(["deposit", "purchase", "withdrawal", "fee", "Deposit", None])
AMOUNTS = st.one_of(st.none(), st.integers(min_value=-50, max_value=1000))

LEDGER = st.lists(
    st.tuples(st.integers(min_value=1, max_value=6), st.one_of(st.none(), DAYS), TYPES, AMOUNTS),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _signed(t, a):
    if a is None:
        return 0
    return {"deposit": a, "purchase": -a, "withdrawal": -a}.get(t, 0)


@SETTINGS
@given(LEDGER)
def test_last_balance_is_signed_sum_of_in_range_rows(spark, rows):
    txns = spark.createDataFrame(rows, schemas.CUSTOMER_TRANSACTIONS)
    got = balances.monthly_closing_balance(txns).collect()
    customers = {r[0] for r in rows}
    assert len(got) == 4 * len(customers)
    for c in customers:
        in_range = [r for r in rows if r[0] == c and r[1] is not None and dt.date(2020, 1, 1) <= r[1] <= dt.date(2020, 4, 30)]
        last = [r for r in got if r["customer_id"] == c and r["month_end"] == dt.date(2020, 4, 30)][0]
        months_with_rows = {(r[1].year, r[1].month) for r in in_range}
        # A month whose rows all carry NULL amounts of one study type has a NULL flow.
        if not in_range:
            assert last["closing_balance"] is None
        elif all(r[3] is not None for r in in_range):
            assert last["closing_balance"] == sum(_signed(r[2], r[3]) for r in in_range)
        assert len(months_with_rows) <= 4


@SETTINGS
@given(LEDGER, st.integers(min_value=1, max_value=7))
def test_balances_do_not_depend_on_partitioning(spark, rows, parts):
    txns = spark.createDataFrame(rows, schemas.CUSTOMER_TRANSACTIONS)
    a = sorted(tuple(r) for r in balances.closing_balance_history(txns).collect())
    b = sorted(tuple(r) for r in balances.closing_balance_history(txns.repartition(parts)).collect())
    assert a == b
    counts = balances.balance_cohort_counts(balances.closing_balance_history(txns)).first()
    assert counts["switch_to_negative"] <= counts["decrease_cb"]
    assert counts["increase_cb"] + counts["decrease_cb"] <= counts["positive_cases"]


STAYS = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),
        st.integers(min_value=1, max_value=3),
        st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
        st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 3, 1)),
        st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2020, 4, 1))),
    ),
    min_size=1,
    max_size=30,
)


def _brute_force_moves(rows):
    def key(r):
        return tuple((v is None, v) for v in (r[3], r[4], r[2], r[1]))

    out = []
    for c in {r[0] for r in rows}:
        stays = sorted((r for r in rows if r[0] == c), key=key)
        for cur, nxt in zip(stays, stays[1:]):
            if cur[2] is not None and nxt[2] is not None and cur[2] != nxt[2]:
                out.append((c, cur[1], (nxt[3] - cur[3]).days))
    return sorted(out)


@SETTINGS
@given(STAYS)
def test_node_moves_match_brute_force(spark, rows):
    nodes = spark.createDataFrame(rows, schemas.CUSTOMER_NODES)
    got = sorted(tuple(r) for r in allocations.node_moves(nodes).collect())
    assert got == _brute_force_moves(rows)
    pct = allocations.reallocation_percentiles(allocations.node_moves(nodes)).collect()
    for r in pct:
        assert r["median"] <= r["pctil80"] <= r["pctil95"]
