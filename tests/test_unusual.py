"""Scores of unusual ledger entries."""

import datetime as dt
import math

import pytest

from bankflow import schemas
from bankflow.operators import unusual
from bankflow.sources import tables
from tests.conftest import data_dir

DAY = dt.date(2020, 1, 1)


def log_amount(amount):
    return math.copysign(math.log1p(abs(amount)), amount) if amount else 0.0


def by_hand(rows, row):
    """Scores of one entry from a plain walk over all others."""
    k = unusual.PRIOR_ENTRIES
    sizes = [log_amount(r.txn_amount) for r in rows if r.txn_type == row.txn_type and r.txn_amount is not None]
    customer = [r for r in rows if r.customer_id == row.customer_id]
    same = [r for r in customer if r.txn_type == row.txn_type]
    share = (len(same) - 1 + k * sum(r.txn_type == row.txn_type for r in rows) / len(rows)) / (len(customer) - 1 + k)
    if row.txn_amount is None:
        return None, -math.log(share)
    own = [log_amount(r.txn_amount) for r in same if r.txn_amount is not None]
    own.remove(log_amount(row.txn_amount))
    mean = (sum(own) + k * sum(sizes) / len(sizes)) / (len(own) + k)
    square = (sum(x * x for x in own) + k * sum(x * x for x in sizes) / len(sizes)) / (len(own) + k)
    spread = max(math.sqrt(max(square - mean * mean, 0)), unusual.LEAST_SPREAD)
    return abs(log_amount(row.txn_amount) - mean) / spread, -math.log(share)


def test_scores_equal_a_comparison_with_all_other_entries(spark):
    txns = tables.customer_transactions(spark, data_dir("odd")).limit(300).cache()
    rows = txns.collect()
    found = unusual.score_unusual_transactions(txns).collect()
    assert len(found) == len(rows)
    for r in found:
        amount_score, type_score = by_hand(rows, r)
        assert (r.amount_score is None) == (amount_score is None)
        assert amount_score is None or r.amount_score == pytest.approx(amount_score, rel=1e-6, abs=1e-6)
        assert r.type_score == pytest.approx(type_score, rel=1e-6, abs=1e-6)


def test_an_odd_amount_and_a_rare_type_stand_out(spark):
    # Made-up ledger: two customers with steady habits, an outlier and a rare type.
    usual = [(c, DAY, "deposit", 100 * c + i) for c in (1, 2) for i in range(30)]
    rows = [*usual, (1, DAY, "deposit", 90_000), (2, DAY, "fee", 210), (2, DAY, None, None)]
    scored = unusual.score_unusual_transactions(spark.createDataFrame(rows, schemas.CUSTOMER_TRANSACTIONS))
    top = scored.orderBy("score", ascending=False).limit(3).collect()
    assert {(r.txn_type, r.txn_amount) for r in top} == {("deposit", 90_000), ("fee", 210), (None, None)}


def test_no_entries_no_scores(spark):
    assert unusual.score_unusual_transactions(spark.createDataFrame([], schemas.CUSTOMER_TRANSACTIONS)).count() == 0
