"""The piece-wise ordered walk against a plain per-key window.

A hot key holding most of the rows is cut into several range pieces; the
walk must still give every row the same position, previous and next row as
a window over the whole key.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankflow.functions import STAY_ORDER_COLUMNS
from bankflow.operators import sequence
from bankflow.sources import tables
from tests.conftest import data_dir

SCHEMA = "k long, t long, v string"


# Ten values of t a piece; rows without t come last.
PIECE = "coalesce(t div 10, 1000)"


def _rows(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    # Key 7 holds most rows and spans many pieces; the others are small.
    for _ in range(600):
        rows.append((7, rnd.randint(0, 50), rnd.choice(["a", "b", None])))
    for k in (1, 2, 3, 9, None):
        for _ in range(rnd.randint(1, 12)):
            rows.append((k, rnd.choice([rnd.randint(0, 20), None]), rnd.choice(["a", "b"])))
    # Exact repeats: interchangeable rows.
    rows += [(3, 5, "a")] * 4
    rnd.shuffle(rows)
    return rows


def _brute(rows):
    """Positions and neighbours by sorting in Python."""
    def sort_key(r):
        return (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0, r[2] is None, r[2] or "")

    ordered = sorted(rows, key=sort_key)
    by_key: dict = {}
    for r in ordered:
        by_key.setdefault(r[0], []).append(r)
    out = []
    for same in by_key.values():
        for pos, r in enumerate(same):
            prev = (same[pos - 1][1], same[pos - 1][2]) if pos > 0 else None
            nxt = (same[pos + 1][1], same[pos + 1][2]) if pos + 1 < len(same) else None
            out.append((r[0], r[1], r[2], pos + 1, prev, nxt))
    return sorted(out, key=lambda x: str(x))


@pytest.mark.parametrize("seed", [1, 2])
def test_walk_matches_a_whole_key_window(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sequence.walk(df, "k", ["t", "v"], carry=["t", "v"], piece=F.expr(PIECE), position="pos", prev="prev", next="next")
    actual = sorted(
        (
            (r["k"], r["t"], r["v"], r["pos"], tuple(r["prev"]) if r["prev"] else None, tuple(r["next"]) if r["next"] else None)
            for r in got.collect()
        ),
        key=lambda x: str(x),
    )
    assert actual == _brute(rows)


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_stay_walks_equal_a_plain_window_under_any_setting(spark, reuse, adaptive):
    nodes = tables.customer_nodes(spark, data_dir("sf0.01"))
    whole = Window.partitionBy("customer_id").orderBy(*[F.asc_nulls_last(c) for c in STAY_ORDER_COLUMNS])
    plain = nodes.select(
        "customer_id", F.row_number().over(whole).alias("at"), F.lead("start_date").over(whole).alias("next_start")
    )
    settings = {"spark.sql.exchange.reuse": reuse, "spark.sql.adaptive.enabled": adaptive}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        walked = sequence.walk_stays(nodes, ["start_date"], position="at", next="next")
        got = walked.select("customer_id", "at", "next.start_date")
        assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
