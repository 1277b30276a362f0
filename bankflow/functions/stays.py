"""Ordering of a customer's stays.

Stays are ordered by start_date, then end_date, node_id and region_id, each
ascending with NULLs last. The tie-breakers make positions deterministic when
two stays share a start date; identical rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAY_ORDER_COLUMNS = ("start_date", "end_date", "node_id", "region_id")


def stay_order() -> list[Column]:
    """Sort expressions of the stay order."""
    return [F.asc_nulls_last(c) for c in STAY_ORDER_COLUMNS]


def stay_order_key() -> Column:
    """A struct that compares like the stay order, NULLs last.

    `max(stay_order_key())` per customer finds the last stay with a plain
    aggregate (partial aggregation, no sort), `min` the first.
    """
    parts = []
    for c in STAY_ORDER_COLUMNS:
        parts.append(F.col(c).isNull().alias(f"{c}_is_null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)
