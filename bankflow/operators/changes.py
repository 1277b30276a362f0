"""Applying allocation change events to the allocation history.

A stay is identified by (customer_id, start_date). For each key the change
with the greatest changed_at (ties: greater change_id) wins: a delete removes
every stay with the key, an upsert replaces them with one row. The merge is
an anti-join plus a union, so applying the same changes to its own output
gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["customer_id", "start_date"]
STAY_COLUMNS = ["customer_id", "region_id", "node_id", "start_date", "end_date"]


def winning_changes(changes: DataFrame) -> DataFrame:
    """One change per stay key: latest changed_at, then greatest change_id.

    Repeated change rows (same change_id) are identical, so they cannot
    change the winner and need no separate pass.
    """
    order = F.struct("changed_at", "change_id")
    payload = F.struct("change_id", "region_id", "node_id", "end_date", "op", "changed_at")
    return (
        changes.groupBy(*KEY)
        .agg(F.max_by(payload, order).alias("_c"))
        .select(*KEY, "_c.*")
    )


def merge_node_changes(nodes: DataFrame, changes: DataFrame) -> DataFrame:
    """The allocation history with the winning change applied to each key.

    Keys without a change keep all their rows, duplicates included. The join
    is a shuffle join on the stay key (both sides grow with customers); the
    planner may still broadcast the change set when it measures it small.
    """
    winners = winning_changes(changes)
    untouched = nodes.join(winners.select(*KEY), KEY, "left_anti")
    upserts = winners.where(F.col("op") == "upsert").select(*STAY_COLUMNS)
    return untouched.select(*STAY_COLUMNS).unionByName(upserts)


def current_stays_from_changes(changes: DataFrame) -> DataFrame:
    """Per customer: the winning upsert of its greatest remaining start date."""
    remaining = winning_changes(changes).where(F.col("op") != "delete")
    latest = F.max_by(F.struct("region_id", "node_id", "start_date", "end_date"), F.col("start_date"))
    return remaining.groupBy("customer_id").agg(latest.alias("_s")).select("customer_id", "_s.*")
