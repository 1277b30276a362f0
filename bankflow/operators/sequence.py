"""Ordered walks over each key's rows that stay spread when one key is huge.

A window partitioned by customer sorts a customer's whole history in one
task. `walk` instead cuts each key's rows into pieces by a value of the rows
themselves, such as the month a stay starts in:

1. Each (key, piece) is walked with an ordinary window: local position,
   previous row and next row. This is the only step that moves all rows.
2. One summary row per (key, piece), made where the piece was walked, holds the
   number of rows and the first and last row. A second window over a key's
   summaries gives each piece the rows before it and the rows on either side.

A row's piece depends on nothing but the row, so all branches of the plan
agree on it however Spark runs them. Rows equal in the order columns are put
in order by a hash of the whole row, if it has other columns; rows equal in
every column are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import STAY_ORDER_COLUMNS

PIECE = "_piece"
TIE_HASH = "_tie_hash"
NO_KEY = "_no_key"


def walk(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str] = (),
    *,
    piece: Column,
    position: str | None = None,
    prev: str | None = None,
    next: str | None = None,
) -> DataFrame:
    """Per row, its 1-based position within its key and/or the previous and
    next row of the same key (structs of `carry`, NULL at the ends).

    Order is `order` ascending with NULLs last. `piece` must not decrease
    along that order and must not be NULL.
    """
    ties = [] if {key, *order} >= {*df.columns} else [F.xxhash64(*df.columns).alias(TIE_HASH)]
    # Without nulls in the key, pieces are joined where they lie.
    filled_key = F.coalesce(F.col(key), F.lit("0").cast(df.schema[key].dataType))
    spread = df.select(
        filled_key.alias(key), piece.alias(PIECE), F.isnull(key).alias(NO_KEY), *[c for c in df.columns if c != key], *ties
    ).repartition(key, PIECE, NO_KEY)

    def value(name: str) -> Column:
        return F.when(~F.col(NO_KEY), F.col(key)).alias(key) if name == key else F.col(name)

    row = F.struct(*[value(c) for c in carry] or [F.lit(True).alias("present")])
    within = Window.partitionBy(key, PIECE, NO_KEY).orderBy(*[F.asc_nulls_last(c) for c in order], *[TIE_HASH for _ in ties])
    along = Window.partitionBy(key, NO_KEY).orderBy(PIECE)
    walked = spread.select(
        "*",
        F.row_number().over(within).alias("_at"),
        F.lag(row).over(within).alias("_prev"),
        F.lead(row).over(within).alias("_next"),
    )
    pieces = (
        walked.groupBy(key, PIECE, NO_KEY)
        .agg(
            F.max("_at").alias("_rows"),
            F.max(F.when(F.col("_prev").isNull(), row)).alias("_first"),
            F.max(F.when(F.col("_next").isNull(), row)).alias("_last"),
        )
        .select(
            key,
            PIECE,
            NO_KEY,
            F.coalesce(F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lag("_last").over(along).alias("_prev_edge"),
            F.lead("_first").over(along).alias("_next_edge"),
        )
    )
    added = {
        position: (F.col("_before") + F.col("_at")).cast("long"),
        prev: F.coalesce("_prev", "_prev_edge"),
        next: F.coalesce("_next", "_next_edge"),
    }
    return walked.join(pieces, [key, PIECE, NO_KEY]).select(
        *[value(c) for c in df.columns], *[column.alias(name) for name, column in added.items() if name]
    )


def walk_stays(
    nodes: DataFrame,
    carry: Sequence[str] = (),
    *,
    position: str | None = None,
    prev: str | None = None,
    next: str | None = None,
) -> DataFrame:
    """`walk` over each customer's stays in stay order (start_date, end_date,
    node_id, region_id, NULLs last), in pieces of one month of start dates."""
    month = F.year("start_date") * 12 + F.month("start_date")
    last = F.lit(10_000 * 12)
    return walk(
        nodes,
        "customer_id",
        STAY_ORDER_COLUMNS,
        carry,
        piece=F.coalesce(month, last),
        position=position,
        prev=prev,
        next=next,
    )
