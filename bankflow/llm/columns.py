"""Carrying a table's own columns past an operator without clashes of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, **used: str) -> DataFrame:
    """The columns an operator uses, under its names, and `row` with all columns as they came."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[F.col(f"`{c}`").alias(k) for k, c in used.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns of `row`, then `added`, which replace columns of the same name."""
    taken = {c.lower() for c in added}
    own = [c for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return df.select(*[F.col("row").getField(c).alias(c) for c in own], *added)
