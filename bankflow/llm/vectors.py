"""Vectors in Arrow tables as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors with at least one component, all of them finite numbers."""
    value = F.col(vector)
    bad = F.exists(
        value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == F.lit(float("inf")))
    )
    return F.coalesce((F.size(value) > 0) & ~bad, F.lit(False))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """Rows of a list column whose lists are all of one length."""
    lists = table[column].combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
