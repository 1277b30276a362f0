"""Declared schemas of the bank tables.

Every column is nullable: the exports carry no constraints, so the operators
decide how NULLs count instead of trusting the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
    ]
)

CUSTOMER_NODES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

CUSTOMER_TRANSACTIONS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("txn_amount", T.LongType()),
    ]
)

TXN_FEED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("txn_amount", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("memo", T.StringType()),
    ]
)

NODE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

# The month-end balance snapshot that the cohort step reads back.
CLOSING_BALANCE_HISTORY = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("monthly_txn", T.LongType()),
        T.StructField("previous_txn", T.LongType()),
        T.StructField("closing_balance", T.LongType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("previous_cb", T.LongType()),
    ]
)

TABLES = {
    "regions": REGIONS,
    "customer_nodes": CUSTOMER_NODES,
    "customer_transactions": CUSTOMER_TRANSACTIONS,
    "txn_feed": TXN_FEED,
    "node_changes": NODE_CHANGES,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type.

    Extra stored columns are tolerated (they are pruned away); a missing column
    or a different type is an error, because silently casting would hide a bad
    export.
    """
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
