"""Column expressions shared by the operators (all built-in Spark functions)."""

from bankflow.functions.dates import month_end, month_ends, month_name_padded, month_number_name_padded
from bankflow.functions.numeric import int_div_or_null, pct_two_decimals, round_half_away_div
from bankflow.functions.stays import STAY_ORDER_COLUMNS, stay_order, stay_order_key
from bankflow.functions.txn_types import (
    DEPOSIT,
    PURCHASE,
    STUDY_TYPES,
    WITHDRAWAL,
    is_type,
    normalised_type,
    signed_amount,
)

__all__ = [
    "DEPOSIT",
    "PURCHASE",
    "STAY_ORDER_COLUMNS",
    "STUDY_TYPES",
    "WITHDRAWAL",
    "int_div_or_null",
    "is_type",
    "month_end",
    "month_ends",
    "month_name_padded",
    "month_number_name_padded",
    "normalised_type",
    "pct_two_decimals",
    "round_half_away_div",
    "signed_amount",
    "stay_order",
    "stay_order_key",
]
