"""Transaction type tests.

The ledger analyses compare type text exactly: only 'deposit', 'purchase' and
'withdrawal' in lower case without blanks are those types. The feed jobs first
normalise the raw text by trimming blanks and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three transaction types of the ledger, as stored.
DEPOSIT = "deposit"
PURCHASE = "purchase"
WITHDRAWAL = "withdrawal"
STUDY_TYPES = (DEPOSIT, PURCHASE, WITHDRAWAL)


def is_type(type_col: str | Column, name: str) -> Column:
    """True when the type text is exactly `name`; NULL types give NULL."""
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    return col == F.lit(name)


def normalised_type(type_col: str | Column = "txn_type") -> Column:
    """Raw feed type with surrounding blanks removed and lower-cased."""
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.lower(F.trim(col))


def signed_amount(type_col: Column, amount_col: Column) -> Column:
    """Deposits add, purchases and withdrawals subtract; other types give NULL."""
    return (
        F.when(type_col == F.lit(DEPOSIT), amount_col)
        .when(type_col.isin(PURCHASE, WITHDRAWAL), -amount_col)
        .otherwise(F.lit(None).cast("long"))
    )
