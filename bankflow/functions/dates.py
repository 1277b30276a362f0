"""Month arithmetic on DATE columns, kept in DateType (no timestamps)."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(date_col: str | Column) -> Column:
    """Last day of the date's calendar month; NULL for a NULL date."""
    return F.last_day(date_col)


def month_name_padded(date_col: str | Column) -> Column:
    """English month name, capitalised and blank-padded to 9 characters.

    This is the fixed-width rendering of a month name used by the monthly
    reports ('May' becomes 'May' followed by six blanks).
    """
    return F.rpad(F.date_format(date_col, "MMMM"), 9, " ")


def month_number_name_padded(month_col: str | Column) -> Column:
    """The padded month name of a month number 1-12 (NULL stays NULL).

    Used after aggregating by month number, so the name is formatted once
    per group instead of once per input row.
    """
    col = F.col(month_col) if isinstance(month_col, str) else month_col
    return month_name_padded(F.make_date(F.lit(2000), col, F.lit(1)))


def _last_day(year: int, month: int) -> dt.date:
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def month_ends(first_month_end: dt.date | str, months: int) -> list[dt.date]:
    """The month ends of `months` consecutive calendar months.

    Each step moves to the last day of the next month, so a start of
    2020-01-31 gives 01-31, 02-29, 03-31, 04-30 (never 03-29 after a leap day).
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    if isinstance(first_month_end, str):
        first_month_end = dt.date.fromisoformat(first_month_end)
    year, month = first_month_end.year, first_month_end.month
    out = []
    for _ in range(months):
        out.append(_last_day(year, month))
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out
