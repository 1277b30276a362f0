"""Month-end balances: gap-filled monthly net flow, running closing balance,
the balance history snapshot, and balance cohorts.

Plan shape. The spine (every transacting customer times every month end) is
never joined to the flows. Instead one `groupBy("customer_id")` pivots each
month's deposit, purchase and withdrawal sums into columns; Spark combines
them map-side, so even an account holding a tenth of the ledger reaches the
shuffle as one partial row per task. Net flows and running balances are then
per-customer arrays built with higher-order functions and exploded into the
month rows. That is one exchange for the whole computation, instead of a
distinct, a join and a window.

Semantics. A month's deposit sum adds the amounts of rows typed exactly
'deposit' and 0 for rows of any other type, skipping NULL amounts; it is NULL
only when no row of the month contributes. The net flow is deposits minus
purchases minus withdrawals, NULL for an idle month. The closing balance sums
the non-NULL net flows so far: NULL until the first active month, then
carried through idle months. Rows outside the months are ignored, and there
is no opening balance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow.functions import STUDY_TYPES, is_type, month_end, month_ends

# The study's month-end spine: four months from January 2020.
STUDY_FIRST_MONTH_END = dt.date(2020, 1, 31)
STUDY_MONTHS = 4

# The 5% band of the balance cohorts, as exact decimals.
INCREASE_FACTOR = "1.05"
DECREASE_FACTOR = "0.95"



def _type_amount(type_name: str) -> Column:
    """Amount for rows of exactly `type_name`, 0 for any other row."""
    return F.when(is_type("txn_type", type_name), F.col("txn_amount")).otherwise(F.lit(0).cast("long"))


def monthly_flows(txns: DataFrame) -> DataFrame:
    """Per customer and calendar month end (any year): deposit, purchase, withdrawal sums."""
    return txns.groupBy("customer_id", month_end("txn_date").alias("month_end")).agg(
        *[F.sum(_type_amount(t)).alias(t) for t in STUDY_TYPES]
    )


def month_spine(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """Every customer with any ledger row, paired with each month end of the range."""
    ends = F.array(*[F.lit(d) for d in month_ends(first_month_end, months)])
    return txns.select("customer_id").distinct().select("customer_id", F.explode(ends).alias("month_end"))


def _running_sum(nets: Column) -> Column:
    """Running sum of an array, skipping NULLs; NULL until the first non-NULL."""
    return F.transform(
        nets,
        lambda _, i: F.aggregate(
            F.slice(nets, 1, i + 1),
            F.lit(None).cast("long"),
            lambda acc, x: F.when(x.isNull(), acc).when(acc.isNull(), x).otherwise(acc + x),
        ),
    )


def balance_arrays(
    txns: DataFrame,
    first_month_end: dt.date | str = STUDY_FIRST_MONTH_END,
    months: int = STUDY_MONTHS,
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per transacting customer: `nets` and `balances` arrays over the months.

    `nets[i]` is month i's net flow (NULL when idle) and `balances[i]` the
    closing balance. `extra_aggs` are computed in the same aggregation (for
    per-customer totals that share this one shuffle).
    """
    ends = month_ends(first_month_end, months)
    me = month_end("txn_date")
    aggs = []
    for i, day in enumerate(ends):
        in_month = me == F.lit(day)
        for t in STUDY_TYPES:
            aggs.append(F.sum(F.when(in_month, _type_amount(t))).alias(f"{t}_{i}"))
    extra = extra_aggs or {}
    pivot = txns.groupBy("customer_id").agg(*aggs, *[c.alias(n) for n, c in extra.items()])
    nets = F.array(
        *[F.col(f"deposit_{i}") - F.col(f"purchase_{i}") - F.col(f"withdrawal_{i}") for i in range(len(ends))]
    )
    return pivot.select("customer_id", nets.alias("nets"), *extra).select(
        "customer_id", "nets", _running_sum(F.col("nets")).alias("balances"), *extra
    )


def _explode_months(arrays: DataFrame, ends: list[dt.date], *keep: str) -> DataFrame:
    ends_arr = F.array(*[F.lit(d) for d in ends])
    return arrays.select(
        "customer_id",
        *keep,
        F.posexplode("nets").alias("pos", "net"),
        "nets",
        "balances",
    ).select(
        "customer_id",
        *keep,
        F.get(ends_arr, F.col("pos")).alias("month_end"),
        "pos",
        "net",
        F.get(F.col("balances"), F.col("pos")).alias("closing_balance"),
        F.get(F.col("nets"), F.col("pos") - 1).alias("previous_txn"),
        F.get(F.col("balances"), F.col("pos") - 1).alias("previous_cb"),
    )


def monthly_net_flow(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """Gap-filled net flow per customer and month end; NULL in idle months."""
    ends = month_ends(first_month_end, months)
    arrays = balance_arrays(txns, first_month_end, months)
    ends_arr = F.array(*[F.lit(d) for d in ends])
    return arrays.select("customer_id", F.posexplode("nets").alias("pos", "monthly_txn")).select(
        "customer_id", F.get(ends_arr, F.col("pos")).alias("month_end"), "monthly_txn"
    )


def closing_balance_history(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """Monthly rows with net flow (0 when idle), last month's raw flow, 1-based
    month index, running closing balance and last month's balance."""
    ends = month_ends(first_month_end, months)
    rows = _explode_months(balance_arrays(txns, first_month_end, months), ends)
    return rows.select(
        "customer_id",
        "month_end",
        F.coalesce(F.col("net"), F.lit(0).cast("long")).alias("monthly_txn"),
        "previous_txn",
        "closing_balance",
        (F.col("pos") + 1).cast("long").alias("row_num"),
        "previous_cb",
    )


def monthly_closing_balance(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """Per customer and month end: net flow (0 when idle) and closing balance."""
    return closing_balance_history(txns, first_month_end, months).select(
        "customer_id", "month_end", "monthly_txn", "closing_balance"
    )


def closing_balance_full_range(txns: DataFrame) -> DataFrame:
    """Closing balances over every month from the ledger's first to last date.

    One running sum per customer over its active months; each of these rows
    then fills the idle months up to the next one, and the first also those
    before it. The work grows with the rows returned, however long the range.
    """
    span = txns.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi")).first()
    by_month = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("month_end"))
    active = monthly_flows(txns).select(
        "customer_id", "month_end", (F.col("deposit") - F.col("purchase") - F.col("withdrawal")).alias("net")
    )
    summed = active.select(
        "*",
        F.sum(F.when(F.col("month_end").isNotNull(), F.col("net"))).over(by_month).alias("balance"),
        F.lead("month_end").over(by_month).alias("next_end"),
        (F.row_number().over(by_month) == 1).alias("is_first"),
    ).where(F.col("month_end").isNotNull() | F.col("is_first"))
    first, last = (F.trunc(F.lit(day).cast("date"), "month") for day in (span["lo"], span["hi"]))
    begin = F.when(F.col("is_first"), first).otherwise(F.trunc("month_end", "month"))
    end = F.coalesce(F.add_months(F.trunc("next_end", "month"), -1), last)
    filled = summed.withColumn("filled_end", F.explode(F.sequence(begin, end, F.expr("interval 1 month"))))
    filled_end = F.last_day("filled_end")
    return filled.select(
        "customer_id",
        filled_end.alias("month_end"),
        F.when(filled_end == F.col("month_end"), F.coalesce("net", F.lit(0))).otherwise(0).cast("long").alias("monthly_txn"),
        F.when(filled_end >= F.col("month_end"), F.col("balance")).alias("closing_balance"),
    )


def _scaled(base: Column, factor: str) -> Column:
    """base * factor in exact decimal arithmetic (no binary floating point)."""
    return base.cast("decimal(20,0)") * F.lit(factor).cast("decimal(3,2)")


def _gt_factor(value: Column, base: Column, factor: str) -> Column:
    return value.cast("decimal(20,0)") > _scaled(base, factor)


def _lt_factor(value: Column, base: Column, factor: str) -> Column:
    return value.cast("decimal(20,0)") < _scaled(base, factor)


def _change_counts(balance: Column, base: Column) -> list[Column]:
    positive = base > 0
    return [
        F.count(F.when(positive & _gt_factor(balance, base, INCREASE_FACTOR), 1)).alias("increase_cb"),
        F.count(F.when(positive & _lt_factor(balance, base, DECREASE_FACTOR), 1)).alias("decrease_cb"),
        F.count(F.when(positive & (balance < 0), 1)).alias("switch_to_negative"),
    ]


def balance_cohort_counts(history: DataFrame) -> DataFrame:
    """Cohort counts over a closing-balance history (one row per customer and month).

    First month is row 1, second month row 2 of each customer. Zero and NULL
    balances are neither negative nor positive; the 5% thresholds are exact
    and strict.
    """
    first = F.col("row_num") == 1
    second = F.col("row_num") == 2
    cb = F.col("closing_balance")
    prev = F.when(second, F.col("previous_cb"))
    return history.agg(
        F.count(F.when(first, 1)).alias("count_customer"),
        F.count(F.when(first & (cb < 0), 1)).alias("negative_cases"),
        F.count(F.when(first & (cb > 0), 1)).alias("positive_cases"),
        *_change_counts(F.when(second, cb), prev),
    )


def balance_cohort_percentages(counts: DataFrame) -> DataFrame:
    """The five cohort shares as truncated whole percentages; NULL over a zero divisor."""
    from bankflow.functions import int_div_or_null

    def share(num: str, den: str) -> Column:
        return int_div_or_null(F.col(num) * 100, F.col(den))

    return counts.select(*_share_columns(share))


def balance_cohort_decimal_percentages(counts: DataFrame) -> DataFrame:
    """The five cohort shares as exact percentages rounded to 2 decimals."""
    from bankflow.functions import pct_two_decimals

    def share(num: str, den: str) -> Column:
        return pct_two_decimals(F.col(num), F.col(den))

    return counts.select(*_share_columns(share))


def _share_columns(share) -> list[Column]:
    return [
        share("negative_cases", "count_customer").alias("pct_negative_first_month"),
        share("positive_cases", "count_customer").alias("pct_positive_first_month"),
        share("increase_cb", "positive_cases").alias("pct_increased_balance"),
        share("decrease_cb", "positive_cases").alias("pct_decreased_balance"),
        share("switch_to_negative", "positive_cases").alias("pct_negative_balance"),
    ]


def customer_start_cohorts(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """Cohort counts where the first month is each customer's first active month.

    The second month is the next month of the range, when there is one.
    Customers with no active month in the range are left out.
    """
    arrays = balance_arrays(txns, first_month_end, months)
    first_pos = F.array_position(F.transform(F.col("nets"), lambda x: x.isNotNull()), True)
    per_customer = arrays.select(
        first_pos.alias("k"), "balances"
    ).where(F.col("k") > 0).select(
        F.element_at(F.col("balances"), F.col("k").cast("int")).alias("first_cb"),
        F.get(F.col("balances"), F.col("k").cast("int")).alias("second_cb"),
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("count_customer"),
        F.count(F.when(F.col("first_cb") < 0, 1)).alias("negative_cases"),
        F.count(F.when(F.col("first_cb") > 0, 1)).alias("positive_cases"),
        *_change_counts(F.col("second_cb"), F.when(F.col("second_cb").isNotNull(), F.col("first_cb"))),
    )


def balance_month_over_month(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """For each month after the first: customers positive the month before and
    how their balance moved (up or down more than 5%, or below zero)."""
    rows = closing_balance_history(txns, first_month_end, months).where(F.col("row_num") >= 2)
    base = F.col("previous_cb")
    return rows.groupBy("month_end").agg(
        F.count(F.when(base > 0, 1)).alias("base_positive"),
        *_change_counts(F.col("closing_balance"), base),
    )


def negative_balance_months(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """Per customer: month ends closing negative, the first of them, and the lowest balance."""
    ends_arr = F.array(*[F.lit(d) for d in month_ends(first_month_end, months)])
    arrays = balance_arrays(txns, first_month_end, months)
    neg = F.transform(F.col("balances"), lambda x: F.coalesce(x < 0, F.lit(False)))
    first_neg = F.array_position(neg, True)
    return arrays.select(
        "customer_id",
        F.size(F.filter(neg, lambda x: x)).cast("long").alias("negative_months"),
        F.when(first_neg > 0, F.get(ends_arr, (first_neg - 1).cast("int"))).alias("first_negative_month"),
        F.array_min("balances").alias("lowest_balance"),
    )


def balance_periods(txns: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Per customer, its balance from one day with entries to the next (`begin`
    to `end`, both inclusive; the last period ends on `last_day`)."""
    amount = F.when(is_type("txn_type", "deposit"), F.col("txn_amount")).when(
        F.col("txn_type").isin(*STUDY_TYPES), -F.col("txn_amount")
    )
    daily = txns.where(F.col("txn_date").isNotNull()).groupBy("customer_id", "txn_date").agg(F.sum(amount).alias("net"))
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    return daily.select(
        "customer_id",
        F.col("txn_date").alias("begin"),
        F.coalesce(F.date_sub(F.lead("txn_date").over(by_day), 1), F.lit(last_day).cast("date")).alias("end"),
        F.coalesce(F.sum("net").over(by_day), F.lit(0)).cast("long").alias("balance"),
    )


def monthly_interest(txns: DataFrame, annual_rate: float = 0.06) -> DataFrame:
    """Interest per customer and month on its daily closing balance.

    Each day with a positive balance earns balance * annual_rate / 365 up to
    the end of the ledger's last month. A balance holds from one day with
    entries to the next, so the work grows with those days and with the months
    that balances last, not with every day.
    """
    last = txns.agg(F.last_day(F.max("txn_date"))).first()[0]
    held = balance_periods(txns, last).where(F.col("balance") > 0)
    months = F.sequence(F.trunc("begin", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
    parts = held.withColumn("month", F.explode(months)).withColumn("month_end", F.last_day("month"))
    days = F.datediff(F.least("end", "month_end"), F.greatest("begin", "month")) + 1
    return parts.groupBy("customer_id", "month_end").agg(
        F.sum(days).cast("int").alias("earning_days"),
        (F.sum(days * F.col("balance")) * F.lit(annual_rate) / 365).alias("interest"),
    )


#: Days that the average balance of the storage plan covers.
AVERAGE_DAYS = 30


def data_allocation_options(txns: DataFrame) -> DataFrame:
    """Storage needed per month if customers get one unit per unit of positive balance.

    Three ways to set it: by the balance at the end of the previous month, by
    the mean daily balance over the 30 days up to then, or in real time, which
    needs the month's greatest daily total. One row per month of the ledger,
    idle months included; a ledger without dates gives no rows.

    Daily totals come from the changes of each customer's need, so only one row
    per calendar day is summed in order, however many customers there are.
    """
    span = txns.agg(
        F.trunc(F.min("txn_date"), "month").alias("first"), F.last_day(F.max("txn_date")).alias("last")
    ).first()
    first, last = (F.lit(day).cast("date") for day in span)
    periods = balance_periods(txns, span["last"])

    need = F.greatest("balance", F.lit(0))
    steps = F.array(
        F.struct(F.col("begin").alias("day"), need.alias("change")),
        F.struct(F.date_add("end", 1).alias("day"), (-need).alias("change")),
    )
    changes = periods.where(F.col("balance") > 0).select(F.inline(steps)).groupBy("day").agg(F.sum("change").alias("change"))
    days = txns.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    totals = days.join(changes, "day", "left").select(
        "day", F.coalesce(F.sum("change").over(Window.orderBy("day")), F.lit(0)).alias("total")
    )
    months = totals.groupBy(F.last_day("day").alias("month_end")).agg(
        F.max("total").alias("peak"), F.max_by("total", "day").alias("closing")
    )

    # A period counts in every 30-day window that it overlaps; windows end with a month.
    window_end = F.last_day("month")
    window_begin = F.date_sub(window_end, AVERAGE_DAYS - 1)
    overlapped = F.sequence(
        F.trunc("begin", "month"), F.trunc(F.date_add("end", AVERAGE_DAYS - 1), "month"), F.expr("interval 1 month")
    )
    shared_days = F.datediff(F.least("end", window_end), F.greatest("begin", window_begin)) + 1
    averages = (
        periods.withColumn("month", F.explode(overlapped))
        .where((shared_days > 0) & (window_end < last))
        .groupBy("customer_id", window_end.alias("window_end"))
        .agg(F.sum(shared_days * F.col("balance")).alias("balance_days"))
        .groupBy(F.last_day(F.date_add("window_end", 1)).alias("month_end"))
        .agg((F.sum(F.greatest("balance_days", F.lit(0))) / AVERAGE_DAYS).alias("average"))
    )
    return months.join(averages, "month_end", "left").select(
        "month_end",
        F.lag("closing", 1, 0).over(Window.orderBy("month_end")).alias("data_month_end"),
        F.coalesce("average", F.lit(0.0)).alias("data_average"),
        F.col("peak").alias("data_real_time"),
    )


def customer_cohorts(history: DataFrame) -> DataFrame:
    """Each customer's cohorts by its first two balances in a closing-balance history.

    Counting these rows gives `balance_cohort_counts`. Zero and NULL balances
    have no sign; only a positive first balance can rise, fall or turn negative.
    """
    balance = F.col("closing_balance")
    first, second = F.col("first_balance"), F.col("second_balance")
    pairs = history.where(F.col("row_num") <= 2).groupBy("customer_id").agg(
        F.max(F.when(F.col("row_num") == 1, balance)).alias("first_balance"),
        F.max(F.when(F.col("row_num") == 2, balance)).alias("second_balance"),
    )
    return pairs.select(
        "*",
        F.when(first < 0, "negative").when(first > 0, "positive").alias("first_sign"),
        F.when((first > 0) & _gt_factor(second, first, INCREASE_FACTOR), "increased")
        .when((first > 0) & _lt_factor(second, first, DECREASE_FACTOR), "decreased")
        .alias("balance_change"),
        F.coalesce((first > 0) & (second < 0), F.lit(False)).alias("turned_negative"),
    )
