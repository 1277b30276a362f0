"""Predictive views of the month-end balances, trained with Spark ML.

Both models learn from sliding windows over each customer's monthly net
flows and closing balances (the balance pivot, one row per customer), so
feature building is one aggregation and training is distributed by MLlib.

- balance_drop_classifier: will a customer's balance close negative in the
  following month? Logistic regression on the last two months' flows and
  balances; trained on windows ending before the last month, checked on the
  last month, then applied to every customer's latest window.
- balance_drop_classifier_evaluation: the classifier's held-out precision,
  recall and accuracy per month, trained only on earlier months.
- net_flow_forecast: next month's net flow per customer, from two models: one
  for whether the customer will be active, one for the flow if so. The forecasts
  are summed per region for liquidity planning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.functions import month_ends
from bankflow.operators.balances import STUDY_FIRST_MONTH_END, STUDY_MONTHS, balance_arrays
from bankflow.operators.customers import last_stay_region

# balance_lag2 is left out of the features: it equals balance_lag1 - net_lag1.
FEATURES = ["net_lag1", "net_lag2", "balance_lag1", "active_lag1", "active_lag2"]

# The classifier sees amounts on a signed log scale, so that a few very large
# ones don't drown the rest, and whether the balance is negative already.
DROP_FEATURES = ["log_net_lag1", "log_net_lag2", "log_balance_lag1", "negative_lag1", "active_lag1", "active_lag2"]

ACTIVITY_FEATURES = ["active_lag1", "active_lag2"]

#: Rows that stand for the windows of one case of activity, at most.
CASE_ROWS = 10_000

#: Steps in which the spread of flows around the expected one is held.
SPREAD_LEVELS = 200

#: Flows follow from the months before only if that narrows their middle half to less than this part.
LEAST_GAIN = 0.95

# A tiny ridge term keeps the normal equations solvable when a feature is
# constant over the training windows (for example, every customer active).
RIDGE = 1e-6


def monthly_series(
    txns: DataFrame, first_month_end: dt.date | str = STUDY_FIRST_MONTH_END, months: int = STUDY_MONTHS
) -> DataFrame:
    """Per customer: net flows, NULL in idle months, and balances, NULL before the first active one."""
    return balance_arrays(txns, first_month_end, months)


def _at(arr: str, index: int) -> Column:
    """Amount of a month, 0 if there is none; NULL for a month after the range."""
    return F.when(F.size(arr) > index, F.coalesce(F.get(F.col(arr), index), F.lit(0)).cast("double"))


def _active(index: int) -> Column:
    return F.when(F.size("nets") > index, F.get("nets", index).isNotNull().cast("double"))


def _signed_log(amount: Column) -> Column:
    return F.signum(amount) * F.log1p(F.abs(amount))


def window_features(series: DataFrame, target: int) -> DataFrame:
    """Features of the two months before month index `target` (0-based).

    A target equal to the number of months describes the month after the
    range (the one to predict); its label columns are NULL.
    """
    return series.select(
        "customer_id",
        F.lit(target).alias("target_index"),
        _at("nets", target - 1).alias("net_lag1"),
        _at("nets", target - 2).alias("net_lag2"),
        _at("balances", target - 1).alias("balance_lag1"),
        _at("balances", target - 2).alias("balance_lag2"),
        _active(target - 1).alias("active_lag1"),
        _active(target - 2).alias("active_lag2"),
        _signed_log(_at("nets", target - 1)).alias("log_net_lag1"),
        _signed_log(_at("nets", target - 2)).alias("log_net_lag2"),
        _signed_log(_at("balances", target - 1)).alias("log_balance_lag1"),
        (_at("balances", target - 1) < 0).cast("double").alias("negative_lag1"),
        _at("nets", target).alias("next_net_flow"),
        _active(target).alias("next_active"),
        (F.get("balances", target) < 0).cast("double").alias("next_negative"),
    )


def _fit_on_cached(series: DataFrame, fit):
    """Fit with the series cached for the passes of `fit` only.

    The cache is released afterwards, so repeated runs do not pile up cached
    copies; what is scored later recomputes the series in one pass.
    """
    cached = series.cache()
    try:
        return fit(cached)
    finally:
        cached.unpersist()


def _assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features")


def _training_windows(series: DataFrame, months: int, last_target: int) -> DataFrame:
    frames = [window_features(series, t) for t in range(2, last_target + 1)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fit_balance_drop_model(series: DataFrame, months: int, last_target: int):
    """Logistic regression over every window with a target up to `last_target`."""
    train = _training_windows(series, months, last_target).where(F.col("next_negative").isNotNull())
    lr = LogisticRegression(featuresCol="features", labelCol="next_negative", maxIter=50, regParam=1e-4)
    return Pipeline(stages=[_assembler(DROP_FEATURES), lr]).fit(train)


def balance_drop_classifier(
    txns: DataFrame,
    first_month_end: dt.date | str = STUDY_FIRST_MONTH_END,
    months: int = STUDY_MONTHS,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every customer: probability that its balance closes the next month negative.

    Needs at least three months (two months of features and one labelled
    month). The model is trained on all windows whose next month lies in the
    range; the score uses each customer's last two months.
    """
    if months < 3:
        raise ValueError("the classifier needs at least three months")
    series = monthly_series(txns, first_month_end, months)
    model = _fit_on_cached(series, lambda s: fit_balance_drop_model(s, months, months - 1))
    latest = window_features(series, months)
    scored = model.transform(latest)
    next_month = month_ends(first_month_end, months + 1)[-1]
    return scored.select(
        "customer_id",
        F.lit(next_month).alias("month_end"),
        vector_to_array("probability")[1].alias("p_negative"),
        (vector_to_array("probability")[1] >= threshold).alias("predicted_negative"),
        F.col("balance_lag1").cast("long").alias("current_balance"),
    )


def _confusion(scored: DataFrame, month: dt.date) -> DataFrame:
    actual = F.col("next_negative") == 1.0
    predicted = F.col("prediction") == 1.0
    n = F.count(F.lit(1))
    pos = F.count(F.when(actual, 1))
    pred = F.count(F.when(predicted, 1))
    tp = F.count(F.when(actual & predicted, 1))
    right = F.count(F.when(actual == predicted, 1))
    return scored.agg(
        F.lit(month).alias("month_end"),
        n.alias("customers"),
        pos.alias("actual_negative"),
        pred.alias("predicted_negative"),
        tp.alias("true_positive"),
        F.when(pred > 0, tp / pred).alias("precision"),
        F.when(pos > 0, tp / pos).alias("recall"),
        F.when(n > 0, right / n).alias("accuracy"),
        F.when(n > 0, F.greatest(pos, n - pos) / n).alias("majority_accuracy"),
        F.when(n > 0, F.count(F.when(F.col("next_negative") == F.col("negative_lag1"), 1)) / n).alias("unchanged_accuracy"),
    )


def balance_drop_classifier_evaluation(
    txns: DataFrame,
    first_month_end: dt.date | str = STUDY_FIRST_MONTH_END,
    months: int = STUDY_MONTHS,
) -> DataFrame:
    """Held-out quality of the negative-balance score, one row per month.

    For each month with at least one earlier labelled month, the classifier
    is trained on the windows whose target lies before it and scored on that
    month's windows: precision, recall and accuracy of the prediction, beside
    the accuracy of always guessing the majority class and of guessing that
    each balance keeps its sign. The loop runs over
    months (a handful), each step being a distributed fit and aggregate.
    """
    if months < 4:
        raise ValueError("the evaluation needs at least four months")
    series = monthly_series(txns, first_month_end, months)
    ends = month_ends(first_month_end, months)
    frames = []
    cached = series.cache()
    try:
        for target in range(3, months):
            model = fit_balance_drop_model(cached, months, target - 1)
            held_out = window_features(cached, target).where(F.col("next_negative").isNotNull())
            frames.append(_confusion(model.transform(held_out), ends[target]))
    finally:
        cached.unpersist()
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _middle_half(spread: list[float]) -> float:
    """Width of the middle half of values given by their quantiles."""
    quarter = len(spread) // 4
    return spread[-1 - quarter] - spread[quarter]


@dataclass(frozen=True)
class NetFlowModel:
    """Whether a customer will be active, its flow if so, and how flows spread around that."""

    activity: PipelineModel
    flow: PipelineModel
    spread: list[float]
    follows: bool

    def forecast(self, windows: DataFrame) -> DataFrame:
        """(customer_id, p_active, forecast_net_flow): the median of what may happen.

        A customer stays inactive, with a flow of 0, or has a flow around the
        expected one. Half of all outcomes lie on each side of the forecast, so
        no other number has a smaller error on average.
        """
        likely = self.activity.transform(windows).select("*", vector_to_array("probability")[1].alias("p_active")).drop("features", "probability", "rawPrediction", "prediction")
        spread = F.array(*map(F.lit, self.spread))

        def quantile(level: Column) -> Column:
            at = F.greatest(F.lit(0), F.least(level, F.lit(1.0))) * (len(self.spread) - 1)
            low = F.floor(at).cast("int")
            below, above = F.get(spread, low), F.get(spread, F.ceil(at).cast("int"))
            expected = F.col("prediction") if self.follows else F.lit(0.0)
            return expected + below + (above - below) * (at - low)

        half = 0.5 / F.greatest("p_active", F.lit(0.5))
        low, high = quantile(half), quantile(1 - half)
        median = F.when(F.col("p_active") <= 0.5, 0.0).when(low < 0, low).when(high > 0, high).otherwise(0.0)
        return self.flow.transform(likely).select("customer_id", "p_active", median.alias("forecast_net_flow"))


def fit_net_flow_model(series: DataFrame, months: int, last_target: int) -> NetFlowModel:
    """Learn from every window with a target up to `last_target`: activity from all, flows from active months."""
    train = _training_windows(series, months, last_target)
    # Activity has eight cases at most. Rows with weights stand for their windows, in as many parts
    # as it takes for the features' variance, which scales the penalty, to be that of single windows.
    counted = train.groupBy(*ACTIVITY_FEATURES, "next_active").agg(F.count("*").alias("windows"))
    parts = F.least("windows", F.lit(CASE_ROWS))
    cases = series.sparkSession.createDataFrame(counted.collect(), counted.schema).select(
        *ACTIVITY_FEATURES, "next_active", (F.col("windows") / parts).alias("weight"), F.explode(F.sequence(F.lit(1), parts))
    )
    activity = LogisticRegression(featuresCol="features", labelCol="next_active", weightCol="weight", maxIter=50, regParam=1e-4)
    flow = LinearRegression(featuresCol="features", labelCol="next_net_flow", regParam=RIDGE, loss="huber", maxIter=200, tol=1e-7)
    active = train.where("next_active = 1")
    fitted = Pipeline(stages=[_assembler(FEATURES), flow]).fit(active)
    levels = [i / SPREAD_LEVELS for i in range(SPREAD_LEVELS + 1)]

    def spread(error: Column) -> Column:
        return F.percentile_approx(error, levels, 100 * SPREAD_LEVELS)

    flow_of, error = F.col("next_net_flow"), F.col("next_net_flow") - F.col("prediction")
    alone, around = fitted.transform(active).agg(spread(flow_of).alias("alone"), spread(error).alias("around")).first()
    alone, around = alone or [0.0], around or [0.0]
    follows = _middle_half(around) < LEAST_GAIN * _middle_half(alone)
    return NetFlowModel(Pipeline(stages=[_assembler(ACTIVITY_FEATURES), activity]).fit(cases), fitted, around if follows else alone, follows)


def net_flow_forecast(
    txns: DataFrame,
    nodes: DataFrame,
    first_month_end: dt.date | str = STUDY_FIRST_MONTH_END,
    months: int = STUDY_MONTHS,
) -> DataFrame:
    """Per customer: forecast net flow of the month after the range, its region,
    and the region's total forecast (for liquidity planning)."""
    if months < 3:
        raise ValueError("the forecast needs at least three months")

    def fit_and_forecast(series: DataFrame) -> DataFrame:
        forecast = fit_net_flow_model(series, months, months - 1).forecast(window_features(series, months))
        # kept, as both the customers' rows and the regions' totals are made of it
        return forecast.join(last_stay_region(nodes), "customer_id", "left").checkpoint()

    with_region = _fit_on_cached(monthly_series(txns, first_month_end, months), fit_and_forecast)
    next_month = month_ends(first_month_end, months + 1)[-1]
    region_totals = with_region.groupBy(F.col("region_id").alias("total_region_id")).agg(
        F.sum("forecast_net_flow").alias("region_forecast_net_flow")
    )
    # One row per region, so every customer meets its total without a shuffle on so few keys.
    joined = with_region.join(
        F.broadcast(region_totals), F.col("region_id").eqNullSafe(F.col("total_region_id")), "left"
    )
    return joined.select(
        "customer_id",
        "region_id",
        F.lit(next_month).alias("month_end"),
        "p_active",
        "forecast_net_flow",
        "region_forecast_net_flow",
    )
