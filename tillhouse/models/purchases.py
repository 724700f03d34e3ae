"""Training examples and two regressions shared by the purchase prediction models.

Examples are generated at several historical cutoffs: features come from a customer's activity up to the cutoff, and
labels from their purchases in the window after it. Each regression has an offset, a baseline estimate derived from
the customer's own purchase rate that grows with the window length. Label windows truncated by a short history
therefore still inform the daily rate, and with few examples the predictions stay close to the baseline.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import elapsed_days
from tillhouse.runtime.scratch import materialize, materialize_with_metrics

# Floating-point sums vary in their last digits between runs, so fitted values are rounded for reproducibility.
ROUND_DIGITS = 5

_NUM_FEATURES = 7
# L2 regularization strength, with about as much influence on each weight as twenty examples.
_RIDGE_PENALTY = 5.0
_MAX_ITERATIONS = 20


def build_purchase_examples(
    history: DataFrame, as_of: Column, horizon_days: int, num_cutoffs: int
) -> tuple[DataFrame, DataFrame]:
    """Return labelled training examples from earlier cutoffs, and one scoring example per customer at ``as_of``.

    The ``num_cutoffs`` training cutoffs are one horizon apart, or evenly spaced if the history is too short.
    """
    by_customer_day = history.groupBy(
        "customer_id", elapsed_days("invoice_date", as_of).alias("age")
    )
    visits = by_customer_day.agg(
        F.sum("revenue").alias("revenue"),
        F.log1p(F.greatest(F.sum("revenue"), F.lit(0)))
        .cast(f"decimal(9,{ROUND_DIGITS})")
        .alias("size"),
        ((as_of - F.max("invoice_date")).cast("bigint") / 86_400).alias("exact_age"),
    )
    visits, metrics = materialize_with_metrics(
        visits, span=F.max("age") + 1, size=F.avg("size").cast("double")
    )
    history_days = metrics["span"] or 1
    spacing = min(horizon_days, history_days / (num_cutoffs + 1))
    cutoffs = sorted({ceil(spacing * i) for i in range(num_cutoffs + 1)})
    customers = _aggregate_customers_at_cutoffs(visits, cutoffs, horizon_days)
    examples = materialize(
        _build_examples(customers, history_days, horizon_days, metrics["size"] or 0.0)
    )
    return examples.filter("days_back > 0"), examples.filter("days_back = 0")


def fit_purchase_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression, and return it as an expression over the columns of an example."""
    log_odds = _fit_glm(
        examples, "odds_guess", "bought", "1 / (1 + exp(-linear))", "mean * (1 - mean)"
    )
    return 1 / (1 + F.exp(-log_odds))


def fit_conditional_spend(examples: DataFrame) -> Column:
    """Fit a linear regression on log spend, and return an expression for the typical spend given a purchase."""
    log_spend = _fit_glm(
        examples.filter("bought = 1"),
        "spend_guess",
        "log1p(later_spend)",
        "linear",
        "1",
    )
    return F.greatest(F.expm1(log_spend), F.lit(0.0))


def _aggregate_customers_at_cutoffs(
    visits: DataFrame, cutoffs: list[int], horizon_days: int
) -> DataFrame:
    """Aggregate each customer's purchases up to each cutoff (``days_back`` from the end) and in its label window."""
    age = F.col("age") - F.col("days_back")
    exact_age = F.col("exact_age") - F.col("days_back")
    in_history = age >= 0
    in_label_window = age.between(-horizon_days, -1)
    by_customer_cutoff = visits.withColumn(
        "days_back", F.explode(F.lit(cutoffs))
    ).groupBy("customer_id", "days_back")
    return by_customer_cutoff.agg(
        F.min(F.when(in_history, exact_age)).alias("recency"),
        F.max(F.when(in_history, exact_age)).alias("tenure"),
        F.count_if(in_history).alias("visits"),
        F.count_if(in_history & (age < horizon_days)).alias("recent_visits"),
        F.sum(F.when(in_history, F.col("size"))).alias("sizes"),
        F.greatest(F.sum(F.when(in_history, F.col("revenue"))), F.lit(0)).alias(
            "spend"
        ),
        F.greatest(F.sum(F.when(in_label_window, F.col("revenue"))), F.lit(0)).alias(
            "later_spend"
        ),
        F.bool_or(in_label_window).cast("double").alias("bought"),
    ).filter("visits > 0")


def _build_examples(
    customers: DataFrame, history_days: int, horizon_days: int, mean_log_spend: float
) -> DataFrame:
    days_back, recency, tenure, visits = map(
        F.col, ("days_back", "recency", "tenure", "visits")
    )
    # Expected number of visits since the last one, at the customer's historical visit rate.
    missed_visits = recency * (visits - 1) / (tenure - recency + horizon_days)
    features = (
        recency / horizon_days,
        tenure / horizon_days,
        visits,
        "recent_visits",
        missed_visits,
    )
    window_days = F.when(days_back.between(1, horizon_days), days_back).otherwise(
        horizon_days
    )
    visit_rate = visits / (
        F.least(history_days - days_back, F.lit(horizon_days)) + horizon_days + recency
    )
    expected_repeat_visits = window_days * (visits - 1) / (tenure + horizon_days / 3)
    return customers.select(
        "customer_id",
        "days_back",
        F.array(
            F.lit(1.0), *map(F.log1p, features), F.log1p("spend") - mean_log_spend
        ).alias("inputs"),
        F.ln(window_days * visit_rate / 2).alias("odds_guess"),
        (
            (F.col("sizes") + mean_log_spend) / (visits + 1)
            + F.log1p(expected_repeat_visits)
        ).alias("spend_guess"),
        "bought",
        "later_spend",
    )


def _fit_glm(
    examples: DataFrame, offset: str, label: str, mean_sql: str, variance_sql: str
) -> Column:
    """Fit a GLM from ``mean_sql`` (in terms of ``linear``) and ``variance_sql``, and return its linear predictor.

    Uses Newton's method with one aggregation per iteration. Unlike MLlib, it accepts empty or single-class data.
    """

    def linear_predictor() -> Column:
        return F.expr(
            offset
            + "".join(
                f" + inputs[{i}] * {weight:.{ROUND_DIGITS}f}D"
                for i, weight in enumerate(weights)
            )
        )

    weights, hessian = np.zeros(_NUM_FEATURES), np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    rows, columns = zip(*combinations_with_replacement(range(_NUM_FEATURES), 2))
    agg_exprs = [f"sum(({label} - mean) * inputs[{i}])" for i in range(_NUM_FEATURES)]
    agg_exprs += [
        f"sum({variance_sql} * inputs[{i}] * inputs[{j}])"
        for i, j in zip(rows, columns)
    ]
    for _ in range(_MAX_ITERATIONS):
        scored = examples.withColumn("linear", linear_predictor()).withColumn(
            "mean", F.expr(mean_sql)
        )
        totals = np.array(
            [value or 0.0 for value in scored.selectExpr(*agg_exprs).first()]
        )
        hessian[rows, columns] = hessian[columns, rows] = totals[_NUM_FEATURES:]
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(_NUM_FEATURES),
            totals[:_NUM_FEATURES] - _RIDGE_PENALTY * weights,
        )
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 0.01:
            break
    return linear_predictor()
