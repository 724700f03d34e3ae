"""Customer spend prediction: purchase probability multiplied by spend conditional on a purchase.

Conditional spend is a regression on log spend, so that a few huge orders do not dominate the fit. Like the
churn model, it adjusts a baseline estimate derived from the customer's own purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import as_total, safe_divide, total
from tillhouse.models.purchases import (
    ROUND_DIGITS,
    fit_purchase_probability,
    build_purchase_examples,
    fit_conditional_spend,
)
from tillhouse.models.training import HOLDOUT_DAYS, Holdout


def predict_spend(
    history: DataFrame,
    as_of: Column,
    horizon_days: int = HOLDOUT_DAYS,
    num_cutoffs: int = 4,
    calibration_strength: float = 2 / 3,
) -> DataFrame:
    """Predict each customer's ``expected_revenue`` over the horizon after ``as_of``, the end of the history.

    Spend is so skewed that the uncalibrated predictions, though most accurate per customer, sum to about half the total.
    ``calibration_strength`` scales them from uncalibrated (0) up to the level that matches historical totals (1).
    """
    train_df, scoring_df = build_purchase_examples(
        history, as_of, horizon_days, num_cutoffs
    )
    prediction = fit_purchase_probability(train_df) * fit_conditional_spend(train_df)
    (scale,) = train_df.agg(
        F.round(safe_divide(F.sum("later_spend"), F.sum(prediction)), ROUND_DIGITS)
    ).first()
    return scoring_df.select(
        "customer_id",
        (prediction * (scale or 1.0) ** calibration_strength).alias("expected_revenue"),
    )


def backtest_spend(split: Holdout, horizon_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Predict spend from the history alone and join it to each customer's ``actual_revenue`` in the holdout."""
    actual = split.later.groupBy("customer_id").agg(total("revenue").alias("revenue"))
    joined = predict_spend(split.history, split.cutoff, horizon_days).join(
        actual, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        as_total(F.col("revenue")).alias("actual_revenue"),
        "expected_revenue",
    )


def evaluate_spend(backtest: DataFrame) -> DataFrame:
    """Return one row with the customer count, mean absolute error and ratio of predicted to actual total revenue."""
    expected = F.col("expected_revenue")
    actual = F.col("actual_revenue")
    return backtest.agg(
        F.count("*").alias("customers"),
        F.avg(F.abs(expected - actual)).alias("absolute_error"),
        safe_divide(F.sum(expected), F.sum(actual)).alias("share_of_total"),
    )
