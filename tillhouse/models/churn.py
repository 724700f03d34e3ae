"""Churn prediction using logistic regression on each customer's purchase cadence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.models.purchases import fit_purchase_probability, build_purchase_examples
from tillhouse.models.training import HOLDOUT_DAYS, Holdout
from tillhouse.operators.ordering import with_running_totals


def predict_churn(
    history: DataFrame,
    as_of: Column,
    horizon_days: int = HOLDOUT_DAYS,
    num_cutoffs: int = 4,
) -> DataFrame:
    """Predict each customer's ``churn_probability``, the probability of no purchase in the horizon after ``as_of``.

    ``as_of`` is the end of the history. Labels come from ``num_cutoffs`` training cutoffs, spaced one horizon apart or
    evenly over a shorter history. Four 90-day horizons cover all seasons, so no single season determines the baseline
    churn rate. Features use the full history.
    """
    train_examples, scoring_examples = build_purchase_examples(
        history, as_of, horizon_days, num_cutoffs
    )
    return scoring_examples.select(
        "customer_id",
        (1 - fit_purchase_probability(train_examples)).alias("churn_probability"),
    )


def backtest_churn(split: Holdout, horizon_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Predict churn from the pre-cutoff history only, and add the actual ``churned`` label from the holdout period."""
    retained = split.later.select(
        "customer_id", F.lit(True).alias("returned")
    ).distinct()
    scores = predict_churn(split.history, split.cutoff, horizon_days).join(
        retained, "customer_id", "left"
    )
    return scores.select(
        "customer_id", F.isnull("returned").alias("churned"), "churn_probability"
    )


def evaluate_churn(backtest: DataFrame) -> DataFrame:
    """Return one row with the customer count, churn rate, ROC AUC and Brier score (mean squared error)."""
    probability = F.col("churn_probability")
    churned = F.col("left")
    retained = F.col("stayed")
    counts_by_score = backtest.groupBy(probability).agg(
        F.count_if("churned").alias("left"),
        F.count_if(~F.col("churned")).alias("stayed"),
    )
    cumulative_counts = with_running_totals(
        counts_by_score, {"stayed_so_far": retained}, [probability]
    )
    num_customers = F.sum(churned + retained)
    return cumulative_counts.agg(
        F.coalesce(num_customers, F.lit(0)).alias("customers"),
        safe_divide(F.sum(churned), num_customers).alias("churn_rate"),
        safe_divide(
            F.sum(churned * (F.col("stayed_so_far") - retained / 2)),
            F.sum(churned * 1.0) * F.sum(retained),
        ).alias("roc_auc"),
        safe_divide(
            F.sum(churned * (1 - probability) ** 2 + retained * probability**2),
            num_customers,
        ).alias("squared_error"),
    )
