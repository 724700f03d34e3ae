"""Entry points that train and evaluate the models on a snapshot or a live warehouse.

Each function takes a Spark session and the directory of either. Holdout metrics are logged at INFO level.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import drift
from tillhouse.models.churn import backtest_churn, predict_churn, evaluate_churn
from tillhouse.models.clusters import fit_clusters
from tillhouse.models.forecast import (
    backtest_forecast,
    forecast_ahead,
    evaluate_forecast,
)
from tillhouse.models.recommendations import recommend, evaluate_recommendations
from tillhouse.models.spend import backtest_spend, evaluate_spend
from tillhouse.models.training import split_holdout, max_time_literal
from tillhouse.operators.marts import customer_rfm
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.snapshot import read_staged

logger = logging.getLogger(__name__)


def rfm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the 90-day drift in the distributions of recency, frequency and monetary value."""
    return drift.rfm_drift(read_staged(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four clusters by recency, frequency and monetary value."""
    rfm = materialize(
        customer_rfm(read_staged(spark, data_dir)).select(
            "customer_id", *drift.MEASURES
        )
    )
    return fit_clusters(rfm).assign(rfm).drop("distance")


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of not buying in the last 90 days, training on earlier sales."""
    scores = materialize(backtest_churn(split_holdout(read_staged(spark, data_dir))))
    _log_metrics("churn", evaluate_churn(scores))
    return scores


def churn_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of not buying in the 90 days after the latest sale, training on all sales."""
    staged = read_staged(spark, data_dir)
    return predict_churn(staged, max_time_literal(staged, "invoice_date"))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend in the last 90 days, training on earlier sales."""
    backtest = materialize(backtest_spend(split_holdout(read_staged(spark, data_dir))))
    _log_metrics("spend", evaluate_spend(backtest))
    return backtest


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer that they had not bought as of 90 days before the latest sale."""
    split = split_holdout(read_staged(spark, data_dir))
    recommendations = materialize(recommend(split.history))
    _log_metrics(
        "recommendations", evaluate_recommendations(recommendations, split.later)
    )
    return recommendations


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's forecast and actual daily revenue in the last four weeks, training on earlier sales."""
    backtest = materialize(backtest_forecast(read_staged(spark, data_dir)))
    _log_metrics("forecast", evaluate_forecast(backtest))
    return backtest


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's daily revenue for the four weeks after the latest sale, training on all sales."""
    return forecast_ahead(read_staged(spark, data_dir))


def _log_metrics(model_name: str, metrics: DataFrame) -> None:
    logger.info("%s on held-out sales: %s", model_name, metrics.first().asDict())
