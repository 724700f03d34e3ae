"""Daily revenue forecasts: each country's recent level, scaled by business-wide weekday and seasonal factors.

Medians are used throughout for robustness to outliers, such as one huge order or a week of closure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import as_total, integer_divide, safe_divide, total
from tillhouse.models.training import max_time_literal
from tillhouse.operators.series import fill_missing_dates
from tillhouse.runtime.scratch import materialize

HORIZON_DAYS = 28
_LEVEL_WEEKS = 6
_PROFILE_WEEKS = 26
_YEAR_DAYS = 52 * 7


def revenue_by_day(staged: DataFrame) -> DataFrame:
    return staged.groupBy("country", day_of("invoice_date").alias("date_key")).agg(
        total("revenue").alias("revenue")
    )


def forecast_revenue(
    daily: DataFrame, last_day: Column, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each country's daily ``forecast_revenue`` after ``last_day`` from ``revenue_by_day`` up to that day."""
    observed = daily.filter(F.col("date_key") <= last_day)
    date_range = F.struct(
        observed.agg(F.min("date_key")).scalar().alias("first"), last_day.alias("last")
    )
    history = fill_missing_dates(observed, ["country"], date_range).withColumn(
        "age", F.datediff(last_day, "date_key")
    )

    recent = history.filter(F.col("age") < 7 * _LEVEL_WEEKS)
    weekly = recent.groupBy("country", integer_divide(F.col("age"), 7)).agg(
        F.avg("revenue").alias("per_day")
    )
    levels = weekly.groupBy("country").agg(F.median("per_day").alias("level"))

    daily_totals = history.groupBy("age").agg(total("revenue").alias("revenue"))
    components = levels.withColumns(
        {
            "week": _weekday_factors(daily_totals),
            "season": _seasonal_factor(daily_totals, horizon_days),
        }
    )
    days_ahead = F.col("ahead")
    weekday_factor = F.coalesce(
        F.try_element_at("week", F.pmod(-days_ahead, 7)), F.lit(1.0)
    )
    return components.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    ).select(
        "country",
        F.date_add(last_day, days_ahead).alias("date_key"),
        F.greatest(
            F.round(F.col("level") * weekday_factor * F.col("season"), 2), F.lit(0.0)
        ).alias("forecast_revenue"),
    )


def forecast_ahead(staged: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the days after the latest sale."""
    daily = materialize(revenue_by_day(staged))
    return forecast_revenue(daily, max_time_literal(daily, "date_key"), horizon_days)


def backtest_forecast(staged: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier data and join each forecast to its ``actual_revenue``."""
    daily = materialize(revenue_by_day(staged))
    cutoff_date = F.date_sub(max_time_literal(daily, "date_key"), horizon_days)
    joined = forecast_revenue(daily, cutoff_date, horizon_days).join(
        daily, ["country", "date_key"], "left"
    )
    actual = as_total(F.col("revenue")).alias("actual_revenue")
    return joined.select("country", "date_key", actual, "forecast_revenue")


def evaluate_forecast(backtest: DataFrame) -> DataFrame:
    """Return one row with the forecast count, RMSE and total absolute error over total actual revenue (WAPE)."""
    error = F.col("forecast_revenue") - F.col("actual_revenue")
    return backtest.agg(
        F.count("*").alias("forecasts"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
        safe_divide(F.sum(F.abs(error)), F.sum("actual_revenue")).alias(
            "relative_error"
        ),
    )


def _weekday_factors(daily_totals: DataFrame) -> Column:
    """Map each weekday (``age`` modulo 7) to its median revenue, relative to the mean of those medians."""
    recent = daily_totals.filter(F.col("age") < 7 * _PROFILE_WEEKS)
    medians = recent.groupBy(F.pmod("age", 7).alias("weekday")).agg(
        F.median("revenue").alias("typical")
    )
    factors = medians.withColumn(
        "factor",
        safe_divide(F.col("typical"), F.avg("typical").over(Window.partitionBy())),
    )
    return factors.agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "factor")))
    ).scalar()


def _seasonal_factor(daily_totals: DataFrame, horizon_days: int) -> Column:
    """Return the ratio of revenue after to before this date last year, square-root damped as one year is weak evidence."""
    age_last_year = F.col("age") - _YEAR_DAYS
    last_year = daily_totals.filter(
        age_last_year.between(-horizon_days, 7 * _LEVEL_WEEKS - 1)
    )
    weekly = last_year.groupBy(F.floor(age_last_year / 7).alias("week")).agg(
        F.avg("revenue").alias("per_day")
    )
    after, before = (
        F.median(F.when(in_period, F.col("per_day")))
        for in_period in (F.col("week") < 0, F.col("week") >= 0)
    )
    return weekly.agg(
        F.when(
            (after > 0) & (before > 0), F.sqrt(safe_divide(after, before))
        ).otherwise(1.0)
    ).scalar()
