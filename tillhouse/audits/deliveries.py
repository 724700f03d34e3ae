"""Data delivery audits: resent rows, overlapping source sheets and daily revenue anomalies."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.series import date_bounds, fill_missing_dates
from tillhouse.operators.star import most_frequent
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import LINE_FIELDS

_IQR_IN_STDDEVS = 1.349


def find_resent_files(raw: DataFrame) -> DataFrame:
    """Find files containing exact duplicates of rows first loaded from another file.

    ``main_original`` is the most common original source of those rows. Rows are compared by a SHA-256 digest, so their
    text is never shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*LINE_FIELDS)), 256)).alias("digest")
    digest_counts = materialize(
        raw.groupBy(digest, "source_file").agg(
            F.count("*").alias("rows"), F.min("id").alias("id")
        )
    )
    originals = digest_counts.groupBy("digest").agg(
        F.min_by("source_file", "id").alias("first"), F.count("*").alias("files")
    )
    with_originals = lookup_join(
        digest_counts, originals.filter("files > 1"), ["digest"], "left", spread_by="id"
    )

    original_file = F.nullif("first", "source_file").alias("original")
    file_pair_counts = with_originals.groupBy("source_file", original_file).agg(
        F.sum("rows").alias("rows")
    )
    file_stats = file_pair_counts.groupBy("source_file").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.when(F.col("original").isNotNull(), F.col("rows"))).alias(
            "resent_rows"
        ),
        most_frequent("original", "rows").alias("main_original"),
    )
    return file_stats.filter("resent_rows > 0")


def find_sheet_overlaps(lines: DataFrame) -> DataFrame:
    """Find dates that appear in more than one of the combined source sheets and count their mismatches.

    ``unmatched_rows`` counts the date's rows that have no exact match in another sheet.
    """
    distinct_lines = (
        lines.filter("invoice_date IS NOT NULL")
        .groupBy(*LINE_FIELDS)
        .agg(
            F.count("*").alias("rows"),
            F.min("sheet_no").alias("first_sheet"),
            F.max("sheet_no").alias("last_sheet"),
        )
    )
    unmatched_count = F.when(
        F.col("first_sheet") == F.col("last_sheet"), F.col("rows")
    ).otherwise(0)
    daily_counts = distinct_lines.groupBy(day_of("invoice_date").alias("date_key")).agg(
        F.sum("rows").alias("row_count"),
        F.sum(unmatched_count).alias("unmatched_rows"),
        (F.min("first_sheet") < F.max("last_sheet")).alias("is_shared"),
    )
    return daily_counts.filter("is_shared").drop("is_shared")


def detect_revenue_anomalies(
    staged: DataFrame,
    baseline_weeks: int = 8,
    z_threshold: float = 3.5,
    ratio_threshold: int = 4,
) -> DataFrame:
    """Flag days on which a country's order count or average order value deviates from its baseline.

    An anomaly must differ by more than both a factor of ``ratio_threshold`` and ``z_threshold`` standard deviations;
    ``score`` holds the z-score. A ``drop`` or ``spike`` in ``orders`` is measured against the lower median of the last
    ``baseline_weeks`` trading days on the same weekday, allowing for Poisson noise. A ``value_drop`` or ``value_spike``
    is measured against the median and spread of the country's days with sales, and requires at least
    ``2 * baseline_weeks`` such days.

    A day with no sales at all is not reported as a drop per country. It yields one ``no_sales`` row with a null
    country, provided that weekday's baseline is high enough and the business was not also closed on that date in
    another year.
    """
    by_country_day = staged.groupBy("country", day_of("invoice_date").alias("date_key"))
    country_sales = materialize(
        by_country_day.agg(
            total("revenue").alias("revenue"),
            F.countDistinct("invoice_no").alias("orders"),
        )
    )
    daily_totals = country_sales.groupBy("date_key").agg(
        total("revenue").alias("revenue"), F.sum("orders").alias("orders")
    )
    sales_rollup = country_sales.unionByName(daily_totals, allowMissingColumns=True)
    series = _with_baselines(
        fill_missing_dates(
            sales_rollup, ["country"], date_bounds(country_sales, F.col("date_key"))
        ),
        baseline_weeks,
    )

    orders = F.col("orders")
    baseline_orders = F.col("usual_orders")
    value_deviation = F.col("value_gap")
    # Anscombe transform: the square root of a Poisson count has a standard deviation of about 0.5, whatever its mean.
    count_score = 2 * (F.sqrt(orders + 0.375) - F.sqrt(baseline_orders + 0.375))
    value_score = value_deviation / F.greatest(
        "value_spread", F.lit(log(ratio_threshold) / z_threshold)
    )
    is_drop = (count_score < -z_threshold) & (
        orders * ratio_threshold < baseline_orders
    )
    is_spike = (count_score > z_threshold) & (
        orders > baseline_orders * ratio_threshold
    )

    def build_alert(kind: str, score: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), score.alias("score"))

    anomaly = (
        F.when(
            F.isnull("country") & ~F.col("is_open") & ~F.col("is_holiday") & is_drop,
            build_alert("no_sales", count_score),
        )
        .when(F.isnull("country") | ~F.col("is_open"), None)
        .when(is_drop, build_alert("drop", count_score))
        .when(is_spike, build_alert("spike", count_score))
        .when(value_score > z_threshold, build_alert("value_spike", value_score))
        .when(
            (value_score < -z_threshold) & (orders > 1),
            build_alert("value_drop", value_score),
        )
    )
    alerts = series.withColumn("found", anomaly).filter("found IS NOT NULL")
    return alerts.select(
        "country",
        "date_key",
        "revenue",
        "usual_revenue",
        "orders",
        "usual_orders",
        "found.*",
    )


def _with_baselines(series: DataFrame, baseline_weeks: int) -> DataFrame:
    """Add baseline columns. Every window partition is bounded by the number of dates or countries."""
    month_day_window = Window.partitionBy(
        "country", F.month("date_key"), F.day("date_key")
    )
    with_open_flag = series.withColumn(
        "is_open", F.sum("orders").over(Window.partitionBy("date_key")) > 0
    )

    def compute_weekday_median(column_name: str) -> Column:
        weekday_window = Window.partitionBy("country", F.dayofweek("date_key")).orderBy(
            "date_key"
        )
        prior_values = F.collect_list(
            F.when(F.col("is_open"), F.col(column_name))
        ).over(weekday_window.rowsBetween(-2 * baseline_weeks, -1))
        return F.get(
            F.sort_array(F.slice(prior_values, -baseline_weeks, baseline_weeks)),
            (baseline_weeks - 1) // 2,
        )

    country_window = Window.partitionBy("country")
    log_order_value = F.ln(safe_divide(F.col("revenue"), F.col("orders")))
    quartiles = F.when(
        F.count(log_order_value).over(country_window) >= 2 * baseline_weeks,
        F.percentile(log_order_value, [0.25, 0.5, 0.75]).over(country_window),
    )
    return with_open_flag.withColumn("quartiles", quartiles).withColumns(
        {
            "is_holiday": F.count_if(~F.col("is_open")).over(month_day_window) > 1,
            "usual_orders": compute_weekday_median("orders"),
            "usual_revenue": compute_weekday_median("revenue"),
            "value_gap": log_order_value - F.col("quartiles")[1],
            "value_spread": (F.col("quartiles")[2] - F.col("quartiles")[0])
            / _IQR_IN_STDDEVS,
        }
    )
