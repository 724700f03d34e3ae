"""Customer lifecycle reports: acquisition, retention, growth and churn.

To limit skew, lines are aggregated by customer and day or month before any per-customer window is applied. Each window
partition then has at most one row per calendar period, even for a marketplace account with a third of all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    day_of,
    elapsed_days,
    month_index,
    month_key,
    month_of,
)
from tillhouse.functions.measures import (
    SEGMENTS,
    as_total,
    order_segment,
    integer_divide,
    safe_divide,
    total,
)
from tillhouse.operators.marts import latest_sale_time, rfm_columns
from tillhouse.operators.ordering import with_row_number, with_running_totals
from tillhouse.operators.series import date_bounds, fill_missing_dates
from tillhouse.operators.versions import build_scd2_history
from tillhouse.schemas import TOTAL

ACTIVITY_WINDOW_DAYS = (1, 7, 30, 90)
MAX_SCORE = 5


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each cohort, defined by first purchase month."""
    activity = (
        staged.groupBy("customer_id", month_of("invoice_date").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.first("active_customers").over(
                Window.partitionBy("cohort").orderBy("month")
            ),
        )
    )
    return activity.select(
        month_key("cohort").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        "revenue",
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def buyer_types(staged: DataFrame) -> DataFrame:
    """Aggregate monthly customers, orders and revenue by type: new, retained from the prior month, or reactivated."""
    customer_months = staged.groupBy(
        "customer_id", month_of("invoice_date").alias("month")
    ).agg(
        F.countDistinct("invoice_no").alias("orders"), total("revenue").alias("revenue")
    )
    prev_active_month = F.lag("month").over(_customer_month_window())
    is_retained = prev_active_month == F.add_months("month", -1)
    buyer_type = (
        F.when(prev_active_month.isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("reactivated")
    )
    return (
        customer_months.withColumn("buyer_type", buyer_type)
        .groupBy("month", "buyer_type")
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("order_count"),
            total("revenue").alias("revenue"),
        )
        .select(
            month_key("month").alias("month_key"),
            "buyer_type",
            "customers",
            "order_count",
            "revenue",
        )
    )


def purchase_intervals(staged: DataFrame) -> DataFrame:
    """Compute the first, median and maximum gap between orders, in whole days, for each repeat customer.

    Gaps between same-day orders are always zero, so they are represented by a frequency weight instead of a row each.
    """
    orders = staged.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("time")
    )
    daily_orders = orders.groupBy("customer_id", day_of("time").alias("day")).agg(
        F.count("*").alias("orders"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    prev_order_time = F.lag("last").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    gaps = (
        daily_orders.withColumn("gap", elapsed_days(prev_order_time, "first"))
        .selectExpr(
            "customer_id",
            "day",
            "stack(2, false, gap, 1L, true, 0L, orders - 1) AS (same_day, days, times)",
        )
        .filter("days IS NOT NULL AND times > 0")
    )
    return gaps.groupBy("customer_id").agg(
        (F.sum("times") + 1).alias("order_count"),
        F.min_by("days", F.struct("day", "same_day")).alias("first_gap_days"),
        F.percentile("days", 0.5, F.col("times")).alias("median_gap_days"),
        F.max("days").alias("max_gap_days"),
    )


def month_end_snapshots(staged: DataFrame) -> DataFrame:
    """Build a point-in-time snapshot of the customer RFM mart at the end of each month with sales."""
    next_active = F.lead("month").over(_customer_month_window())
    valid_until = F.coalesce(
        F.add_months("next_active", -1), month_of(latest_sale_time(staged))
    )
    totals = (
        _totals_by_month(staged)
        .withColumn("next_active", next_active)
        .withColumn("until", valid_until)
    )
    forward_filled = totals.withColumn(
        "index", F.explode(F.sequence(month_index("month"), month_index("until")))
    )

    month_ends = staged.groupBy(month_index("invoice_date").alias("index")).agg(
        F.max("invoice_date").alias("as_of")
    )
    month_lookup = month_ends.withColumn("month_key", month_key("as_of"))
    # The lookup has one row per calendar month, so it is small enough to broadcast.
    return forward_filled.join(F.broadcast(month_lookup), "index").select(
        "month_key", *rfm_columns(F.col("as_of"))
    )


def segment_migration(staged: DataFrame) -> DataFrame:
    """Count each month's buyers by their segment at the start and at the end of the month."""
    segments = {"New": 0, **SEGMENTS}
    transitions = _totals_by_month(staged).groupBy(
        "month",
        order_segment(F.col("frequency") - F.col("new_orders"), segments).alias(
            "from_segment"
        ),
        order_segment(F.col("frequency"), segments).alias("to_segment"),
    )
    counts = transitions.agg(F.count("*").alias("customers"))
    return counts.select(
        month_key("month").alias("month_key"), "from_segment", "to_segment", "customers"
    )


def active_customers(
    staged: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Compute the exact number of distinct buyers in each trailing window for every day.

    A purchase opens an activity interval that ends when the window expires or at the customer's next purchase day.
    Counts are running sums of interval starts and ends, which avoids exploding purchases into one row per covered day.
    """
    purchase_days = staged.select(
        "customer_id", day_of("invoice_date").alias("day")
    ).distinct()
    next_purchase = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = purchase_days.select(
        "day",
        F.least(F.datediff(next_purchase, "day"), F.lit(max(window_days))).alias(
            "wait"
        ),
    )
    deltas = (
        gaps.groupBy("day", "wait")
        .count()
        .withColumn("span", F.explode(F.lit(list(window_days))))
        .selectExpr(
            "span",
            "stack(2, day, count, date_add(day, least(wait, span)), -count) AS (date_key, change)",
        )
    )
    aliases = {days: f"active_{days}d" for days in window_days}
    aggs = [
        F.sum(F.when(F.col("span") == d, F.col("change")).otherwise(0)).alias(name)
        for d, name in aliases.items()
    ]
    bounds = date_bounds(staged, day_of("invoice_date"))
    daily_deltas = (
        deltas.filter(F.col("date_key") <= bounds["last"])
        .groupBy("date_key")
        .agg(*aggs)
    )
    running_totals = [
        F.sum(name).over(Window.orderBy("date_key")).alias(name)
        for name in aliases.values()
    ]
    return fill_missing_dates(daily_deltas, [], bounds).select(
        "date_key", *running_totals
    )


def country_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's country, ordered by sale time."""
    return build_scd2_history(
        staged, "customer_id", "country", time="invoice_date", tie_break="load_seq"
    )


def value_deciles(rfm: DataFrame) -> DataFrame:
    """Aggregate revenue by customer decile, with the highest-spending customers in the first decile."""
    customers = rfm.select("customer_id", "monetary", "is_repeat_customer")
    ranked = with_row_number(
        customers, "rank", [F.desc("monetary"), "customer_id"], start=0
    )
    decile = integer_divide(10 * F.col("rank"), ranked.agg(F.count("*")).scalar()) + 1
    by_decile = ranked.withColumn("decile", decile.cast("int")).groupBy("decile")
    return by_decile.agg(
        F.count("*").alias("customers"),
        F.count_if("is_repeat_customer").alias("repeat_customers"),
        total("monetary").alias("revenue"),
        F.min("monetary").alias("min_monetary"),
    ).withColumn(
        "revenue_share",
        safe_divide(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())),
    )


def rfm_scores(rfm: DataFrame, max_score: int = MAX_SCORE) -> DataFrame:
    """Score customers in a stored RFM mart from 1 to ``max_score`` on each measure, by percentile rank.

    Ties always get the same score. Only distinct values are ranked, giving the minimum threshold for each score.
    Comparing customers against these few thresholds avoids sorting or joining the customer rows.
    """
    measures = {
        "recency": -F.col("recency_days"),
        "frequency": F.col("frequency"),
        "monetary": F.col("monetary"),
    }
    unpivoted = rfm.unpivot(
        [],
        [column.cast(TOTAL).alias(name) for name, column in measures.items()],
        "measure",
        "merit",
    )
    value_counts = unpivoted.groupBy("measure", "merit").count()
    ranked = with_running_totals(
        value_counts, {"reached": F.col("count")}, ["merit"], keys=["measure"]
    )
    bucket = integer_divide(
        max_score * (F.col("reached") - F.col("count")), F.col("reached_total")
    )
    thresholds = (
        ranked.groupBy("measure", (bucket + 1).alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    scores = {}
    for name, column in measures.items():
        candidate_scores = [
            F.when(column >= row.least, row.score)
            for row in thresholds
            if row.measure == name
        ]
        scores[f"{name}_score"] = F.array_max(F.array(F.lit(1), *candidate_scores))
    return rfm.select(
        "customer_id", "recency_days", "frequency", "monetary"
    ).withColumns(scores)


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def _totals_by_month(staged: DataFrame) -> DataFrame:
    """Compute ``new_orders`` and cumulative month-end totals for each customer and month with a purchase."""
    order_months = staged.groupBy(
        "customer_id", "invoice_no", month_of("invoice_date").alias("month")
    ).agg(
        F.max("invoice_date").alias("last_purchase"), total("revenue").alias("revenue")
    )
    is_order_start = F.col("month") == F.min("month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    customer_months = (
        order_months.withColumn("opens_order", is_order_start)
        .groupBy("customer_id", "month")
        .agg(
            F.count_if("opens_order").alias("new_orders"),
            F.max("last_purchase").alias("last_purchase"),
            total("revenue").alias("revenue"),
        )
    )
    window = _customer_month_window()
    return customer_months.withColumns(
        {
            "frequency": F.sum("new_orders").over(window),
            "monetary": as_total(F.sum("revenue").over(window)),
        }
    )
