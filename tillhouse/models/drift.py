"""Drift of the customer mart, as the population stability index (PSI) of each measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import elapsed_days
from tillhouse.functions.measures import integer_divide
from tillhouse.models.training import HOLDOUT_DAYS, split_holdout
from tillhouse.operators.marts import latest_sale_time
from tillhouse.operators.ordering import with_running_totals
from tillhouse.schemas import TOTAL

MEASURES = ("recency_days", "frequency", "monetary")
NUM_BINS = 10
# Additive smoothing, so that an empty bin has a nonzero proportion and a defined logarithm.
_SMOOTHING = 0.5


def rfm_drift(staged: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Compute the PSI of each RFM measure against a baseline from ``days`` ago, binned by baseline deciles.

    Decile boundaries are never computed explicitly: a value's bin is derived from the number of baseline
    customers strictly below it, which is a running total over the distinct values.
    """
    value_counts = _count_measure_values(staged, days)
    cumulative = with_running_totals(
        value_counts, {"reached": F.col("baseline")}, ["value"], keys=["measure"]
    )
    count_below = F.col("reached") - F.col("baseline")
    baseline_total = F.greatest("reached_total", F.lit(1))
    binned = cumulative.withColumn(
        "bin",
        F.least(
            integer_divide(NUM_BINS * count_below, baseline_total), F.lit(NUM_BINS - 1)
        ),
    )

    all_bins = staged.sparkSession.range(NUM_BINS, numPartitions=1).select(
        F.col("id").alias("bin"), F.explode(F.lit(list(MEASURES))).alias("measure")
    )
    count_exprs = [
        F.coalesce(F.sum(mart), F.lit(0)).alias(mart)
        for mart in ("baseline", "current")
    ]
    bin_counts = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("measure", "bin")
        .agg(*count_exprs)
    )

    def bin_share(mart: str) -> Column:
        return (F.col(mart) + _SMOOTHING) / (
            F.sum(mart).over(Window.partitionBy("measure")) + NUM_BINS * _SMOOTHING
        )

    psi_term = (bin_share("current") - bin_share("baseline")) * F.log(
        bin_share("current") / bin_share("baseline")
    )
    return (
        bin_counts.withColumn("term", psi_term)
        .groupBy("measure")
        .agg(
            F.sum("baseline").alias("baseline_customers"),
            F.sum("current").alias("current_customers"),
            F.when(F.sum("baseline") > 0, F.sum("term")).alias("psi"),
        )
    )


def _count_measure_values(staged: DataFrame, days: int) -> DataFrame:
    """Count ``baseline`` and ``current`` customers per ``measure`` and ``value`` in one pass over the lines."""
    split = split_holdout(staged, days)
    invoice_date = F.col("invoice_date")
    in_history = invoice_date <= split.cutoff
    orders = staged.groupBy("customer_id", "invoice_no").agg(
        F.max(invoice_date).alias("current_time"),
        F.sum("revenue").alias("current_revenue"),
        F.max(F.when(in_history, invoice_date)).alias("baseline_time"),
        F.sum(F.when(in_history, F.col("revenue"))).alias("baseline_revenue"),
    )

    def agg_rfm(mart: str) -> Column:
        last_purchase = F.max(f"{mart}_time").alias("last")
        frequency = F.count(f"{mart}_time").alias("frequency")
        return F.struct(
            F.lit(mart).alias("mart"),
            last_purchase,
            frequency,
            F.sum(f"{mart}_revenue").alias("monetary"),
        )

    customers = orders.groupBy("customer_id").agg(
        F.array(agg_rfm("baseline"), agg_rfm("current")).alias("both")
    )
    in_baseline = F.col("mart") == "baseline"
    as_of = F.when(in_baseline, latest_sale_time(split.history)).otherwise(
        latest_sale_time(staged)
    )
    customers_with_orders = customers.select(F.inline("both")).filter("frequency > 0")
    rfm = customers_with_orders.withColumn("recency_days", elapsed_days("last", as_of))
    return (
        rfm.unpivot(
            "mart",
            [F.col(name).cast(TOTAL).alias(name) for name in MEASURES],
            "measure",
            "value",
        )
        .groupBy("measure", "value")
        .agg(
            F.count_if(in_baseline).alias("baseline"),
            F.count_if(~in_baseline).alias("current"),
        )
    )
