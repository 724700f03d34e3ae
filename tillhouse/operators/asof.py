"""As-of join: match each left row to the latest event with the same key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize


def asof_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add an ``event`` struct to each left row with the matching event's timestamp and other columns, or null.

    Both sides must have the join ``keys``, ``time_col`` and a high-cardinality column ``spread_by``. Ties between
    events with the same timestamp are broken by the lowest values in column order.

    Left rows are never joined to all earlier events. Both sides are combined into a timeline with one row per
    key and timestamp, and the latest event is forward-filled: first within each day, then across days. A window
    partition therefore holds at most a key's distinct timestamps for one day, or its distinct days.
    """
    keys = list(keys)
    left_times = left.select(*keys, time_col).dropna()
    candidate_events = lookup_join(
        events,
        left_times.select(*keys).distinct(),
        keys,
        "left_semi",
        spread_by=spread_by,
    )
    event = F.struct(
        time_col, *[name for name in events.columns if name not in (*keys, time_col)]
    )
    combined = candidate_events.select(
        *keys, time_col, event.alias("event")
    ).unionByName(left_times, allowMissingColumns=True)
    timeline = materialize(
        combined.groupBy(*keys, time_col).agg(
            F.min("event").alias("event"), F.bool_or(F.isnull("event")).alias("_asked")
        )
    ).withColumn("_day", day_of(time_col))

    intraday_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    intraday_events = timeline.withColumn(
        "event", F.last("event", True).over(intraday_window)
    ).filter("_asked")

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_latest = timeline.groupBy(*keys, "_day").agg(F.max("event").alias("event"))
    prior_events = daily_latest.select(
        *keys, "_day", F.last("event", True).over(prior_days_window).alias("_carried")
    )

    latest_event = F.coalesce("event", "_carried").alias("event")
    matches = intraday_events.join(prior_events, [*keys, "_day"]).select(
        *keys, time_col, latest_event
    )
    return lookup_join(left, matches, [*keys, time_col], "left", spread_by=spread_by)
