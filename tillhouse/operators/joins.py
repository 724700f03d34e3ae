"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import shuffle_partitions

# Salt a key when its row count exceeds this fraction of the average rows per task.
_HOT_KEY_TASK_FRACTION = 0.25
# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
_HOT_KEY_SAMPLE_FRACTION = 0.02
# Maximum number of 16-byte rows in a bitmap filter. Keeps false positives low for about ten million keys.
_BITMAP_WORDS = 1 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have unique keys. Supports inner, left, left_semi and left_anti.

    The lookup table is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``. Spark greatly
    overestimates the size of aggregates, so a table that appears too large is first materialized to get its
    actual size. Otherwise, Spark would shuffle all of ``df`` before discovering that it could broadcast.

    Larger tables use a shuffle join with hot keys salted by the column ``spread_by``, which should vary
    among rows with the same key.
    """
    keys = list(keys)
    if not _can_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if _can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    hot_keys = materialize(_find_hot_keys(df, keys))
    salted = _with_salt_count(df, hot_keys, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_slices")
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    replicated = _with_salt_count(lookup_df, hot_keys, keys).withColumn(
        "_salt", salt_values
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def build_bitmap_filter(df: DataFrame, key: str) -> Callable[..., DataFrame]:
    """Build a shuffle-free Bloom filter that keeps all rows whose ``key`` is in ``df``, plus a few false positives.

    The bitmap of key hashes has a bounded size, so it is always broadcast. More keys only raise the false
    positive rate. Call the returned function with ``passing=False`` to get the non-matching rows instead.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (32, 38)
        )
    )
    bitmap = F.broadcast(
        materialize(
            df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return lambda probe_df, passing=True: probe_df.join(
        bitmap, might_contain, "left_semi" if passing else "left_anti"
    )


def _can_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the skewed keys and their salt counts. At most four keys per shuffle partition can qualify."""
    num_partitions = shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(*keys).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    rows_per_salt = key_counts.agg(
        F.sum("count") * _HOT_KEY_TASK_FRACTION / num_partitions
    ).scalar()
    key_cols = [F.col(key).alias(f"_hot_{key}") for key in keys]
    return key_counts.select(
        *key_cols, F.ceil(F.col("count") / rows_per_salt).alias("_slices")
    ).filter("_slices > 1")


def _with_salt_count(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    join_condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    )
    joined = df.join(F.broadcast(hot_keys), join_condition, "left")
    return joined.select(*df.columns, F.coalesce("_slices", F.lit(1)).alias("_slices"))
