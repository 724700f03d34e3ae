"""Level-wise frequent itemset mining (Agrawal and Srikant 1994; Zaki 2000).

Each occurrence of a frequent itemset in a basket is a row, along with the later items in that basket that
could extend it. Support counting is a regular aggregation, so no task holds all the baskets of a popular
item, as it would with a prefix tree.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import Baskets, find_frequent_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize, materialize_with_cleanup
from tillhouse.runtime.session import shuffle_partitions


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Return the sorted ``items`` and ``count`` of each itemset of size 2 or more in at least ``min_count`` baskets."""
    return materialize_with_cleanup(
        baskets.items.sparkSession, partial(_mine_all_levels, baskets)
    )


def _mine_all_levels(baskets: Baskets) -> DataFrame:
    baskets = replace(baskets, contents=materialize(baskets.contents))
    pairs = materialize(
        find_frequent_pairs(baskets).selectExpr(
            "array(low) AS prefix", "high AS next", "count"
        )
    )
    by_first_item = pairs.groupBy(F.col("prefix")[0].alias("next"))
    pair_lookup = materialize(
        by_first_item.agg(F.collect_list("next").alias("partners"))
    )

    levels = [pairs]
    tails = baskets.contents.selectExpr(
        "basket", "weight", "CAST(array() AS ARRAY<INT>) AS prefix", "ranks AS tail"
    )
    occurrences = _extend_prefixes(tails.filter("size(tail) > 2"), pair_lookup)
    while True:
        occurrences = materialize(
            _extend_prefixes(_repartition_occurrences(occurrences), pair_lookup)
        )
        candidates = occurrences.withColumn("next", F.explode("tail")).groupBy(
            "prefix", "next"
        )
        frequent = materialize(
            candidates.agg(F.sum("weight").alias("count")).filter(
                F.col("count") >= baskets.min_count
            )
        )
        if frequent.isEmpty():
            return _map_ranks_to_items(
                reduce(DataFrame.unionByName, levels), baskets.items
            )
        levels.append(frequent)
        frequent_extensions = frequent.groupBy("prefix").agg(
            F.collect_list("next").alias("allowed")
        )
        pruned = lookup_join(
            occurrences, frequent_extensions, ["prefix"], spread_by="basket"
        )
        occurrences = pruned.withColumn(
            "tail", F.array_intersect("tail", "allowed")
        ).drop("allowed")


def _repartition_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep extendable occurrences and repartition them so that a very large basket does not cause skew."""
    extendable = occurrences.filter("size(tail) > 1")
    return extendable.repartition(
        shuffle_partitions(occurrences.sparkSession), "basket", "prefix"
    )


def _extend_prefixes(occurrences: DataFrame, pair_lookup: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item, pruning the tail to items that form a frequent pair with that item."""
    exploded = occurrences.withColumn("next", F.explode("tail"))
    extended = lookup_join(exploded, pair_lookup, ["next"], spread_by="basket").select(
        "basket",
        "weight",
        F.array_append("prefix", F.col("next")).alias("prefix"),
        F.array_intersect("tail", "partners").alias("tail"),
    )
    return extended.filter("size(tail) > 0")


def _map_ranks_to_items(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    exploded = itemsets.withColumn(
        "rank", F.explode(F.array_append("prefix", F.col("next")))
    )
    joined = lookup_join(
        exploded, items.select("rank", "item"), ["rank"], spread_by="prefix"
    )
    aggregated = joined.groupBy("prefix", "next", "count").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return aggregated.select("items", "count")
