"""Compare generic operators with brute-force results, using skewed data and the large-table code paths."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    logged_events,
    collect_sorted_rows,
)
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    collect_baskets,
    find_frequent_pairs,
    partition_baskets_by_tile,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join, build_bitmap_filter
from tillhouse.operators.ordering import (
    first_per_key,
    top_n,
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from tillhouse.operators.ranges import sample_range_bounds, number_selected_rows
from tillhouse.operators.versions import build_scd2_history
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import settings

_random = Random(11)
# Half of all events have key 0. IDs are unique but very unevenly spaced.
EVENTS = [
    (
        n**5,
        n % 2 * _random.randrange(1, 40),
        datetime(2024, 1, 1) + timedelta(hours=_random.randrange(200)),
        n % 7 // 5,
    )
    for n in _random.sample(range(4000), 4000)
]


@pytest.fixture(scope="module")
def events(spark):
    return materialize(
        spark.createDataFrame(
            EVENTS, "id bigint, key int, time timestamp_ntz, value int"
        )
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def group_events_by_key(rows):
    """Return (key, events) pairs, with each key's events sorted by time and ID."""
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[2], row[0]))
    return [
        (key, list(group))
        for key, group in groupby(sorted_rows, key=lambda row: row[1])
    ]


def max_partition_fraction(df):
    row_counts = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, events, as_if_large, how):
    df = events.withColumn("key", F.nullif("key", F.lit(3)))
    lookup_df = spark.range(0, 60, 2).selectExpr(
        "CAST(id AS INT) AS key", "id * 10 AS label"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(200_000).selectExpr("id", "id % 2 * (id % 5000) AS key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS label")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
        assert (
            max_partition_fraction(
                lookup_join(skewed_df, lookup_df, ["key"], spread_by="id")
            )
            < 0.2
        )


def test_first_per_key_takes_all_values_from_one_row(spark):
    df = spark.createDataFrame(
        [(2, "a", "late"), (1, "a", None), (3, None, "only")],
        "id int, key string, v string",
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], "id")) == [
        (1, "a", None),
        (3, None, "only"),
    ]


def test_row_numbers_are_consecutive_across_partitions(events, as_if_large):
    numbered_df = with_row_number(events, "n", ["time", "id"], keys=["key"])
    expected = [
        (row[0], n)
        for _, rows in group_events_by_key(EVENTS)
        for n, row in enumerate(rows, 1)
    ]
    assert_same_rows(collect_sorted_rows(numbered_df, "id", "n"), expected)


def test_running_totals_accumulate_across_partitions(events, as_if_large):
    totals_df = with_running_totals(events, {"so_far": F.col("key")}, ["id"])
    totals = list(accumulate(key for _, key, *_ in sorted(EVENTS)))
    expected = [
        (row[0], running_total, totals[-1])
        for row, running_total in zip(sorted(EVENTS), totals)
    ]
    assert collect_sorted_rows(totals_df, "id", "so_far", "so_far_total") == expected


def test_selected_rows_get_consecutive_ids_in_balanced_partitions(events):
    numbered_df = number_selected_rows(
        events, events.filter("value = 0"), "id", "n", start=100, min_rows=10
    )
    assert collect_sorted_rows(numbered_df) == [
        (n, *row)
        for n, row in enumerate(sorted(row for row in EVENTS if row[3] == 0), 100)
    ]
    assert max_partition_fraction(numbered_df) < 0.35


def test_row_numbering_preserves_order_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 3000)
    assert collect_sorted_rows(
        number_selected_rows(df, df, "id", "n", start=0, min_rows=10)
    ) == [(n, 2**62 + n) for n in range(3000)]


def test_range_bounds_with_fewer_rows_than_partitions(events):
    assert sample_range_bounds(events.limit(0), 0, "id", parts=4) == []
    assert sample_range_bounds(events.filter("id < 2"), 2, "id", parts=4) == [1]


def test_top_n_breaks_ties_by_secondary_sort_columns(events):
    order_by = [F.desc("value"), "id"]
    ranked_rows = sorted(EVENTS, key=lambda row: (-row[3], row[0]))
    assert collect_sorted_rows(top_n(events, 15, order_by)) == [
        (rank, *row) for rank, row in enumerate(ranked_rows[:15], 1)
    ]
    hot_key_df = top_n_per_group(events, ["key"], 3, order_by).filter("key = 0")
    assert collect_sorted_rows(hot_key_df, "place", "id") == list(
        enumerate([row[0] for row in ranked_rows if row[1] == 0][:3], 1)
    )


def test_scd2_versions_are_merged_across_partitions(events, as_if_large):
    expected = []
    for key, rows in group_events_by_key(EVENTS):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[3])]
        for version, (run, next_run) in enumerate(pairwise([*runs, None]), 1):
            expected.append(
                (
                    key,
                    version,
                    run[0][3],
                    run[0][2],
                    next_run and next_run[0][2],
                    len(run),
                )
            )
    assert_same_rows(
        collect_sorted_rows(build_scd2_history(events, "key", "value", "time", "id")),
        expected,
    )


def test_asof_join_matches_latest_event_and_breaks_ties_by_lowest_id(events):
    probe_df = events.filter("value = 1").select(
        "id", F.nullif("key", F.lit(3)).alias("key"), "time"
    )
    joined_df = asof_join(
        probe_df, events.filter("value = 0"), ["key"], "time", spread_by="id"
    )
    expected = []
    for key, rows in group_events_by_key(EVENTS):
        for probe_id, _, probe_time, _ in [row for row in rows if row[3] == 1]:
            candidates = [
                (probe_time - time, n)
                for n, _, time, value in rows
                if value == 0 and time <= probe_time and key != 3
            ]
            expected.append((probe_id, min(candidates)[1] if candidates else None))
    assert_same_rows(collect_sorted_rows(joined_df, "id", "event.id"), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(5).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *[(199, leaf) for leaf in range(100, 200)],
        (500, 500),
        (301, 300),
        (300, 301),
    ]
    expected = (
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in range(101, 200)]
        + [(301, 300)]
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "one int, other int"))
        )
        == expected
    )


@pytest.fixture(scope="module")
def baskets(spark):
    """Build random baskets, one basket with every item and five identical baskets.

    Return them both as Python sets and as baskets aggregated from duplicated line items.
    """
    rng = Random(2)
    basket_sets = [
        set(rng.choices(range(25), range(25, 0, -1), k=rng.randrange(1, 12)))
        for _ in range(150)
    ]
    basket_sets += [set(range(30)), *[{20, 21, 22}] * 5]
    lines_df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(basket_sets) for item in items] * 2,
        "n int, item int",
    )
    return basket_sets, collect_baskets(materialize(lines_df), "n", "item", min_count=6)


def count_subsets(basket_sets, size):
    counts = Counter(
        subset for items in basket_sets for subset in combinations(sorted(items), size)
    )
    return {subset: count for subset, count in counts.items() if count >= 6}


@pytest.mark.parametrize(
    "layout", [{}, {"block": 4, "items_per_task": 100}], ids=["one tile", "sliced"]
)
def test_pair_counts_are_exact(baskets, layout):
    basket_sets, collected_baskets = baskets
    item_by_rank = dict(collect_sorted_rows(collected_baskets.items, "rank", "item"))
    pairs = collect_sorted_rows(find_frequent_pairs(collected_baskets, **layout))
    assert {
        tuple(sorted((item_by_rank[low], item_by_rank[high]))): n
        for low, high, n in pairs
    } == count_subsets(basket_sets, 2)


def test_finds_frequent_itemsets_of_every_size(baskets):
    basket_sets, collected_baskets = baskets
    expected = {
        subset: count
        for size in range(2, 6)
        for subset, count in count_subsets(basket_sets, size).items()
    }
    assert max(map(len, expected)) == 4
    assert {
        tuple(items): count
        for items, count in collect_sorted_rows(
            find_frequent_itemsets(collected_baskets)
        )
    } == expected


def test_full_catalogue_basket_is_split_across_tasks(spark, as_if_large):
    full_basket = collect_baskets(
        spark.range(40).withColumn("n", F.lit(0)), "n", "id", min_count=1
    )
    slices = (
        partition_baskets_by_tile(full_basket, block=5)
        .select(F.spark_partition_id(), F.size("lows") + F.size("highs"))
        .collect()
    )
    assert (
        len(slices),
        len({partition_id for partition_id, _ in slices}),
        max(size for _, size in slices),
    ) == (36, 4, 10)
    assert find_frequent_pairs(full_basket, block=5).count() == 40 * 39 // 2

    # Every pair is frequent and no triple is, so the one large basket yields a row for each pair with a later item.
    lines = [
        (n, item)
        for n, items in enumerate([range(40), *combinations(range(40), 2)])
        for item in items
    ]
    baskets = collect_baskets(
        spark.createDataFrame(lines, "n int, item int"), "n", "item", min_count=2
    )
    with logged_events(spark, "TaskEnd") as tasks:
        assert find_frequent_itemsets(baskets).count() == 40 * 39 // 2
    output_counts_by_stage = defaultdict(list)
    for task in tasks:
        output_counts_by_stage[task["Stage ID"]].append(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
        )
    (rows_per_task,) = [
        counts
        for counts in output_counts_by_stage.values()
        if sum(counts) == 39 * 38 // 2
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_bitmap_filter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    filtered_df = build_bitmap_filter(spark.range(0, 30_000, 3), "id")(
        spark.range(30_000)
    )
    assert filtered_df.filter("id % 3 = 0").count() == 10_000
    assert filtered_df.count() < 10_020
