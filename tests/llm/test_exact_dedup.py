from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, create_documents_df, create_edge_case_documents
from tests.support import LARGE_DATA_CONF, collect_sorted_rows
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from tillhouse.llm.quotient_filter import build_filter, merge_filters
from tillhouse.runtime.session import settings

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def get_fingerprint_counts(quotient_filter):
    return list(zip(*(array.tolist() for array in quotient_filter.entries())))


@hypothesis_settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 2, 5, 9, 30, 62]))
def test_merged_filters_preserve_exact_counts(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.sampled_from([1, 1, 2, 3, 17, 1000]),
        max_size=40,
    )
    partition_counts = [
        Counter(counts)
        for counts in data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    ]
    filters = [
        build_filter(np.array(list(counts.elements()), np.int64), bits)
        for counts in partition_counts
    ]
    assert [get_fingerprint_counts(qf) for qf in filters] == [
        sorted(counts.items()) for counts in partition_counts
    ]
    assert get_fingerprint_counts(merge_filters(filters, bits)) == sorted(
        sum(partition_counts, Counter()).items()
    )


def test_filter_uses_under_two_bytes_per_fingerprint_despite_skew():
    fingerprints = np.append(
        np.random.default_rng(0).integers(0, 2**26, 60_000), np.full(1_000_000, 7)
    )
    assert sum(map(len, build_filter(fingerprints, 26)[2:])) < 2 * 60_000


def test_finds_duplicate_fingerprints_across_partitions(spark):
    fingerprints_df = spark.range(0, 5000, numPartitions=7).selectExpr(
        "id * id % 4093 AS fingerprint"
    )
    expected = sorted(
        (value,)
        for value, count in Counter(n * n % 4093 for n in range(5000)).items()
        if count > 1
    )
    assert (
        collect_sorted_rows(find_duplicate_fingerprints(fingerprints_df, 12, 3))
        == expected
    )


def test_ignores_only_ascii_case(spark):
    texts = [
        "Abc é",
        "aBC é",
        "abc É",
        "abc é ",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + "A",
    ]
    actual = collect_sorted_rows(
        find_exact_duplicates(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "keep_id",
    )
    assert actual == [(0, 1), (1, 1), (2, 2), (3, 3), (4, 6), (5, 5), (6, 6)]


def test_groups_are_exact_despite_fingerprint_collisions_and_hot_key(spark):
    texts = ["hot" if n % 3 == 0 else f"text {n % 1500}" for n in range(2000)]
    group_sizes = Counter(texts)
    keep_ids = {text: n for n, text in enumerate(texts)}
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_sorted_rows(
            find_exact_duplicates(
                create_documents_df(spark, enumerate(texts)), remainder_bits=0
            ),
            *DEDUP_COLUMNS,
        )
    assert actual == [
        (n, keep_ids[text], group_sizes[text], n == keep_ids[text])
        for n, text in enumerate(texts)
    ]


def test_edge_case_rows(spark):
    assert collect_sorted_rows(
        find_exact_duplicates(create_edge_case_documents(spark)), *DEDUP_COLUMNS
    ) == [
        (None, None, 1, True),
        (-7, -7, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        *[(5, 5, 2, True)] * 2,
        *[(6, 6, 1, True)] * 2,
        (2**62, 2**62, 1, True),
    ]


def test_prefers_duplicate_with_non_null_id(spark):
    actual = collect_sorted_rows(
        find_exact_duplicates(create_documents_df(spark, [(None, "a"), (1, "a")])),
        *DEDUP_COLUMNS,
    )
    assert actual == [(None, 1, 2, False), (1, 1, 2, True)]


def test_keeps_one_document_per_group_with_all_columns(spark):
    deduplicated_df = drop_exact_duplicates(create_edge_case_documents(spark))
    assert deduplicated_df.columns == create_edge_case_documents(spark).columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -7,
        2,
        3,
        4,
        5,
        6,
        6,
        2**62,
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0
