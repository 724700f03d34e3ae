import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, capture_executed_plans, collect_sorted_rows
from tillhouse.llm.hamming import find_hamming_roots
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from tillhouse.runtime.session import settings


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        format(xxh64_intdigest(shingle.encode(), 42), "064b") for shingle in shingles
    ]
    return to_signed_int64(
        int(
            "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
            or "0",
            2,
        )
    )


def assert_roots_are_exact(spark, fingerprints, max_distance, **options):
    expected = brute_force_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= max_distance
    )
    roots_df = find_hamming_roots(
        create_documents_df(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        **options,
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "text",
    ["", " ", "One", "A\tb", "a b c", "a b c d", "É\x0bÉ\x0cé\x1c \x85", "a b " * 9],
)
def test_fingerprint_matches_reference(text):
    assert compute_simhash(text.encode()) == reference_simhash(text)


def test_chunking_long_text_preserves_all_shingles():
    text = LONG_TEXT[:1_100_000]
    assert compute_simhash(text.encode()) == reference_simhash(text)
    assert compute_simhash(b"one" + b" " * 1_200_000 + b"two") == reference_simhash(
        "one two"
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        compute_simhash("Né  b\nC".encode())
        == spark.range(1).select(F.xxhash64(F.lit("né b c"))).first()[0]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_hamming_roots_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = []
    for _ in range(150):
        bits = rng.getrandbits(64)
        for _ in range(5):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(0, max_distance + 1))
            )
            fingerprints.append(to_signed_int64(bits))
    assert_roots_are_exact(spark, fingerprints, max_distance)


def test_roots_are_exact_with_skewed_buckets_and_small_tasks(spark):
    rng = random.Random(1)
    skewed_fingerprints = [
        sum(1 << bit for bit in rng.sample(range(14, 34), 7)) for _ in range(150)
    ]
    dense_fingerprints = [
        to_signed_int64(sum(bits))
        for bits in product(*[(0, 1 << bit) for bit in (1, 5, 9, 40, 50, 63)])
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert_roots_are_exact(
            spark,
            skewed_fingerprints + dense_fingerprints,
            3,
            bucket_limit=6,
            links_per_task=5000,
        )
    assert_roots_are_exact(
        spark, skewed_fingerprints + dense_fingerprints, 3, links_per_task=100
    )


def test_segments_and_their_variants_are_never_broadcast(spark):
    with capture_executed_plans(spark) as plans:
        assert_roots_are_exact(spark, [0, 1, 7, 255, 2**40], 3)
    join_plans = [plan for plan in plans if "segment#" in plan and "Join" in plan]
    assert len(join_plans) == 2
    assert not any("Broadcast" in plan for plan in join_plans)


def test_components_match_brute_force_and_include_injected_duplicates(spark):
    texts = [generate_text(seed, 3000) for seed in range(20)]
    texts += [texts[0].replace(".", ".\n")] * 30 + [
        f"{text} End." for text in texts[:10]
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda left, right: hamming_distance(fingerprints[left], fingerprints[right])
        <= 3,
    )
    actual = collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in range(len(texts))
    ]
    assert set(expected.values()) == set(range(20))


def test_edge_case_rows(spark):
    actual = collect_sorted_rows(
        find_near_duplicates(create_edge_case_documents(spark)),
        "doc_id",
        "component_id",
        "component_size",
    )
    singletons = [(None, None, 1), (-7, -7, 1)], [
        (6, 6, 1),
        (6, 6, 1),
        (2**62, 2**62, 1),
    ]
    assert actual == [
        *singletons[0],
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 2),
        (5, 5, 2),
        *singletons[1],
    ]
    assert len(actual) == len(EDGE_CASE_ROWS)


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    deduplicated_df = drop_near_duplicates(create_edge_case_documents(spark))
    assert deduplicated_df.columns == create_edge_case_documents(spark).columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -7,
        1,
        4,
        5,
        6,
        6,
        2**62,
    ]


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
