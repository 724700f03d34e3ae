"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba co de fi gu ha jo ke li mu na po qué ri sü ta ve wo xi zu".split()
# Names that collide case-insensitively with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "size key row part rows shard Slot position fingerprint root digest bytes kept keep_id leaks secrets grade lot "
    "features expected_grade ids tokens file license directory host canonical_url block payload page _salt a.b"
).split()


def generate_text(seed: int, num_words: int = 200) -> str:
    """Generate deterministic sentences of synthetic words, in which short words recur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 3, 3))))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


LONG_TEXT = generate_text(1000, 400_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Word"),
    (5, generate_text(1001)),
    (5, generate_text(1001)),
    (6, generate_text(1002)),
    (6, generate_text(1003)),
    (None, generate_text(1004)),
    (-7, "日本語 \N{GRINNING FACE} İß \x00\N{NO-BREAK SPACE}x"),
    (2**62, LONG_TEXT),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def brute_force_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force search."""
    root_by_node, unvisited = {}, sorted(set(nodes))
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            root_by_node[node] = component[0]
            component += [other for other in unvisited if has_edge(node, other)]
            unvisited = [other for other in unvisited if not has_edge(node, other)]
    return root_by_node
