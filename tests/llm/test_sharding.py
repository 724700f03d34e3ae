import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.sharding import assign_shards, write_shards

ASSIGNMENT_COLUMNS = ("doc_id", "size", "byte_offset", "shard", "slot")


def reference_assign_shards(rows, num_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    total_size = sum(size for _, size in doc_sizes)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, size in sorted(doc_sizes, key=lambda row: (row[0] is not None, row)):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((doc_id, size, offset, shard, shard_counts[shard]))
        offset += size
        shard_counts[shard] += 1
    return assignments


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(0)
    return [
        (rng.randrange(10 ** rng.randint(1, 15)), "é" * int(rng.paretovariate(2) * 20))
        for _ in range(3000)
    ]


@pytest.mark.parametrize("shards", [1, 16, 500])
def test_shard_assignments_match_sequential_reference(spark, uneven_rows, shards):
    sharded_df = assign_shards(
        create_documents_df(spark, uneven_rows), shards, min_rows=10
    )
    assert collect_sorted_rows(
        sharded_df, *ASSIGNMENT_COLUMNS
    ) == reference_assign_shards(uneven_rows, shards)


def test_written_shards_are_complete_contiguous_and_balanced(
    spark, uneven_rows, tmp_path
):
    write_shards(create_documents_df(spark, uneven_rows), str(tmp_path / "shards"), 8)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == sorted(uneven_rows)

    shard_stats = collect_sorted_rows(
        written_df.groupBy("shard").agg(
            F.min("doc_id"), F.max("doc_id"), F.sum("size"), F.max("size")
        )
    )
    shard_ids, min_ids, max_ids, shard_sizes, max_doc_sizes = zip(*shard_stats)
    assert shard_ids == tuple(range(8))
    assert all(
        max_id <= next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(max_doc_sizes) for size in shard_sizes
    )


def test_supports_custom_order_and_size_columns(spark):
    df = create_documents_df(
        spark, [("d", 4), ("a", None), ("c", 2), ("b", -5)], "name string, weight int"
    )
    sharded_df = assign_shards(df, 2, order=["name"], size=F.col("weight"))
    assert collect_sorted_rows(sharded_df, "name", "size", "shard") == [
        ("a", 1, 0),
        ("b", 1, 0),
        ("c", 2, 0),
        ("d", 4, 1),
    ]


def test_skewed_source_is_split_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 10 = 0, NULL, 'hot') AS source", "'text' AS text"
    )
    sharded_df = assign_shards(df, 3, order=["source", "id"], min_rows=10).withColumn(
        "task", F.spark_partition_id()
    )
    shards, slots, ids, partition_ids = zip(
        *collect_sorted_rows(sharded_df, "shard", "slot", "id", "task")
    )
    assert list(ids) == sorted(range(3000), key=lambda row_id: row_id % 10 > 0)
    assert list(zip(shards, slots)) == [
        divmod(position, 1000) for position in range(3000)
    ]
    assert max(Counter(partition_ids).values()) < 1200


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    sharded_df = assign_shards(create_edge_case_documents(spark), 4)
    assert collect_sorted_rows(
        sharded_df, *ASSIGNMENT_COLUMNS
    ) == reference_assign_shards(EDGE_CASE_ROWS, 4)
    assert set(collect_sorted_rows(sharded_df, "key", "row", "`a.b`")) == {
        ("extra",) * 3
    }
    assert len(sharded_df.columns) == len(CONFLICTING_COLUMN_NAMES) + 3


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, []), 4).count() == 0
