"""Check that full rows are sorted and shuffled only when necessary. All sales data is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    capture_executed_plans,
    logged_events,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse.operators import star
from tillhouse.operators.ordering import first_per_key, first_per_new_key
from tillhouse.operators.quality import classify
from tillhouse.operators.ranges import number_selected_rows
from tillhouse.operators.staging import new_lines
from tillhouse.plans.erasure import erase_customers
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.writing import is_clustered
from tillhouse.schemas import LINE_FIELDS, LOAD_STEP, SALES_VALID
from tillhouse.sources.snapshot import restore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import read_stream, start


def generate_staged_df(spark, count, months=1):
    lines_df = spark.range(count, numPartitions=2).selectExpr(
        "id AS load_seq",
        "string(id div 100) AS invoice_no",
        "string(id % 100) AS stock_code",
        "sha2(string(id), 512) AS description",
        "1 AS quantity",
        f"CAST(add_months(DATE '2020-01-05', int(id % {months})) AS timestamp_ntz) AS invoice_date",
        "CAST(2 AS decimal(12,2)) AS unit_price",
        "id % 10 AS customer_id",
        "'Norland' AS country",
        "CAST(2 AS decimal(14,2)) AS revenue",
        "concat(id % 2, '.csv') AS source_file",
        "TIMESTAMP_NTZ '2024-02-01 02:00:00' AS loaded_at",
        "CAST(NULL AS bigint) AS raw_id",
    )
    return materialize(lines_df)


def generate_raw_df(spark, count):
    """Generate the staged sales lines as raw strings, followed by duplicates of the first ten."""
    string_cols = [F.col(name).cast("string") for name in LINE_FIELDS]
    raw_df = generate_staged_df(spark, count).select(
        F.col("load_seq").alias("id"), *string_cols, "source_file", "loaded_at"
    )
    return materialize(
        raw_df.union(
            raw_df.filter("id < 10").withColumn("id", F.col("id") + count)
        ).coalesce(1)
    )


def capture_shuffle_bytes(spark):
    return logged_events(
        spark,
        "TaskEnd",
        lambda task: task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ],
    )


def get_fact_key_partition_counts(plans):
    return {
        int(count)
        for count in re.findall(
            r"hashpartitioning\(invoice_no[^)]*, (\d+)\)", "".join(plans)
        )
    }


def sorts_by_month(plans):
    return re.search(r"sale_month#\d+ ASC", "".join(plans)) is not None


@pytest.mark.parametrize("months", [3, 40])
def test_clustered_write_avoids_sort_for_any_partition_count(spark, warehouse, months):
    lines_df = generate_staged_df(spark, 400, months)
    with capture_executed_plans(spark) as plans:
        warehouse.append(SALES_VALID, lines_df, clustered=True)
    assert not sorts_by_month(plans)
    assert collect_sorted_rows(warehouse.read(SALES_VALID)) == collect_sorted_rows(
        lines_df
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize(
    ("count", "months", "expected"),
    [(40_000, 2, True), (40_000, 3, False), (800_000, 40, False)],
)
def test_is_clustered_requires_few_large_output_files(spark, count, months, expected):
    invoice_date = F.expr(f"add_months(DATE '2020-01-05', int(id % {months}))")
    assert (
        is_clustered(
            SALES_VALID,
            spark.range(count, numPartitions=2).withColumn(
                "invoice_date", invoice_date
            ),
        )
        is expected
    )


def test_stream_extracts_load_step_without_try_cast(spark, warehouse, tmp_path):
    input_dir = warehouse.root / "inbox"
    load_steps = []
    for folder in ("loose", f"{LOAD_STEP}=17/sale_month=2020-01-01"):
        generate_staged_df(spark, 2).write.parquet((input_dir / folder).location)
    stream_df = read_stream(input_dir, SALES_VALID)
    start(
        stream_df,
        lambda batch_df, _: load_steps.extend(collect_sorted_rows(batch_df, LOAD_STEP)),
        str(tmp_path / "progress"),
    ).awaitTermination()
    assert load_steps == [(0,), (0,), (17,), (17,)]
    assert "try_cast" not in stream_df._jdf.queryExecution().analyzed().toString()


def test_restoring_clustered_rows_does_not_shuffle_them(spark, warehouse, tmp_path):
    generate_staged_df(spark, 30_000).write.parquet(
        str(tmp_path / "sales_valid.parquet")
    )
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        restore(warehouse, str(tmp_path), SALES_VALID)
    assert sum(shuffle_bytes) < warehouse.read(SALES_VALID).count() == 30_000


def test_first_per_new_key_matches_deduplication_and_anti_join(spark):
    # Spark skips nulls when hashing, so the keys (1, null) and (null, 1) collide.
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 41, 0) AS one", "nullif(id % 59, 0) AS other"
    )
    existing_df = df.filter("id % 7 = 0")
    keys = ["one", "other"]
    expected_df = first_per_key(df, keys, "id").join(existing_df, keys, "left_anti")
    assert collect_sorted_rows(
        first_per_new_key(df, keys, "id", existing_df)
    ) == collect_sorted_rows(expected_df, *df.columns)


def test_row_numbering_keeps_partition_size_bounded(spark):
    df = spark.range(20_000)
    numbered_df = number_selected_rows(
        df, df, "id", "n", start=0, min_rows=10, ample_rows=1000
    )
    actual = collect_sorted_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in actual] == [(n, n) for n in range(20_000)]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1500


def test_erasure_does_not_rebalance_clustered_rows(spark, warehouse, tmp_path):
    warehouse.append(SALES_VALID, generate_staged_df(spark, 20_000))
    target_warehouse = Warehouse(spark, str(tmp_path / "successor"))
    with capture_executed_plans(spark) as plans:
        erase_customers(warehouse, spark.range(1).toDF("customer_id"), target_warehouse)
    (write_plan,) = [
        plan
        for plan in plans
        if re.search(r"Arguments: \S*/successor/staging/sales_valid/", plan)
    ]
    assert "REBALANCE" not in write_plan
    assert target_warehouse.read(SALES_VALID).count() == 18_000


def test_superseding_a_file_does_not_sort_remaining_rows(spark, warehouse):
    lines_df = generate_staged_df(spark, 30, months=3)
    warehouse.append(SALES_VALID, lines_df)
    with capture_executed_plans(spark) as plans:
        warehouse.supersede(
            SALES_VALID, spark.sql("SELECT '0.csv' AS source_file"), F.lit(True)
        )
    assert not sorts_by_month(plans)
    assert collect_sorted_rows(warehouse.read(SALES_VALID)) == collect_sorted_rows(
        lines_df.filter("source_file = '1.csv'")
    )


def test_new_lines_avoids_full_shuffle(spark):
    raw_df = generate_raw_df(spark, 30_000)
    staged_df = generate_staged_df(spark, 5)
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        new_df = materialize(new_lines(classify(raw_df), staged_df))
    assert sum(shuffle_bytes) < 30 * 30_000
    assert collect_sorted_rows(new_df, "raw_id") == list(zip(range(5, 30_000)))


def test_fact_keys_are_shuffled_before_deduplication(spark):
    lines_df = generate_staged_df(spark, 30_000)
    duplicates_df = lines_df.filter("load_seq % 7 = 0").withColumn(
        "load_seq", F.col("load_seq") + 30_000
    )
    fact_df = star.fact_sales(
        lines_df.union(duplicates_df),
        star.fact_lines(lines_df.filter("load_seq < 5")),
        first_id=6,
    )
    assert not re.search(
        r"Exchange hashpartitioning\(invoice_no.*\n.*Aggregate",
        get_physical_plan(fact_df),
    )
    assert collect_sorted_rows(fact_df, "id", "load_seq") == list(
        enumerate(range(5, 30_000), 6)
    )


@pytest.mark.parametrize(("size", "tasks"), [(5_000_000, 10), (15_000_000, 30)])
def test_fact_deduplication_partition_count_scales_with_input_size(spark, size, tasks):
    lines_df = (
        spark.range(size)
        .toDF("load_seq")
        .crossJoin(generate_staged_df(spark, 1).drop("load_seq"))
    )
    assert get_fact_key_partition_counts(
        [get_physical_plan(star.fact_sales(lines_df))]
    ) == {tasks}
