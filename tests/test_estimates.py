"""Compare approximate aggregations and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests.support import LARGE_DATA_CONF, collect_sorted_rows, fetch_sql_rows
from tillhouse.operators.marts import customer_rfm
from tillhouse.reports import estimates, queries
from tillhouse.reports.sql import RFM_POINTS
from tillhouse.runtime.session import settings
from tillhouse.sources.snapshot import read_staged

EXACT_DISTINCT_COUNTS_SQL = """
SELECT period, country, count(*), count(DISTINCT invoice_no), count(DISTINCT customer_id)
FROM (SELECT *, unnest([strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y'), 'all']) AS period
      FROM sales_valid)
GROUP BY period, ROLLUP (country)
"""
ORDER_VALUES_SQL = """
SELECT month, list(value ORDER BY value)
FROM (SELECT strftime(invoice_date, '%Y-%m') AS month, invoice_no, sum(revenue) AS value FROM sales_valid GROUP BY ALL)
GROUP BY month
"""


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, snapshots):
    return snapshots[request.param]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in fetch_sql_rows(data_dir, EXACT_DISTINCT_COUNTS_SQL)
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_distinct_rollup(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group_key, (line_count, *distinct_counts) in estimated.items():
        assert line_count == exact[group_key][0]
        assert distinct_counts == pytest.approx(exact[group_key][1:], rel=0.05, abs=2)


def test_quantiles_are_actual_order_values_within_rank_tolerance(spark, data_dir):
    values_by_month = dict(fetch_sql_rows(data_dir, ORDER_VALUES_SQL))
    estimated = collect_sorted_rows(
        queries.approx_order_value_quantiles(spark, data_dir)
    )
    assert {month: count for month, count, *_ in estimated} == {
        month: len(values) for month, values in values_by_month.items()
    }
    for month, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values_by_month[month], value) + 1,
                bisect_right(values_by_month[month], value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    row_count = 200_000
    code = "CAST(if(id % 2 = 0, id, -floor(pow(300, pmod(hash(id), 1000) / 1000))) AS STRING) AS stock_code"
    lines_df = spark.range(row_count).selectExpr(code)
    exact = Counter(lines_df.toArrow()["stock_code"].to_pylist())
    with settings(spark, LARGE_DATA_CONF):
        estimated = {
            code: counts
            for code, *counts in collect_sorted_rows(
                estimates.frequent_products(lines_df, tasks_per_merge=3)
            )
        }
    assert {
        code for code, count in exact.items() if count >= 0.002 * row_count
    } <= estimated.keys()
    for code, (estimate, total) in estimated.items():
        assert total == row_count
        assert exact[code] >= 0.0015 * row_count
        assert estimate == pytest.approx(exact[code], abs=0.0005 * row_count)


def test_scatter_sample_is_deterministic_and_representative_per_segment(
    spark, data_dir
):
    population = fetch_sql_rows(data_dir, RFM_POINTS)
    sample = collect_sorted_rows(queries.rfm_scatter_sample(spark, data_dir))
    assert (
        collect_sorted_rows(
            estimates.stratified_sample(
                customer_rfm(read_staged(spark, data_dir)).repartition(3)
            )
        )
        == sample
    )
    for segment in {row[4] for row in population}:
        stratum, sampled_rows = (
            [row for row in rows if row[4] == segment] for rows in (population, sample)
        )
        assert (
            len({row[:5] for row in sampled_rows} & set(stratum))
            == len(sampled_rows)
            == min(100, len(stratum))
        )
        assert {row[5] for row in sampled_rows} == {len(stratum) / len(sampled_rows)}
        for column in range(3):
            values, sampled_values = (
                np.array([float(row[column]) for row in rows])
                for rows in (stratum, sampled_rows)
            )
            assert np.mean(sampled_values <= np.median(values)) == pytest.approx(
                np.mean(values <= np.median(values)), abs=0.2
            )
