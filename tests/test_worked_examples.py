"""Test exact reports and audits against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.samples import HEADER, write_snapshot
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.audits.deliveries import detect_revenue_anomalies
from tillhouse.queries import QUERIES
from tillhouse.sources.snapshot import read_staged

JAN, FEB, MAR = "2024-01", "2024-02", "2024-03"
T1 = datetime(2024, 1, 30, 9)
T2 = datetime(2024, 1, 30, 10)
T3 = datetime(2024, 1, 31, 12)
T4 = datetime(2024, 2, 1, 8)
T5 = datetime(2024, 3, 1, 8)
T6 = datetime(2024, 3, 2, 10)
MONDAY = date(2023, 1, 2)


def make_staged_row(
    load_seq,
    invoice_no,
    stock_code,
    description,
    quantity,
    invoice_date,
    price,
    customer_id=1,
    country="NO",
    load_month=12,
):
    values = (
        quantity,
        invoice_date,
        Decimal(price),
        customer_id,
        country,
        Decimal(quantity * price),
    )
    return (
        load_seq,
        invoice_no,
        stock_code,
        description,
        *values,
        "old.csv",
        datetime(2024, load_month, 28),
    )


def make_raw_row(raw_id, csv_line, source_file="new.csv"):
    return raw_id, *[field or None for field in csv_line.split(",")], source_file, T6


def sheet_row(row_number, invoice_no, invoice_date):
    return row_number, invoice_no, "A", "MUG", 1, invoice_date, 2.0, 1, "NO"


SAMPLE_TABLES = {
    "sales_valid": [
        make_staged_row(1, "10", "A", "MUG", 2, T1, 2, 1, "NO", 1),
        make_staged_row(2, "10", "A", "CUP", 1, T2, 2, 1, "NO", 1),
        make_staged_row(3, "11", "B", "CUP", 1, T3, 10, 2, "PE", 2),
        make_staged_row(4, "12", "A", "MUG", 1, T4, 20, 1, "PE", 2),
        make_staged_row(5, "13", "C", None, 3, T5, 1, 2, "PE", 3),
        make_staged_row(6, "13", "A", "MUG", 1, T5, 2, 3, "PE", 3),
    ],
    "sales_raw": [
        make_raw_row(1, "10,A,MUG,2,2024-01-30 09:00:00,2,1,NO", "old.csv"),
        make_raw_row(2, "10,A,MUG,2,2024-01-30 09:00:00,2,1,NO"),
        make_raw_row(3, "20,D,,1,2024-03-02 10:00:00,5,4.0,PE"),
        make_raw_row(4, "20,D,,2,2024-03-02 10:00:00,5,4.0,PE"),
        make_raw_row(5, "C21,D,,-1,2024-03-04 09:00:00,5,4,PE"),
        make_raw_row(6, "22,A,MUG,1,2024-03-02 10:00:00,3,,PE"),
        make_raw_row(7, "23,,,3000000000,2024-03-01 10:00:00,1,1,IS"),
        make_raw_row(8, "24,A,MUG,x,soon,2,1,"),
    ],
    "ingestion_log": [
        (1, "old.csv", T6, 2, "success"),
        (2, "gone.csv", T6, 3, "success"),
        (3, "new.csv", T6, 0, ""),
    ],
    "landing_files": [
        ("a.csv", HEADER),
        ("b.csv", "country,note,country\n"),
        ("c.txt", ""),
    ],
    "workbook_year1": [sheet_row(1, "10", T1), sheet_row(2, "11", T3)],
    "workbook_year2": [sheet_row(1, "11", T3), sheet_row(2, "12", T3)],
}


def date_at_offset(day_offset):
    return MONDAY + timedelta(day_offset)


def write_sales_snapshot(folder, sales):
    """Write a snapshot of staged lines from (invoice, stock code, day offset, price[, customer[, country]]) tuples."""
    staged_rows = [
        make_staged_row(
            load_seq,
            str(invoice_no),
            stock_code,
            None,
            1,
            datetime.fromordinal(date_at_offset(day_offset).toordinal()),
            *rest,
        )
        for load_seq, (invoice_no, stock_code, day_offset, *rest) in enumerate(sales)
    ]
    return write_snapshot(folder, {"sales_valid": staged_rows})


def test_finds_basket_pairs_and_frequent_itemsets(spark, tmp_path):
    baskets = ["ABC"] * 10 + ["AB"] * 2 + ["AD"] * 4 + ["D"] * 4
    data_dir = write_sales_snapshot(
        tmp_path,
        [(n, code, 0, 1) for n, basket in enumerate(baskets) for code in basket],
    )
    expected_pairs = [
        ("A", "B", 12, 0.75, 1.0, 1.25),
        ("A", "C", 10, 0.625, 1.0, 1.25),
        ("B", "C", 10, 5 / 6, 1.0, 5 / 3),
    ]
    assert_same_rows(
        collect_sorted_rows(QUERIES["basket_pairs"](spark, data_dir)), expected_pairs
    )
    expected_itemsets = [
        ([*"AB"], 2, 12, 0.6),
        ([*"ABC"], 3, 10, 0.5),
        ([*"AC"], 2, 10, 0.5),
        ([*"BC"], 2, 10, 0.5),
    ]
    assert_same_rows(
        collect_sorted_rows(QUERIES["frequent_product_sets"](spark, data_dir)),
        expected_itemsets,
    )


def test_rfm_drift_from_one_customer_to_two(spark, tmp_path):
    def psi_term(baseline_count, current_count):
        baseline_share = (baseline_count + 0.5) / 6
        current_share = (current_count + 0.5) / 7
        return (current_share - baseline_share) * log(current_share / baseline_share)

    same_bin_psi = psi_term(1, 2) + 9 * psi_term(0, 0)
    split_bin_psi = psi_term(1, 1) + psi_term(0, 1) + 8 * psi_term(0, 0)
    drift = QUERIES["rfm_drift"](
        spark, write_sales_snapshot(tmp_path, [(1, "A", 0, 1, 1), (2, "A", 100, 5, 2)])
    )
    expected = [
        ("frequency", 1, 2, same_bin_psi),
        ("monetary", 1, 2, split_bin_psi),
        ("recency_days", 1, 2, split_bin_psi),
    ]
    assert_same_rows(collect_sorted_rows(drift), expected)


def test_price_history_ignores_transient_price_changes(spark, tmp_path):
    prices = {
        "A": [9, *[10] * 5, 8, 10, 1000, 10, 8, 8, 10, *[12] * 6, 10, 12],
        "B": [5, 4, 400, 4],
    }
    sales = [
        (n, code, 2 * n, price)
        for code, daily_prices in prices.items()
        for n, price in enumerate(daily_prices)
    ]
    assert collect_sorted_rows(
        QUERIES["product_price_history"](spark, write_sales_snapshot(tmp_path, sales))
    ) == [
        ("A", 1, 10, None, date_at_offset(0), date_at_offset(26)),
        ("A", 2, 12, 10, date_at_offset(26), None),
        ("B", 1, 4, None, date_at_offset(0), None),
    ]


def test_flags_missing_days_and_price_errors_but_not_closures_or_noise(spark, tmp_path):
    rng, sales = Random(4), []
    open_days = [
        n
        for n in range(500)
        if f"{date_at_offset(n):%a}" != "Sun"
        and f"{date_at_offset(n):%m-%d}" != "05-01"
    ]
    for day_offset in set(open_days) - {301}:
        for country, sale_probability in (
            ("NO", 0 if day_offset == 200 else 0.5),
            ("PE", 0.02),
        ):
            prices = [
                rng.randint(10, 40)
                for _ in range(40)
                if rng.random() < sale_probability
            ]
            price_multiplier = 100 if (day_offset, country) == (400, "NO") else 1
            sales += [
                (n, "A", day_offset, price * price_multiplier, 1, country)
                for n, price in enumerate(prices, len(sales))
            ]
    alerts = QUERIES["daily_revenue_anomalies"](
        spark, write_sales_snapshot(tmp_path, sales)
    )
    expected = [
        (None, date_at_offset(301), "no_sales"),
        ("NO", date_at_offset(200), "drop"),
        ("NO", date_at_offset(400), "value_spike"),
    ]
    assert collect_sorted_rows(alerts, "country", "date_key", "kind") == expected


def test_sample_snapshot_flags_missing_day_and_has_stable_price_history(
    spark, snapshots
):
    staged = read_staged(spark, snapshots["sf0.1"])
    top_country = (
        staged.groupBy("country").count().orderBy(F.desc("count")).first().country
    )
    is_removed = (F.col("country") == top_country) & (
        F.to_date("invoice_date") == date(2024, 6, 12)
    )
    alerts = collect_sorted_rows(
        detect_revenue_anomalies(staged.filter(~is_removed)),
        "country",
        "date_key",
        "kind",
    )
    assert (top_country, date(2024, 6, 12), "drop") in alerts
    assert len(alerts) < 60

    versions = QUERIES["product_price_history"](spark, snapshots["sf0.1"])
    assert versions.count() < 1.3 * versions.filter("version_no = 1").count()
    assert versions.filter("unit_price > 5 * previous_price").isEmpty()
