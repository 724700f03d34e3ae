"""Compare column functions with plain Python equivalents. Malformed inputs are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import dates, measures, parsing
from tillhouse.runtime.session import settings


def apply_column_function(spark, function, values, dtypes="string"):
    """Apply a column function to each value or argument tuple and return the results in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = spark.createDataFrame(
        rows, ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(dtypes.split()))
    )
    return [
        result for (result,) in df.select(function(*map(F.col, df.columns))).collect()
    ]


def reference_parse_number(text):
    stripped = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped):
        return None
    if Decimal(stripped).copy_abs() >= Decimal("999999999999.9999995"):
        return None
    return Decimal(stripped).quantize(Decimal("0.000001"), ROUND_HALF_UP)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_returns_exact_decimals(spark, ansi):
    rng = Random(1)
    inputs = [
        "".join(rng.choices("0011559..+-eE \t", k=rng.randrange(9)))
        for _ in range(3000)
    ]
    inputs += [
        "0.0000005",
        "0.00000049",
        "999999999999.9999994",
        "999999999999.9999995",
        "0" * 60 + "1",
        "1e999999999",
    ]
    inputs += [
        "1e-999999999",
        "0e999999999",
        "0." + "0" * 50 + "1e51",
        "NaN",
        "inf",
        "1d",
        "٣",
        "\x001",
        "1\xa0",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply_column_function(spark, parsing.parse_number, inputs)
    assert [
        (text, value)
        for text, value in zip(inputs, parsed)
        if value != reference_parse_number(text)
    ] == []


def test_parse_time_requires_exact_format_and_valid_date(spark):
    valid = [
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "2024-03-10 02:30:00",
    ]
    invalid = [
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024",
        None,
    ]
    invalid += [
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = apply_column_function(spark, parsing.parse_time, valid + invalid)
    assert parsed == [datetime.fromisoformat(text) for text in valid] + [None] * len(
        invalid
    )


def test_parse_time_supports_custom_formats(spark):
    formats = ["yyyy-MM-dd'T'HH:mm:ss", "dd.MM.yyyy", "M/d/yyyy H:mm", "yyyyMMdd"]
    valid = {
        "2024-03-10T02:30:01": datetime(2024, 3, 10, 2, 30, 1),
        "29.02.2024": datetime(2024, 2, 29),
        "12/1/2009 7:45": datetime(2009, 12, 1, 7, 45),
        "00010101": datetime(1, 1, 1),
    }
    invalid = [
        "29.02.2023",
        "1.02.2024",
        "29x02x2024",
        "12/1/2009 24:00",
        "2024-01-01 10:00:00",
        "20240101\n",
        None,
    ]
    parsed = apply_column_function(
        spark, lambda text: parsing.parse_time(text, formats), [*valid, *invalid]
    )
    assert parsed == [*valid.values()] + [None] * len(invalid)
    with pytest.raises(ValueError, match="a year"):
        parsing.parse_time(F.col("text"), "dd/MM/yy")


def test_strict_parse_time_reports_invalid_input(spark):
    parse_strict = partial(parsing.parse_time, fmt="yyyy-MM-dd", strict=True)
    assert apply_column_function(spark, parse_strict, ["2024-01-02", None]) == [
        datetime(2024, 1, 2),
        None,
    ]
    with pytest.raises(Exception, match="not a time in the format yyyy-MM-dd: soon"):
        apply_column_function(spark, parse_strict, ["soon"])


def test_null_markers_require_exact_match(spark):
    inputs = ["", "NA", "#N/A N/A", " NA", "na", " "]
    assert apply_column_function(spark, parsing.null_if_missing, inputs) == [
        None,
        None,
        None,
        " NA",
        "na",
        " ",
    ]


def test_revenue_is_exact_and_null_on_overflow(spark):
    def compute_revenue(quantity, price):
        return parsing.line_revenue(
            parsing.parse_number(quantity), parsing.parse_number(price)
        )

    lines = [("3", "1.115"), ("5", "0.001"), ("2.5", "4"), ("1e6", "1e6")]
    assert apply_column_function(spark, compute_revenue, lines, "string string") == [
        Decimal("3.35"),
        Decimal("0.01"),
        Decimal(10),
        None,
    ]


def test_truncate_rounds_toward_zero(spark):
    inputs = ["2.9", "-2.9", "0.5", "2147483647.9", "2147483648"]
    truncated = apply_column_function(
        spark, lambda text: parsing.truncate(parsing.parse_number(text), "int"), inputs
    )
    assert truncated == [2, -2, 0, 2147483647, None]


def test_elapsed_days_ignores_date_boundaries_and_dst(spark):
    start = datetime(2024, 3, 9, 12)
    ends = [
        datetime(2024, 3, 10, 11, 59, 59, 999_999),
        datetime(2024, 3, 10, 12),
        datetime(9999, 12, 31),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        days = apply_column_function(
            spark,
            dates.elapsed_days,
            [(start, end) for end in ends],
            "timestamp_ntz timestamp_ntz",
        )
    assert days == [(end - start).days for end in ends]


def test_formats_month_key_and_full_month_and_day_names(spark):
    def build_labels(day):
        return F.array(dates.month_key(day), dates.month_name(day), dates.day_name(day))

    assert apply_column_function(spark, build_labels, [date(2024, 9, 4)], "date") == [
        ["2024-09", "September", "Wednesday"]
    ]


def test_segments_change_at_two_and_five_orders(spark):
    segments = apply_column_function(
        spark, measures.order_segment, [0, 1, 2, 4, 5, None], "int"
    )
    assert segments == [None, "One-time", "Repeat", "Repeat", "Loyal", None]


def test_clip_upper_preserves_null(spark):
    assert apply_column_function(
        spark, lambda value: measures.clip_upper(value, 10), [9, 10, 11, None], "int"
    ) == [9, 10, 10, None]


def test_formatters_round_half_to_even(spark):
    amounts = [Decimal("1234.50"), Decimal("1235.50"), Decimal(0)]
    assert apply_column_function(
        spark, measures.format_pounds, amounts, "decimal(24,2)"
    ) == ["£1,234", "£1,236", "£0"]
    assert apply_column_function(
        spark, measures.format_percent, [100 / 3, 6.25, 12.35], "double"
    ) == ["33.3%", "6.2%", "12.4%"]
