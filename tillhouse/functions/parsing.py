"""Parse raw strings into typed values. Unparseable input becomes null, regardless of ANSI mode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import LINE_VALUE, PRICE

NUMBER_TYPE = "decimal(18,6)"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Placeholders that spreadsheets and data tools write for missing values.
MISSING_VALUE_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANTISSA = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER = _MANTISSA + r"\s*+\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE]([+-]?+\d++)\s*+\z"
_ZERO_MANTISSA = r"\A[^1-9eE]*+[eE]"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_TIME_FORMAT_TOKEN = re.compile("(yyyy|MM?|dd?|HH?|mm?|ss?)")


def null_if_missing(
    text: Column, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Replace empty strings and exact matches of ``markers`` with null."""
    return F.when(~text.isin("", *markers), text)


def parse_number(text: Column) -> Column:
    """Parse ASCII digits with optional sign, decimal point and exponent as an exact decimal.

    The value is rounded to six places and must be below 10^12 in magnitude. Input is validated by regex first
    because a plain cast also accepts non-ASCII digits and stray control characters.
    """
    value = text.try_cast(NUMBER_TYPE)
    exponent = F.regexp_extract(text, _SCIENTIFIC_NUMBER, 1).try_cast("double")
    # Beyond this exponent any mantissa underflows to zero or overflows, and the cast could run for hours.
    max_exponent = F.length(text) + 12
    return (
        F.when(text.rlike(_PLAIN_NUMBER), value)
        .when(~text.rlike(_SCIENTIFIC_NUMBER), None)
        .when(
            text.rlike(_ZERO_MANTISSA) | (exponent < -max_exponent),
            F.lit(0).cast(NUMBER_TYPE),
        )
        .when(exponent <= max_exponent, value)
    )


def parse_time(
    text: Column, fmt: str | Sequence[str] = TIME_FORMAT, *, strict: bool = False
) -> Column:
    """Parse a ``timestamp_ntz``. The input must exactly match one of the given formats and be a valid date and time.

    A format consists of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal text. A single-letter token
    matches one or two digits, and omitted time fields default to zero. With ``strict``, non-null input that
    cannot be parsed raises an error.
    """
    formats = [fmt] if isinstance(fmt, str) else fmt
    timestamp = F.coalesce(
        *[
            _parse_standard_timestamp(
                text
                if time_format == TIME_FORMAT
                else _normalize_timestamp_text(text, time_format)
            )
            for time_format in formats
        ]
    )
    if not strict:
        return timestamp
    error_message = F.concat(
        F.lit(f"not a time in the format {' or '.join(formats)}: "), text
    )
    return F.coalesce(timestamp, F.when(text.isNotNull(), F.raise_error(error_message)))


def _parse_standard_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _normalize_timestamp_text(text: Column, fmt: str) -> Column:
    """Convert a timestamp string from ``fmt`` to ``TIME_FORMAT``."""
    tokens = _TIME_FORMAT_TOKEN.split(fmt.replace("'", ""))
    symbols = [token[0] for token in tokens[1::2]]
    if len(set(symbols)) < len(symbols) or not set("yMd") <= set(symbols):
        raise ValueError(
            f"the format {fmt} must have a year, a month and a day, and no part twice"
        )
    tokens[::2] = map(re.escape, tokens[::2])
    tokens[1::2] = [
        rf"(\d{{{len(token)},{max(len(token), 2)}}})" for token in tokens[1::2]
    ]
    pattern = rf"\A{''.join(tokens)}\z"
    groups = [
        f"${symbols.index(symbol) + 1}" if symbol in symbols else "0"
        for symbol in "yMdHms"
    ]
    reordered = F.regexp_replace(text, pattern, "{}-{}-{} {}:{}:{}".format(*groups))
    return F.when(text.rlike(pattern), F.regexp_replace(reordered, r"\b\d\b", "0$0"))


def truncate(number: Column, data_type: str = "bigint") -> Column:
    """Truncate a parsed number to an integer, returning null if it overflows ``data_type``."""
    return number.cast("bigint").try_cast(data_type)


def to_money(amount: Column, data_type: str = PRICE) -> Column:
    """Round to the nearest penny, half away from zero, returning null if the amount overflows ``data_type``."""
    return amount.try_cast(data_type)


def line_revenue(quantity: Column, price: Column) -> Column:
    """Compute line revenue from the untruncated quantity and the unrounded price."""
    return to_money(quantity * price, LINE_VALUE)
