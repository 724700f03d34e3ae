"""Column expressions for parsing the CSV dialect of the landing files.

Fields are comma-delimited, and records end with LF or CRLF. A field that starts with a double quote
extends to its closing quote and may contain commas, line breaks and doubled quotes. Any other quote,
text after a closing quote and backslashes are treated as literals.

Spark's CSV reader is unsuitable here: it maps the columns of all files by position, cannot report a
file with an unterminated quote or an empty extra field, and reads a multi-line file in a single task.

All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_LITERAL_QUOTE = r'(?<=[^,\n])"'

_RECORD = (
    rf'((?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"?+|"|\r(?!\n))*+)(?:\r?\n|\z)'
)
_FIRST_RECORD = rf"\A(?:[ \t]*+(?:\r?\n|\z))*+{_RECORD}"
_ALL_QUOTES_CLOSED = (
    rf'\A(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"|{_LITERAL_QUOTE})*+\z'
)
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*+)'


def split_records(text: Column) -> Column:
    """Split text that starts outside quotes into records, dropping line terminators and blank lines."""
    records = F.regexp_extract_all(text, F.lit(_RECORD), 1)
    return F.filter(records, lambda record: record.rlike(r"[^ \t]"))


def first_record(text: Column) -> Column:
    """Return the first record that ``split_records`` would produce, or an empty string if there is none."""
    return F.regexp_extract(text, _FIRST_RECORD, 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_in_quotes(text: Column) -> Column:
    """Check whether text that starts outside quotes ends in an unterminated quoted field."""
    return text.contains('"') & ~text.rlike(_ALL_QUOTES_CLOSED)


def length_to_line_end(text: Column) -> Column:
    """Count the characters up to and including the first unquoted line terminator."""
    return F.length(F.regexp_extract(text, _RECORD, 0))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
