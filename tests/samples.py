"""Small test datasets. All values are synthetic, and many are intentionally corrupt."""

from __future__ import annotations

import csv
import io
from collections import namedtuple
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schemas import INGESTION_LOG, LINE_FIELDS, SALES_RAW, SALES_VALID

HEADER = ",".join(LINE_FIELDS) + "\n"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A batch that covers every reject reason and every file ingestion outcome.
FIRST_BATCH_FILES = {
    "2010-01.csv": HEADER
    + "1001,A1,RED MUG,2,2010-01-04 09:00:00,2.50,1.0,Norway\n"
    + "1001,A1,RED MUG,9,2010-01-04 09:00:00,2.50,1.0,Norway\n"
    + "1001,A1,MUG RED,1,2010-01-04 09:01:00,2.50,1.0,Norway\n"
    + '1002,B2,"FRAME 7"", OAK",2.5,2010-01-05 18:00:00,4.00,2.0,France\n'
    + "1003,C3,,5,2010-01-06 10:00:00,0.001,3.0,Malta\n"
    + "C1004,A1,RED MUG,-1,2010-01-07 10:00:00,2.50,,France\n"
    + "1005,A1,RED MUG,abc,2010-01-07 10:00:00,0,,France\n"
    + "1006,A1,RED MUG,1,2010-01-07 10:00:00,0,,France\n"
    + "1007,A1,RED MUG,1,not-a-date,2.50,,France\n"
    + "1008,A1,RED MUG,1,2010-02-30 10:00:00,2.50,4.0,\n"
    + "1009,A1,RED MUG,1,2010-01-07 10:00:00,2.50,4.0,NA\n",
    "2010-02.csv": "country,invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,note\n"
    + "Germany,c1010,A1,RED MUG,4,2010-02-01 08:00:00,2.50,1.0,x\n"
    + "Spain,1011,D4,RED MUG,1,2010-01-31 23:00:00,3.00,1.0,late\n",
    "2010-03.csv": HEADER.replace(",country", "")
    + "1012,A1,RED MUG,1,2010-03-01 10:00:00,2.50,1.0\n",
    "2010-04.csv": HEADER + "C1013,A1,RED MUG,-1,2010-04-01 10:00:00,2.50,1.0,Spain\n",
    "2010-05.csv": HEADER,
    "2010-06.csv": "",
}
# An edit to an ingested file, a corrected file, and a new file with a duplicate, late-arriving rows and a new customer.
SECOND_BATCH_FILES = {
    "2010-02.csv": HEADER + "9999,Z9,IGNORED,1,2010-02-02 08:00:00,99,9,Peru\n",
    "2010-03.csv": HEADER + "1012,A1,RED MUG,1,2010-03-01 10:00:00,2.50,1.0,Italy\n",
    "2010-07.csv": HEADER
    + "1001,A1,RED MUG,50,2010-01-04 09:00:00,2.50,1,Norway\n"
    + "1002,B2,OAK FRAME,1,2010-01-05 08:00:00,4.00,2,France\n"
    + "0990,B2,OAK FRAME,1,2009-12-24 08:00:00,4.00,2,Belgium\n"
    + "1014,E5,TRAY,3,2010-07-01 12:00:00,1.00,5,France\n",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}
_SHEET_SCHEMA = {
    "sheet_row": "bigint",
    "invoice": "string",
    "stockcode": "string",
    "description": "string",
    "quantity": "bigint",
    "invoicedate": "timestamp_ntz",
    "price": "double",
    "customerid": "bigint",
    "country": "string",
}
_TABLE_SCHEMAS = {
    "sales_raw": {
        name: dtype for name, dtype in SALES_RAW.columns.items() if name != "row_seq"
    },
    "sales_valid": {
        name: dtype for name, dtype in SALES_VALID.columns.items() if name != "raw_id"
    },
    "ingestion_log": INGESTION_LOG.columns,
    "landing_files": {"file_name": "string", "content": "string"},
    "landing_updates": {"file_name": "string", "content": "string"},
    "workbook_year1": _SHEET_SCHEMA,
    "workbook_year2": {**_SHEET_SCHEMA, "order_note": "string"},
    "erasure_requests": {"request_id": "bigint", "customer_id": "bigint"},
}

# The last two codes sort one way by code point and the other way in UTF-16.
_STOCK_CODES = [
    "A1",
    "a1",
    "A1 ",
    "007",
    "7",
    "",
    "B2",
    "C3",
    "D4",
    "\N{FULLWIDTH DIGIT ONE}",
    "\N{WRAPPED PRESENT}",
]
_ACCENTED = ["\N{LATIN CAPITAL LETTER E WITH ACUTE}", "E\N{COMBINING ACUTE ACCENT}"]
_DESCRIPTIONS = [
    None,
    "",
    " ",
    "\t",
    "MUG",
    "mug",
    'TRAY 7", OAK',
    "TWO\nLINES",
    "END\r",
    "S\\M",
    "NA",
    *_ACCENTED,
]
_COUNTRIES = ["Norway", "Norway", "Norway", "norway", " Norway", "", "Perú"]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "-1",
    "2.5",
    "0.5",
    " 3 ",
    "1e1",
    "1,200",
    "ten",
    "0.005",
    "2147483648",
    "99999999999",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "2023-02-29 10:00:00",
    "01/02/2024 10:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
_START_TIME = datetime(2023, 11, 30, 22)
_Sale = namedtuple("_Sale", "invoice code name time customer country")


def write_snapshot(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all eight snapshot tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with ties, duplicates, nulls, extreme values, date gaps, unusual file names and customer skew."""
    rng = Random(7)
    history = list(
        {
            (sale.invoice, sale.code, sale.time): sale
            for sale in _generate_sales(rng, 150)
        }.values()
    )
    raw_rows = [
        _to_raw_fields(rng, sale)
        for sale in rng.sample(history, 40) + _generate_sales(rng, 90)
    ]
    raw_rows += [
        ("C" + str(row[0]), *row[1:3], "-1", *row[4:])
        for row in rng.sample(raw_rows, 40)
    ]
    raw_rows += (
        rng.sample(raw_rows, 60)
        + [("77", "A1", "MUG", "1", "2024-01-01 10:00:00", "2", "1", "Norway")] * 100
    )
    source_files = [
        "old.csv",
        "new 1.csv",
        "new+2.csv",
        "NEW 1.csv",
        "half loaded.csv",
        "cut off.csv",
    ]
    raw_ids = rng.sample(range(-50, 10**6), len(raw_rows) - 1) + [2**40]

    def generate_csv() -> str:
        return _to_csv([_to_raw_fields(rng, sale) for sale in _generate_sales(rng, 2)])

    edge_case_names = [
        "a b+c%20.csv",
        "_under.csv",
        ".dot.csv",
        "10:30.csv",
        "[x]{y}*?.csv",
        "k=v.csv",
        "été's.csv",
    ]
    ignored_names = ["LOUD.CSV", "next.csv.tmp", "old/nested.csv", "../outside.csv"]
    landing_files = {
        **FIRST_BATCH_FILES,
        **{
            name: generate_csv()
            for name in [
                *edge_case_names,
                *ignored_names,
                "old.csv",
                "half loaded.csv",
                "retried.csv",
            ]
        },
        "marked.csv": BYTE_ORDER_MARK
        + " \t\r\n"
        + generate_csv()
        + "\n,,,,,,,\nshort,row\n"
        + HEADER
        + '1,"a"b"c,d"e',
        "twice.csv": "quantity," + HEADER + "4,1,A1,x,5,2024-01-02 10:00:00,1,1,Norway",
        "wide.csv": generate_csv() + ",,,,,,,,\n",
        "cut off.csv": generate_csv() + '1,A1,"never closed\n',
        "cut header.csv": 'invoice_no,"stock',
        "blank.csv": " \n\n",
    }
    ingestion_log = [
        (1, "old.csv", _START_TIME, 3, "success", None),
        (2, "retried.csv", _START_TIME, 0, "failed", "made-up error"),
        (3, "wide.csv", _START_TIME, None, "failed", None),
        (9, "new 1.csv", _START_TIME, None, "success", None),
        (10, "new+2.csv", _START_TIME, 10**6, "success", None),
        (11, "gone.csv", _START_TIME, 5, "success", None),
        (12, "twice.csv", _START_TIME, 5, "SUCCESS", None),
    ]
    sheet_rows = [_to_sheet_row(rng, sale) for sale in _generate_sales(rng, 40)]
    return {
        "sales_valid": [
            _to_staged_row(rng, n, sale)
            for n, sale in enumerate(rng.sample(history, len(history)))
        ],
        "sales_raw": [
            (n, *row, rng.choice(source_files), _START_TIME + timedelta(hours=n % 5))
            for n, row in zip(raw_ids, raw_rows)
        ],
        "ingestion_log": ingestion_log,
        "landing_files": list(landing_files.items()),
        "landing_updates": list(
            {
                **SECOND_BATCH_FILES,
                "wide.csv": "",
                "cut off.csv": generate_csv(),
            }.items()
        ),
        "workbook_year1": [(3 * n, *row) for n, row in enumerate(sheet_rows[:100])],
        "workbook_year2": [
            (-n, *row, rng.choice(_DESCRIPTIONS))
            for n, row in enumerate(sheet_rows[80:])
        ],
        "erasure_requests": list(enumerate([None, 0, -1, 1, 1, 3, 2**62])),
    }


def _generate_sales(rng: Random, num_invoices: int) -> list[_Sale]:
    sales = []
    for _ in range(num_invoices):
        invoice = rng.choice(["", "", "", "c", " C"]) + str(rng.randrange(120))
        customer = (
            1 if rng.random() < 0.35 else rng.choice([0, -1, 2**33, *range(2, 30)])
        )
        day = rng.choice([*range(95), *range(160, 200), *range(360, 420)])
        time = _START_TIME + timedelta(days=day, hours=rng.randrange(3))
        country = rng.choice(_COUNTRIES)
        for code in rng.choices(
            _STOCK_CODES, weights=range(12, 1, -1), k=rng.choice([1, 2, 4, 9])
        ):
            description = rng.choice(
                _DESCRIPTIONS
                if code in _STOCK_CODES[:3]
                else [None, " ", f"ITEM {_STOCK_CODES.index(code) // 2}"]
            )
            delay = timedelta(hours=rng.choice([0, 0, 1, 24]))
            sales.append(
                _Sale(invoice, code, description, time + delay, customer, country)
            )
    return sales


def _to_staged_row(rng: Random, position: int, sale: tuple) -> tuple:
    invoice, code, description, time, customer, country = sale
    quantity = rng.randrange(4)
    price = Decimal(rng.choice(["0", "0.10", "2.50", "2.50", "2.50", "12.50", "250"]))
    revenue = rng.choice(
        [quantity * price] * 8 + [Decimal("-1.25"), Decimal("9999999.99")]
    )
    loaded_at = time + timedelta(days=rng.choice([-20, 1, 1, 45]))
    load_seq = position**3 - 100
    description = None if code == "D4" else description
    return (
        load_seq,
        invoice,
        code,
        description,
        quantity,
        time,
        price,
        customer,
        country,
        revenue,
        "old.csv",
        loaded_at,
    )


def _to_raw_fields(rng: Random, sale: tuple) -> tuple:
    invoice, code, description, time, customer, country = sale
    clean_fields = (
        invoice,
        code,
        description,
        str(rng.randrange(1, 20)),
        str(time),
        "1.115",
        f"{customer}.0",
        country,
    )
    edge_cases = (
        [None],
        [None, "NEW"],
        _DESCRIPTIONS,
        _EDGE_CASE_NUMBERS,
        _EDGE_CASE_TIMESTAMPS,
        _EDGE_CASE_NUMBERS,
        _EDGE_CASE_NUMBERS,
        [None, "Chad"],
    )
    return tuple(
        rng.choice(choices) if rng.random() < 0.1 else value
        for value, choices in zip(clean_fields, edge_cases)
    )


def _to_sheet_row(rng: Random, sale: tuple) -> tuple:
    invoice, code, description, time, customer, country = sale
    price = rng.choice([2.55, 0.1 + 0.2, 0.0, 0.0005, 12345678.9])
    row = (
        invoice,
        code,
        description,
        rng.randrange(-1, 9),
        time.replace(microsecond=999_999),
        price,
        customer,
        country,
    )
    return tuple(None if rng.random() < 0.04 else value for value in row)


def _to_csv(rows: Sequence[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([LINE_FIELDS, *rows])
    return buffer.getvalue()
