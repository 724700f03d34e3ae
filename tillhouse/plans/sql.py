"""Reference DuckDB queries over a snapshot's tables that define the expected output of the batch jobs.

The queries are kept as simple as possible. Tests compare each job with its query; the library never runs them.
"""

from __future__ import annotations

from tillhouse.functions.parsing import MISSING_VALUE_MARKERS
from tillhouse.schemas import LINE_FIELDS

FIELDS = ", ".join(LINE_FIELDS)
FIELD_NAMES_LITERAL = str(list(LINE_FIELDS))
_MISSING_VALUES = str(("", *MISSING_VALUE_MARKERS))


def number(text: str) -> str:
    space = r"[ \t\n\r\f\v]"
    pattern = rf"{space}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{space}*"
    value = f"TRY_CAST(regexp_replace({text}, '{space}', '', 'g') AS DECIMAL(18,6))"
    return f"CAST(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END AS DECIMAL(19,6))"


def time(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    is_timestamp = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_timestamp} THEN TRY_CAST({text} AS TIMESTAMP) END"


def segment_sql(orders: str) -> str:
    return f"CASE WHEN {orders} > 4 THEN 'Loyal' WHEN {orders} > 1 THEN 'Repeat' WHEN {orders} = 1 THEN 'One-time' END"


def elapsed_days_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def money_sql(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(24,2))"


def dim_product_sql(staged: str) -> str:
    return f"""
SELECT stock_code, first(description ORDER BY description IS NULL, lines DESC, description) AS description
FROM (SELECT stock_code, description, count(*) AS lines FROM {staged} GROUP BY ALL)
GROUP BY stock_code
"""


def dim_customer_sql(staged: str) -> str:
    return f"""
SELECT customer_id, arg_max(country, load_seq) AS country,
       min(invoice_date)::DATE AS first_purchase_date, max(invoice_date)::DATE AS last_purchase_date,
       count(DISTINCT invoice_no) AS total_orders, {segment_sql("total_orders")} AS customer_segment
FROM {staged} GROUP BY customer_id
"""


def fact_sales_sql(staged: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY load_seq) AS id, invoice_no, customer_id, stock_code,
       invoice_date::DATE AS date_key, country, quantity, unit_price, revenue
FROM (SELECT * FROM {staged}
      QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date::DATE ORDER BY load_seq) = 1)
"""


def customer_rfm_sql(staged: str) -> str:
    return f"""
SELECT customer_id, {elapsed_days_sql("max(invoice_date)", "max(max(invoice_date)) OVER ()")} AS recency_days,
       count(DISTINCT invoice_no) AS frequency, {money_sql("sum(revenue)")} AS monetary,
       frequency > 1 AS is_repeat_customer, {segment_sql("frequency")} AS segment
FROM {staged} GROUP BY customer_id
"""


def sales_monthly_sql(staged: str) -> str:
    return f"""
SELECT strftime(invoice_date, '%Y-%m') AS month_key, {money_sql("sum(revenue)")} AS revenue,
       count(DISTINCT invoice_no) AS order_count, sum(revenue)::DOUBLE / order_count AS avg_order_value
FROM {staged} GROUP BY month_key
"""


def _derived_totals_sql(staged: str) -> str:
    return f"""
SELECT 'dw.fact_sales' AS table_name, count(*) AS row_count, sum(revenue)::DECIMAL(24,2) AS revenue
FROM ({fact_sales_sql(staged)})
UNION ALL SELECT 'dw.dim_date', count(DISTINCT invoice_date::DATE), NULL FROM {staged}
UNION ALL SELECT 'dw.dim_geography', count(DISTINCT country), NULL FROM {staged}
UNION ALL SELECT 'dw.dim_product', count(DISTINCT stock_code), NULL FROM {staged}
UNION ALL SELECT 'dw.dim_customer', count(DISTINCT customer_id), NULL FROM {staged}
UNION ALL SELECT 'mart.customer_rfm', count(*), sum(monetary)::DECIMAL(24,2) FROM ({customer_rfm_sql(staged)})
UNION ALL SELECT 'mart.sales_monthly', count(*), sum(revenue)::DECIMAL(24,2) FROM ({sales_monthly_sql(staged)})
"""


def classified_rows_sql(raw: str) -> str:
    return f"""
SELECT *, CASE WHEN starts_with(invoice_no, 'C') THEN 'cancelled_order'
               WHEN q IS NULL OR q <= 0 THEN 'invalid_quantity'
               WHEN p IS NULL OR p <= 0 THEN 'invalid_unit_price'
               WHEN c IS NULL THEN 'missing_customer_id'
               WHEN t IS NULL THEN 'invalid_invoice_date'
               WHEN country IS NULL THEN 'missing_country' END AS reject_reason
FROM (SELECT *, {number("quantity")} AS q, {number("unit_price")} AS p,
             {number("customer_id")} AS c, {time("invoice_date")} AS t
      FROM {raw})
"""


IS_STORABLE = """(invoice_no IS NOT NULL AND stock_code IS NOT NULL AND trunc(abs(q)) <= 2147483647
    AND round(p, 2) < 10000000000 AND round(abs(q) * p, 2) < 1000000000000)"""


def storable_lines_sql(raw: str) -> str:
    return f"""
SELECT id AS raw_id, invoice_no, stock_code, description, trunc(q)::INT AS quantity, t AS invoice_date,
       round(p, 2)::DECIMAL(12,2) AS unit_price, trunc(c)::BIGINT AS customer_id, country,
       round(q * p, 2)::DECIMAL(14,2) AS revenue, source_file
FROM ({classified_rows_sql(raw)}) WHERE reject_reason IS NULL AND {IS_STORABLE}
"""


def unstaged_rows_sql(raw: str) -> str:
    return f"(SELECT * FROM {raw} WHERE source_file NOT IN (SELECT source_file FROM sales_valid))"


def _deduplicated_lines_sql(raw: str) -> str:
    return f"""
SELECT * FROM ({storable_lines_sql(raw)})
QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date ORDER BY raw_id) = 1
"""


def _added_lines_sql(raw: str) -> str:
    return f"""
SELECT * FROM ({_deduplicated_lines_sql(unstaged_rows_sql(raw))}) ANTI JOIN sales_valid USING (invoice_no, stock_code, invoice_date)
"""


def _merged_staging_sql(raw: str) -> str:
    return f"""(
SELECT * EXCLUDE (load_seq), row_number() OVER (ORDER BY raw_id NULLS FIRST, load_seq) AS load_seq
FROM (SELECT * FROM sales_valid UNION ALL BY NAME {_added_lines_sql(raw)})
)"""


def csv_records_sql(files: str) -> str:
    """Return SQL that parses landing files into records: ``file_name``, ``record_no``, ``fields``, ``is_cut_off``."""
    quoted = r'"(?:[^"]|"")*'
    field = rf'(?:{quoted}(?:"|$))?[^,\n]*'
    terminated_field = rf'(?:{quoted}"(?:[^",][^,]*)?|[^",][^,]*|)'
    quoted_parts = r'(?s)^"((?:[^"]|"")*)"?(.*)'
    return rf"""
WITH texts AS (
    SELECT file_name,
           regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '{field}(?:,{field})*(?:\n|$)') AS lines
    FROM {files} WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')),
lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM texts),
records AS (
    SELECT file_name, line_no, regexp_replace(line, '\r?\n$', '') AS record FROM lines)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
       [CASE WHEN starts_with(f, '"')
             THEN replace(regexp_extract(f, '{quoted_parts}', 1), '""', '"') || regexp_extract(f, '{quoted_parts}', 2)
             ELSE f END
        FOR f IN regexp_extract_all(',' || record, ',({field})', 1)] AS fields,
       NOT regexp_full_match(record, '{terminated_field}(?:,{terminated_field})*') AS is_cut_off
FROM records WHERE NOT regexp_full_match(record, '[ \t]*')
"""


def _file_outcomes_sql(files: str, already_loaded: str) -> str:
    return f"""
WITH checked AS (
    SELECT file_name, arg_min(fields, record_no) AS header, count(*) - 1 AS data_records,
           NOT bool_or(is_cut_off) AND list_has_all(header, {FIELD_NAMES_LITERAL})
               AND max(len(fields)) <= len(header) AS is_good
    FROM ({csv_records_sql(files)}) GROUP BY file_name)
SELECT file_name AS source_file, header,
       CASE WHEN was_loaded THEN 'skipped' WHEN is_good THEN 'loaded' ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN data_records ELSE 0 END AS row_count
FROM (SELECT file_name, file_name IN ({already_loaded}) AS was_loaded FROM {files}) LEFT JOIN checked USING (file_name)
WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
"""


def _text_or_null_sql(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {_MISSING_VALUES} THEN {text} END"


DIM_DATE = """
SELECT DISTINCT invoice_date::DATE AS date_key, year(date_key)::INT AS year, month(date_key)::INT AS month,
       monthname(date_key) AS month_name, quarter(date_key)::INT AS quarter, dayname(date_key) AS day_of_week
FROM sales_valid
"""
DIM_GEOGRAPHY = "SELECT DISTINCT country, country AS region FROM sales_valid"
DIM_PRODUCT = dim_product_sql("sales_valid")
DIM_CUSTOMER = dim_customer_sql("sales_valid")
FACT_SALES = fact_sales_sql("sales_valid")
CUSTOMER_RFM = customer_rfm_sql("sales_valid")
SALES_MONTHLY = sales_monthly_sql("sales_valid")

DERIVED_TABLE_TOTALS = _derived_totals_sql("sales_valid")

RESTORED_ROW_COUNTS = """
SELECT 'meta' AS layer, 'ingestion_log' AS table_name, count(*) AS row_count FROM ingestion_log
UNION ALL SELECT 'raw', 'sales_raw', count(*) FROM sales_raw
UNION ALL SELECT 'staging', 'sales_valid', count(*) FROM sales_valid
UNION ALL SELECT 'staging', 'rejected_records', 0
UNION ALL SELECT 'dw', unnest(['dim_customer', 'dim_product', 'dim_date', 'dim_geography', 'fact_sales']), 0
UNION ALL SELECT 'mart', unnest(['customer_rfm', 'sales_monthly']), 0
"""

CLASSIFIED_ROWS = classified_rows_sql("sales_raw")
REJECTED_ROWS = f"""
SELECT id AS raw_id, {FIELDS}, reject_reason, source_file FROM ({CLASSIFIED_ROWS}) WHERE reject_reason IS NOT NULL
"""
UNSTORABLE_ROWS = f"""
SELECT id AS raw_id, {FIELDS},
       list_where(['invoice_no', 'stock_code', 'quantity', 'unit_price', 'revenue'],
                  [invoice_no IS NULL, stock_code IS NULL, trunc(q) > 2147483647, round(p, 2) >= 10000000000,
                   round(q * p, 2) >= 1000000000000]) AS unfit_columns,
       source_file
FROM ({CLASSIFIED_ROWS}) WHERE reject_reason IS NULL AND NOT {IS_STORABLE}
"""
ADDED_LINES = _added_lines_sql("sales_raw")

MERGED_STAGING = _merged_staging_sql("sales_raw")
MERGED_FACT_SALES = fact_sales_sql(MERGED_STAGING)
MERGED_DIM_CUSTOMER = dim_customer_sql(MERGED_STAGING)
MERGED_CUSTOMER_RFM = customer_rfm_sql(MERGED_STAGING)
MERGED_DIM_PRODUCT = f"""
SELECT stock_code, merged.description,
       CASE WHEN earlier.stock_code IS NULL THEN 'inserted'
            WHEN earlier.description IS DISTINCT FROM merged.description THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM ({dim_product_sql(MERGED_STAGING)}) merged LEFT JOIN ({DIM_PRODUCT}) earlier USING (stock_code)
"""
MERGED_SALES_MONTHLY = f"""
SELECT merged.*, {money_sql("merged.revenue - coalesce(earlier.revenue, 0)")} AS added_revenue,
       merged.order_count - coalesce(earlier.order_count, 0) AS added_orders
FROM ({sales_monthly_sql(MERGED_STAGING)}) merged LEFT JOIN ({SALES_MONTHLY}) earlier USING (month_key)
"""

_LOGGED_AS_LOADED = "SELECT source_file FROM ingestion_log WHERE status = 'success'"
FILE_OUTCOMES = _file_outcomes_sql("landing_files", _LOGGED_AS_LOADED)

_BOUND_FIELDS = ", ".join(
    f"{_text_or_null_sql(f"fields[list_position(header, '{f}')]")} AS {f}"
    for f in LINE_FIELDS
)
LOADED_ROWS = f"""
SELECT source_file, record_no AS row_seq, {_BOUND_FIELDS}
FROM ({csv_records_sql("landing_files")}) JOIN ({FILE_OUTCOMES}) ON file_name = source_file
WHERE outcome = 'loaded' AND record_no > 0
"""

LOAD_SUMMARY = f"""
SELECT outcome, count(source_file) AS file_count, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM (SELECT unnest(['loaded', 'skipped', 'failed']) AS outcome) LEFT JOIN ({FILE_OUTCOMES}) USING (outcome)
GROUP BY outcome
"""

LOG_AFTER_LOAD = f"""
SELECT source_file, status, row_count, error_message IS NOT NULL AS has_error, false AS is_new FROM ingestion_log
UNION ALL
SELECT source_file, status, row_count, status = 'failed', true
FROM (SELECT *, replace(outcome, 'loaded', 'success') AS status FROM ({FILE_OUTCOMES}) WHERE outcome <> 'skipped')
ANTI JOIN ingestion_log USING (source_file, status)
"""

_LOADED_BY_FIRST_RUN = f"{_LOGGED_AS_LOADED} UNION SELECT source_file FROM first_run WHERE outcome = 'loaded'"
TWO_LOAD_OUTCOMES = f"""
WITH first_run AS ({FILE_OUTCOMES}),
second_folder AS (
    SELECT * FROM landing_updates UNION ALL SELECT * FROM landing_files ANTI JOIN landing_updates USING (file_name)),
second_run AS ({_file_outcomes_sql("second_folder", _LOADED_BY_FIRST_RUN)})
SELECT 1 AS run_no, source_file, outcome, row_count AS raw_rows FROM first_run
UNION ALL
SELECT 2, source_file, second_run.outcome, second_run.row_count + coalesce(first_run.row_count, 0)
FROM second_run LEFT JOIN first_run USING (source_file)
"""

_AFTER_DAILY_RUN = f"""
WITH raw AS MATERIALIZED (
    SELECT * EXCLUDE (id), row_number() OVER (ORDER BY id NULLS LAST, source_file, row_seq) AS id
    FROM (SELECT * FROM sales_raw
          WHERE source_file NOT IN (SELECT source_file FROM ({FILE_OUTCOMES}) WHERE outcome = 'loaded')
          UNION ALL BY NAME {LOADED_ROWS})),
staging AS MATERIALIZED {_merged_staging_sql("raw")}
"""
MONTHLY_AFTER_DAILY_RUN = _AFTER_DAILY_RUN + sales_monthly_sql("staging")
TOTALS_AFTER_DAILY_RUN = _AFTER_DAILY_RUN + _derived_totals_sql("staging")
ROW_COUNTS_AFTER_DAILY_RUN = f"""{_AFTER_DAILY_RUN}
SELECT 'meta.ingestion_log' AS table_name, count(*) AS row_count FROM ({LOG_AFTER_LOAD})
UNION ALL SELECT 'raw.sales_raw', count(*) FROM raw
UNION ALL SELECT 'staging.sales_valid', count(*) FROM staging
UNION ALL SELECT 'staging.rejected_records', count(reject_reason) FROM ({classified_rows_sql(unstaged_rows_sql("raw"))})
UNION ALL SELECT 'dw.dim_customer', count(DISTINCT customer_id) FROM staging
UNION ALL SELECT 'dw.dim_product', count(DISTINCT stock_code) FROM staging
UNION ALL SELECT 'dw.dim_date', count(DISTINCT invoice_date::DATE) FROM staging
UNION ALL SELECT 'dw.dim_geography', count(DISTINCT country) FROM staging
UNION ALL SELECT 'dw.fact_sales', count(*) FROM ({fact_sales_sql("staging")})
UNION ALL SELECT 'mart.customer_rfm', count(DISTINCT customer_id) FROM staging
UNION ALL SELECT 'mart.sales_monthly', count(*) FROM ({sales_monthly_sql("staging")})
"""

EXPORTED_LINES = """
SELECT strftime(invoicedate, '%Y-%m') AS month_key,
       row_number() OVER (PARTITION BY month_key ORDER BY sheet_no, sheet_row) AS row_seq,
       nullif(invoice, '') AS invoice_no, nullif(stockcode, '') AS stock_code, nullif(description, '') AS description,
       quantity, date_trunc('second', invoicedate) AS invoice_date, price AS unit_price, customerid AS customer_id,
       nullif(country, '') AS country, nullif(order_note, '') AS order_note
FROM (SELECT 1 AS sheet_no, * FROM workbook_year1 UNION ALL BY NAME SELECT 2 AS sheet_no, * FROM workbook_year2)
WHERE invoicedate IS NOT NULL
"""

_EXPORTED_TEXT = ", ".join(
    f"{_text_or_null_sql(f'{f}::VARCHAR')} AS {f}" for f in LINE_FIELDS
)
BACKFILLED_CUSTOMER_RFM = f"""
WITH raw AS (
    SELECT row_number() OVER (ORDER BY month_key, row_seq) AS id, month_key AS source_file, {_EXPORTED_TEXT}
    FROM ({EXPORTED_LINES}))
{customer_rfm_sql(f"({_deduplicated_lines_sql('raw')})")}
"""

_LINE_KEY = "invoice_no, stock_code, invoice_date"
_LINE_VALUES = "struct_pack(description, quantity, unit_price, customer_id, country, revenue, source_file)"
RELOADED_LINES = f"""
WITH taken AS (
    SELECT * FROM ({_file_outcomes_sql("landing_files", "''")}) SEMI JOIN sales_valid USING (source_file)
    WHERE outcome = 'loaded'),
raw AS (
    SELECT row_number() OVER (ORDER BY source_file, record_no) AS id, source_file, {_BOUND_FIELDS}
    FROM ({csv_records_sql("landing_files")}) JOIN taken ON file_name = source_file WHERE record_no > 0),
earlier AS (SELECT {_LINE_KEY}, {_LINE_VALUES} AS was FROM sales_valid SEMI JOIN taken USING (source_file)),
others AS (SELECT * FROM sales_valid ANTI JOIN taken USING (source_file)),
later AS (
    SELECT {_LINE_KEY}, {_LINE_VALUES} AS now FROM ({_deduplicated_lines_sql("raw")}) ANTI JOIN others USING ({_LINE_KEY}))
SELECT {_LINE_KEY}, coalesce(now.source_file, was.source_file) AS source_file,
       CASE WHEN now IS NULL THEN 'deleted' WHEN was IS NULL THEN 'inserted'
            WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END AS change_kind,
       was.revenue AS old_revenue, now.revenue AS new_revenue
FROM earlier FULL JOIN later USING ({_LINE_KEY})
"""

RECOVERED_DATES = rf"""
WITH shaped AS (
    SELECT id, {FIELDS}, source_file, regexp_replace(invoice_date, '[0-9]', '9', 'g') AS shape
    FROM ({classified_rows_sql(unstaged_rows_sql("sales_raw"))}) WHERE reject_reason = 'invalid_invoice_date'),
retried AS (
    SELECT * REPLACE (CASE shape
        WHEN '9999-99-99T99:99:99' THEN replace(invoice_date, 'T', ' ')
        WHEN '9999-99-99 99:99' THEN invoice_date || ':00'
        WHEN '9999-99-99' THEN invoice_date || ' 00:00:00'
        WHEN '99/99/9999 99:99' THEN regexp_replace(invoice_date, '(..)/(..)/(....)(.*)', '\3-\2-\1\4:00')
        END AS invoice_date)
    FROM shaped),
added AS (SELECT raw_id, revenue FROM ({_deduplicated_lines_sql("retried")}) ANTI JOIN {MERGED_STAGING} USING ({_LINE_KEY}))
SELECT id AS raw_id, t AS invoice_date,
       coalesce(reject_reason, if(NOT {IS_STORABLE}, 'unstorable', if(revenue IS NULL, 'duplicate', 'staged')))
           AS outcome,
       revenue
FROM ({classified_rows_sql("retried")}) LEFT JOIN added ON added.raw_id = id
"""

_IS_RETAINED = "NOT coalesce({} IN (SELECT customer_id FROM erasure_requests), false)"
ERASED_ROW_COUNTS = f"""
WITH remaining AS (SELECT * FROM sales_valid WHERE {_IS_RETAINED.format("customer_id")}),
raw AS (SELECT reject_reason, {_IS_RETAINED.format("trunc(c)::BIGINT")} AS is_kept FROM ({CLASSIFIED_ROWS})),
counts(table_name, rows_before, rows_after, revenue_after) AS (
    SELECT table_name, earlier.row_count, later.row_count, later.revenue
    FROM ({DERIVED_TABLE_TOTALS}) earlier JOIN ({_derived_totals_sql("remaining")}) later USING (table_name)
    UNION ALL SELECT 'raw.sales_raw', count(*), count(*) FILTER (is_kept), NULL FROM raw
    UNION ALL SELECT 'staging.rejected_records', count(reject_reason), count(reject_reason) FILTER (is_kept), NULL
    FROM raw
    UNION ALL SELECT 'staging.sales_valid', (SELECT count(*) FROM sales_valid), count(*), sum(revenue)::DECIMAL(24,2)
    FROM remaining)
SELECT table_name, rows_before, rows_before - rows_after AS rows_removed, rows_after, revenue_after FROM counts
"""
