"""DuckDB reference queries that compute the expected audit results from a snapshot's tables. Used only by tests."""

from __future__ import annotations

from tillhouse.plans.sql import (
    ADDED_LINES,
    CLASSIFIED_ROWS,
    FIELD_NAMES_LITERAL,
    FIELDS,
    IS_STORABLE,
    classified_rows_sql,
    csv_records_sql,
    money_sql,
    number,
    storable_lines_sql,
    time,
    unstaged_rows_sql,
)
from tillhouse.schemas import LINE_FIELDS

_VALID_ROWS = f"(SELECT * FROM ({CLASSIFIED_ROWS}) WHERE reject_reason IS NULL)"

HEADER_DRIFT = f"""
SELECT file_name, len(header)::INT AS column_count,
       [name FOR name IN {FIELD_NAMES_LITERAL} IF NOT list_contains(header, name)] AS missing_columns,
       [name FOR name, i IN header IF NOT list_contains({FIELD_NAMES_LITERAL}, name) OR list_position(header, name) < i]
           AS extra_columns,
       header = {FIELD_NAMES_LITERAL} AS is_standard
FROM (SELECT file_name, coalesce(fields, []) AS header
      FROM landing_files
      LEFT JOIN (SELECT * FROM ({csv_records_sql("landing_files")}) WHERE record_no = 0 AND NOT is_cut_off)
      USING (file_name))
WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
"""

PENDING_BATCH_COUNTS = f"""
SELECT count(DISTINCT source_file) AS file_count, count(*) - count(reject_reason) AS valid_rows,
       count(reject_reason) AS rejected_rows
FROM ({classified_rows_sql(unstaged_rows_sql("sales_raw"))})
"""

RULE_OVERLAPS = f"""
SELECT coalesce(starts_with(invoice_no, 'C'), false) AS cancelled_order, coalesce(q <= 0, true) AS invalid_quantity,
       coalesce(p <= 0, true) AS invalid_unit_price, c IS NULL AS missing_customer_id,
       t IS NULL AS invalid_invoice_date, country IS NULL AS missing_country, count(*) AS row_count
FROM ({CLASSIFIED_ROWS}) GROUP BY ALL
"""

_FIELD_PARSERS = {
    "quantity": number,
    "unit_price": number,
    "customer_id": number,
    "invoice_date": time,
}
COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{field}' AS column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value IS NOT NULL AND {_FIELD_PARSERS.get(field, str)("value")} IS NULL), 0)::BIGINT
           AS unreadable_count,
       count(value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT {field} AS value, count(*) AS n FROM sales_raw GROUP BY ALL)
""" for field in LINE_FIELDS)

MISSING_REQUIRED_VALUES = f"""
SELECT id AS raw_id, 'invoice_no' AS column_name, source_file FROM {_VALID_ROWS} WHERE invoice_no IS NULL
UNION ALL SELECT id, 'stock_code', source_file FROM {_VALID_ROWS} WHERE stock_code IS NULL
"""

OVERFLOWING_VALUES = f"""
SELECT id AS raw_id, 'quantity' AS column_name, source_file FROM {_VALID_ROWS} WHERE trunc(q) > 2147483647
UNION ALL SELECT id, 'unit_price', source_file FROM {_VALID_ROWS} WHERE round(p, 2) >= 10000000000
UNION ALL SELECT id, 'revenue', source_file FROM {_VALID_ROWS} WHERE round(q * p, 2) >= 1000000000000
"""

KEY_COLLISIONS = f"""
SELECT 'staging' AS key_name, invoice_no, stock_code, t AS key_time, count(*) AS row_count
FROM {_VALID_ROWS} WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'fact', invoice_no, stock_code, invoice_date::DATE::TIMESTAMP, count(*)
FROM sales_valid GROUP BY ALL HAVING count(*) > 1
"""

_DIMENSION = (
    "unnest(['dim_customer', 'dim_product', 'dim_date', 'dim_geography']) AS dimension"
)
UNKNOWN_DIMENSION_KEYS = f"""
SELECT dimension, missing_key, count(*) AS row_count
FROM (SELECT {_DIMENSION}, unnest([trunc(c)::BIGINT::TEXT, stock_code, t::DATE::TEXT, country]) AS missing_key
      FROM {_VALID_ROWS})
ANTI JOIN (SELECT {_DIMENSION},
                  unnest([customer_id::TEXT, stock_code, invoice_date::DATE::TEXT, country]) AS missing_key
           FROM sales_valid) USING (dimension, missing_key)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

FILE_ROW_OUTCOMES = f"""
WITH fates AS (
    SELECT source_file, revenue,
           CASE WHEN source_file IN (SELECT source_file FROM sales_valid) THEN 'skipped'
                WHEN reject_reason IS NOT NULL THEN 'rejected'
                WHEN NOT {IS_STORABLE} THEN 'unstorable'
                WHEN raw_id IS NULL THEN 'duplicate' ELSE 'added' END AS fate
    FROM ({CLASSIFIED_ROWS}) LEFT JOIN (SELECT raw_id, revenue FROM ({ADDED_LINES})) ON raw_id = id)
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (fate = 'skipped') AS skipped_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows, count(*) FILTER (fate = 'unstorable') AS unstorable_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) FILTER (fate = 'added') AS added_rows,
       {money_sql("sum(revenue)")} AS added_revenue
FROM fates GROUP BY source_file
"""

INGESTION_LOG_RECONCILIATION = """
SELECT source_file, row_count AS logged_rows, coalesce(n, 0) AS raw_rows,
       CASE WHEN status IS NULL THEN 'unlogged' WHEN logged_rows IS NULL THEN 'uncounted'
            WHEN raw_rows = logged_rows THEN 'match' WHEN raw_rows = 0 THEN 'absent'
            WHEN raw_rows > logged_rows THEN 'surplus' ELSE 'short' END AS verdict
FROM (SELECT * FROM ingestion_log WHERE status = 'success')
FULL JOIN (SELECT source_file, count(*) AS n FROM sales_raw GROUP BY ALL) USING (source_file)
"""

DROPPED_DUPLICATES = f"""
WITH kept AS (
    SELECT 'staging' AS kept_in, * FROM sales_valid
    UNION ALL BY NAME SELECT 'batch' AS kept_in, * FROM ({ADDED_LINES}))
SELECT line.raw_id, invoice_no, stock_code, invoice_date, kept_in, kept.source_file AS kept_file,
       kept.revenue AS kept_revenue, line.revenue AS dropped_revenue,
       (line.quantity, line.unit_price, line.revenue, line.customer_id, line.country)
           <> (kept.quantity, kept.unit_price, kept.revenue, kept.customer_id, kept.country) AS differs
FROM ({storable_lines_sql(unstaged_rows_sql("sales_raw"))}) line JOIN kept USING (invoice_no, stock_code, invoice_date)
WHERE line.raw_id IS DISTINCT FROM kept.raw_id
"""

FACT_REVENUE_GAP = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month_key, count(*) AS staged_rows,
       {money_sql("sum(revenue)")} AS staged_revenue, count(*) FILTER (n = 1) AS fact_rows,
       {money_sql("sum(revenue) FILTER (n = 1)")} AS fact_revenue, {money_sql("sum(revenue) FILTER (n > 1)")} AS revenue_gap,
       count(DISTINCT invoice_no) FILTER (n > 1) AS affected_orders
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date::DATE ORDER BY load_seq) AS n
      FROM sales_valid)
GROUP BY month_key
"""

RESTATEMENTS = f"""
WITH lines AS (
    SELECT *, strftime(invoice_date, '%Y-%m') AS month_key, strftime(loaded_at, '%Y-%m') AS load_month,
           date_diff('month', date_trunc('month', invoice_date), date_trunc('month', loaded_at))::INT AS lag_months
    FROM sales_valid),
loads AS (
    SELECT month_key, load_month, lag_months, count(*) AS line_count, {money_sql("sum(revenue)")} AS revenue
    FROM lines GROUP BY ALL)
SELECT loads.*, {money_sql("sum(lines.revenue)")} AS revenue_to_date, count(DISTINCT invoice_no) AS orders_to_date
FROM loads JOIN lines ON lines.month_key = loads.month_key AND lines.load_month <= loads.load_month
GROUP BY ALL
"""

DESCRIPTION_CONFLICTS = """
SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY line_count DESC, description) = 1 AS is_chosen,
       count(*) OVER (PARTITION BY description) - 1 AS other_codes
FROM (SELECT stock_code, description, count(*) AS line_count,
             min(invoice_date) AS first_seen, max(invoice_date) AS last_seen
      FROM sales_valid WHERE description IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY stock_code) > 1
"""

PRICE_OUTLIERS = """
SELECT load_seq, invoice_no, stock_code, unit_price, median_price, revenue
FROM sales_valid
JOIN (SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
      FROM sales_valid GROUP BY stock_code) USING (stock_code)
WHERE median_price > 0 AND (unit_price > 5 * median_price OR 5 * unit_price < median_price)
"""

RESENT_FILES = f"""
WITH traced AS (
    SELECT source_file, nullif(first(source_file) OVER (PARTITION BY {FIELDS} ORDER BY id), source_file) AS original
    FROM sales_raw)
SELECT source_file, count(*) AS raw_rows, count(original) AS resent_rows,
       first(original ORDER BY n DESC, original) AS main_original
FROM (SELECT *, count(original) OVER (PARTITION BY source_file, original) AS n FROM traced)
GROUP BY source_file HAVING resent_rows > 0
"""

SHEET_OVERLAPS = """
SELECT invoicedate::DATE AS date_key, count(*) AS row_count, count(*) FILTER (sheets = 1) AS unmatched_rows
FROM (SELECT *, count(DISTINCT sheet) OVER same_line AS sheets
      FROM (SELECT 1 AS sheet, * FROM workbook_year1 UNION ALL BY NAME SELECT 2 AS sheet, * FROM workbook_year2)
      WINDOW same_line AS (
          PARTITION BY invoice, stockcode, description, quantity, invoicedate, price, customerid, country))
WHERE invoicedate IS NOT NULL GROUP BY date_key HAVING count(DISTINCT sheet) > 1
"""

REVENUE_ANOMALIES = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE AS date_key
    FROM sales_valid),
sales AS (
    SELECT country, invoice_date::DATE AS date_key, sum(revenue) AS revenue, count(DISTINCT invoice_no) AS orders
    FROM sales_valid GROUP BY ALL),
days AS (
    SELECT country, date_key, {money_sql("sum(revenue)")} AS revenue, coalesce(sum(orders), 0)::BIGINT AS orders,
           date_key IN (SELECT date_key FROM sales) AS is_open
    FROM (SELECT date_key, unnest((SELECT list(DISTINCT country) FROM sales)) AS country FROM calendar)
    LEFT JOIN sales USING (country, date_key) GROUP BY date_key, ROLLUP (country)),
earlier AS (
    SELECT country, revenue, orders, date_key AS day, date_key + 7 * unnest(range(1, 17))::INT AS date_key
    FROM days WHERE is_open),
usual AS (
    SELECT country, date_key, list_sort(list(revenue ORDER BY day DESC)[:8])[4] AS usual_revenue,
           list_sort(list(orders ORDER BY day DESC)[:8])[4] AS usual_orders
    FROM earlier GROUP BY ALL HAVING count(*) >= 8),
valued AS (SELECT *, CASE WHEN revenue > 0 THEN ln(revenue::DOUBLE / orders) END AS value FROM days),
spreads AS (
    SELECT country, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM valued GROUP BY ALL HAVING count(value) >= 16),
scored AS (
    SELECT v.*, usual_revenue, usual_orders, 2 * (sqrt(orders + 0.375) - sqrt(usual_orders + 0.375)) AS by_count,
           (value - q[2]) / greatest((q[3] - q[1]) / 1.349, ln(4) / 3.5) AS by_value,
           count_if(NOT is_open) OVER (PARTITION BY v.country, strftime(v.date_key, '%m%d')) > 1 AS is_holiday
    FROM valued v LEFT JOIN spreads USING (country)
    LEFT JOIN usual u ON u.country IS NOT DISTINCT FROM v.country AND u.date_key = v.date_key)
SELECT country, date_key, revenue, usual_revenue, orders, usual_orders,
       CASE WHEN country IS NULL THEN if(NOT is_open AND NOT is_holiday AND by_count < -3.5, 'no_sales', NULL)
            WHEN NOT is_open THEN NULL
            WHEN by_count < -3.5 AND 4 * orders < usual_orders THEN 'drop'
            WHEN by_count > 3.5 AND orders > 4 * usual_orders THEN 'spike'
            WHEN by_value > 3.5 THEN 'value_spike'
            WHEN by_value < -3.5 AND orders > 1 THEN 'value_drop' END AS kind,
       if(kind LIKE 'value%', by_value, by_count) AS score
FROM scored WHERE kind IS NOT NULL
"""
