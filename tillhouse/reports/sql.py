"""DuckDB reference queries that compute the expected results of the exact reports from a snapshot's tables.

The queries are deliberately naive and would not scale, so they validate the Spark plans independently.
They are only run by tests.
"""

from __future__ import annotations

from tillhouse.plans.sql import (
    CLASSIFIED_ROWS,
    CUSTOMER_RFM,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    IS_STORABLE,
    REJECTED_ROWS,
    SALES_MONTHLY,
    elapsed_days_sql,
    money_sql,
    segment_sql,
)

_REVENUE = f"{money_sql('sum(revenue)')} AS revenue"
_LINES = "(SELECT *, date_trunc('month', invoice_date) AS month FROM sales_valid)"
_CALENDAR = """(
SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE AS date_key
FROM sales_valid)"""
_BASKETS = "(SELECT DISTINCT invoice_no, stock_code FROM sales_valid)"


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Build a SQL expression that divides two integers and rounds half to even (banker's rounding)."""
    quotient = f"(abs({numerator}) // {denominator})"
    remainder = f"(abs({numerator}) % {denominator})"
    return f"(sign({numerator}) * ({quotient} + (2 * {remainder} + {quotient} % 2 > {denominator})::INT))::BIGINT"


SALES_WITH_PRODUCT = f"""
SELECT invoice_no, quantity, unit_price, revenue, country, date_key, description
FROM ({FACT_SALES}) LEFT JOIN ({DIM_PRODUCT}) USING (stock_code)
"""

KPIS = f"""
SELECT total_revenue, orders, customers, 100 * repeaters / nullif(customers, 0) AS repeat_rate,
       format('£{{:,}}', {_divide_half_even("(total_revenue * 100)::HUGEINT", "100")}) AS revenue_text,
       format('{{:,}}', orders) AS orders_text, format('{{:,}}', customers) AS customers_text,
       format('{{:.1f}}%', {_divide_half_even("1000 * repeaters", "nullif(customers, 0)")} / 10) AS repeat_rate_text
FROM (SELECT {money_sql("sum(revenue)")} AS total_revenue, count(DISTINCT invoice_no) AS orders FROM ({FACT_SALES}))
POSITIONAL JOIN (SELECT count(*) AS customers, count(*) FILTER (frequency > 1) AS repeaters FROM ({CUSTOMER_RFM}))
"""

MONTHLY_TREND = f"""
WITH months AS (SELECT *, (month_key || '-01')::DATE AS month FROM ({SALES_MONTHLY}))
SELECT m.month_key, (row_number() OVER (ORDER BY m.month))::INT AS place, m.revenue, m.order_count,
       m.revenue::DOUBLE / nullif(a.revenue, 0) AS vs_prior_month,
       m.revenue::DOUBLE / nullif(b.revenue, 0) AS vs_prior_year
FROM months m
LEFT JOIN months a ON a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.month = m.month - INTERVAL 1 YEAR
"""


def _rank_by(query: str, label_col: str, measure_col: str) -> str:
    return f"SELECT (row_number() OVER (ORDER BY {measure_col} DESC, {label_col}))::INT AS place, * FROM ({query})"


def _top_by_revenue(label_col: str) -> str:
    totals_sql = f"SELECT {label_col}, {_REVENUE} FROM ({SALES_WITH_PRODUCT}) WHERE {label_col} IS NOT NULL GROUP BY ALL"
    return f"{_rank_by(totals_sql, label_col, 'revenue')} QUALIFY place <= 15"


TOP_PRODUCTS = _top_by_revenue("description")
TOP_COUNTRIES = _top_by_revenue("country")
SEGMENT_COUNTS = _rank_by(
    f"SELECT segment, count(*) AS customers FROM ({CUSTOMER_RFM}) GROUP BY ALL",
    "segment",
    "customers",
)
REJECT_SUMMARY = _rank_by(
    f"SELECT reject_reason, count(*) AS row_count FROM ({REJECTED_ROWS}) GROUP BY ALL",
    "reject_reason",
    "row_count",
)

RFM_POINTS = f"SELECT customer_id, recency_days, monetary, frequency, segment FROM ({CUSTOMER_RFM})"

FREQUENCY_DISTRIBUTION = f"""
SELECT least(frequency, 10)::INT AS orders_bucket, count(*) AS customers FROM ({CUSTOMER_RFM}) GROUP BY ALL
"""

RECENCY_HISTOGRAM = f"""
SELECT bin_start, bin_start + width - 1 AS bin_end, count(*) AS customers
FROM (SELECT width, recency_days // width * width AS bin_start
      FROM (SELECT recency_days, max(recency_days) OVER () // 30 + 1 AS width FROM ({CUSTOMER_RFM})))
GROUP BY ALL
"""

_CHARTS = (
    ("monthly_revenue", MONTHLY_TREND, "place", "month_key", "revenue"),
    ("monthly_orders", MONTHLY_TREND, "place", "month_key", "order_count"),
    ("top_products", TOP_PRODUCTS, "place", "description", "revenue"),
    ("top_countries", TOP_COUNTRIES, "place", "country", "revenue"),
    ("segment_counts", SEGMENT_COUNTS, "place", "segment", "customers"),
    (
        "frequency_distribution",
        FREQUENCY_DISTRIBUTION,
        "orders_bucket",
        "orders_bucket",
        "customers",
    ),
    ("recency_histogram", RECENCY_HISTOGRAM, "bin_start", "bin_start", "customers"),
    ("reject_summary", REJECT_SUMMARY, "place", "reject_reason", "row_count"),
)
DASHBOARD_FIGURES = f"""
SELECT 'kpis' AS report, unnest([1, 2, 3, 4]) AS place,
       unnest(['total_revenue', 'orders', 'customers', 'repeat_rate']) AS label,
       unnest([total_revenue::DOUBLE, orders, customers, repeat_rate]) AS amount
FROM ({KPIS})
""" + "".join(
    f"UNION ALL SELECT '{name}', (row_number() OVER (ORDER BY {sort_col}))::INT, {label_col}::TEXT, {measure_col} FROM ({query})\n"
    for name, query, sort_col, label_col, measure_col in _CHARTS
)

COHORT_RETENTION = f"""
WITH members AS (SELECT customer_id, min(month) AS cohort FROM {_LINES} GROUP BY ALL),
cohorts AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, {_REVENUE}, active_customers / cohort_size AS retention
FROM {_LINES} JOIN members USING (customer_id) JOIN cohorts USING (cohort)
GROUP BY cohort, month, cohort_size
"""

BUYER_TYPES = f"""
WITH active AS (SELECT customer_id, list(DISTINCT month) AS months FROM {_LINES} GROUP BY ALL)
SELECT strftime(month, '%Y-%m') AS month_key,
       CASE WHEN month = list_min(months) THEN 'new'
            WHEN list_contains(months, month - INTERVAL 1 MONTH) THEN 'retained'
            ELSE 'reactivated' END AS buyer_type,
       count(DISTINCT customer_id) AS customers, count(DISTINCT (customer_id, invoice_no)) AS order_count, {_REVENUE}
FROM {_LINES} JOIN active USING (customer_id) GROUP BY ALL
"""

PURCHASE_INTERVALS = f"""
WITH orders AS (SELECT customer_id, min(invoice_date) AS time FROM sales_valid GROUP BY customer_id, invoice_no),
gaps AS (
    SELECT customer_id, row_number() OVER w AS n, {elapsed_days_sql("lag(time) OVER w", "time")} AS gap
    FROM orders WINDOW w AS (PARTITION BY customer_id ORDER BY time))
SELECT customer_id, count(*) AS order_count, max(gap) FILTER (n = 2) AS first_gap_days,
       median(gap) AS median_gap_days, max(gap) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING order_count > 1
"""

MONTH_END_SNAPSHOTS = f"""
SELECT strftime(as_of, '%Y-%m') AS month_key, customer_id, {elapsed_days_sql("max(invoice_date)", "as_of")} AS recency_days,
       count(DISTINCT invoice_no) AS frequency, {money_sql("sum(revenue)")} AS monetary,
       frequency > 1 AS is_repeat_customer, {segment_sql("frequency")} AS segment
FROM (SELECT max(invoice_date) AS as_of FROM {_LINES} GROUP BY month) JOIN sales_valid ON invoice_date <= as_of
GROUP BY as_of, customer_id
"""

SEGMENT_MIGRATION = f"""
WITH counts AS (
    SELECT active.month, count(DISTINCT invoice_no) FILTER (lines.month < active.month) AS before,
           count(DISTINCT invoice_no) AS after
    FROM (SELECT DISTINCT customer_id, month FROM {_LINES}) active
    JOIN {_LINES} lines ON lines.customer_id = active.customer_id AND lines.month <= active.month
    GROUP BY active.customer_id, active.month)
SELECT strftime(month, '%Y-%m') AS month_key, coalesce({segment_sql("before")}, 'New') AS from_segment,
       {segment_sql("after")} AS to_segment, count(*) AS customers
FROM counts GROUP BY ALL
"""

_ACTIVE_COUNTS = ", ".join(
    f"count(DISTINCT customer_id) FILTER (day > date_key - {days}) AS active_{days}d"
    for days in (1, 7, 30, 90)
)
ACTIVE_CUSTOMERS = f"""
SELECT date_key, {_ACTIVE_COUNTS}
FROM {_CALENDAR}
LEFT JOIN (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM sales_valid)
    ON day <= date_key AND day > date_key - 90
GROUP BY date_key
"""

COUNTRY_HISTORY = """
WITH marked AS (
    SELECT *, country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date, load_seq)
              AS moved
    FROM sales_valid),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_id ORDER BY invoice_date, load_seq) AS version_no
    FROM marked)
SELECT customer_id, version_no, country, min(invoice_date) AS valid_from,
       lead(min(invoice_date)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to, count(*) AS line_count
FROM numbered GROUP BY customer_id, version_no, country
"""

VALUE_DECILES = f"""
SELECT decile, count(*) AS customers, count(*) FILTER (frequency > 1) AS repeat_customers,
       {money_sql("sum(monetary)")} AS revenue, min(monetary) AS min_monetary,
       sum(monetary)::DOUBLE / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_share
FROM (SELECT *, (10 * (row_number() OVER (ORDER BY monetary DESC, customer_id) - 1) // count(*) OVER () + 1)::INT
                AS decile
      FROM ({CUSTOMER_RFM}))
GROUP BY decile
"""

RFM_SCORES = f"""
SELECT customer_id, recency_days, frequency, monetary,
       (5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () + 1)::INT AS recency_score,
       (5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () + 1)::INT AS frequency_score,
       (5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () + 1)::INT AS monetary_score
FROM ({CUSTOMER_RFM})
"""

STAR_ROLLUP = f"""
SELECT period_key, region, customer_segment, count(*) AS line_count, sum(quantity)::BIGINT AS units, {_REVENUE},
       count(DISTINCT invoice_no) AS order_count
FROM (SELECT *, country AS region,
             unnest([strftime(date_key, '%Y-%m'), strftime(date_key, '%Y-Q') || quarter(date_key),
                     strftime(date_key, '%Y'), 'all']) AS period_key
      FROM ({FACT_SALES}))
JOIN ({DIM_CUSTOMER}) USING (customer_id)
GROUP BY period_key, CUBE (region, customer_segment)
"""

DAILY_REVENUE = f"""
WITH days AS (
    SELECT country, date_key, {_REVENUE}, count(DISTINCT invoice_no) AS order_count
    FROM (SELECT date_key, unnest((SELECT list(DISTINCT country) FROM ({FACT_SALES}))) AS country FROM {_CALENDAR})
    LEFT JOIN ({FACT_SALES}) USING (country, date_key) GROUP BY ALL)
SELECT *, {money_sql("sum(revenue) OVER (PARTITION BY country ORDER BY date_key ROWS 6 PRECEDING)")} AS revenue_7d,
       {money_sql("sum(revenue) OVER (PARTITION BY country ORDER BY date_key ROWS 27 PRECEDING)")} AS revenue_28d
FROM days
"""

INVOICE_TOTALS = f"""
SELECT invoice_no, arg_min(customer_id, load_seq) AS customer_id, arg_min(country, load_seq) AS country,
       min(invoice_date) AS ordered_at, count(*) AS line_count, count(DISTINCT stock_code) AS product_count,
       sum(quantity)::BIGINT AS units, {_REVENUE},
       count(DISTINCT (customer_id, country, invoice_date::DATE)) > 1 AS is_mixed
FROM sales_valid GROUP BY invoice_no
"""

REVENUE_BRIDGE = f"""
WITH sold AS (SELECT month, stock_code, sum(quantity) AS units, {_REVENUE} FROM {_LINES} GROUP BY ALL),
pairs AS (
    SELECT month, this.revenue AS now, prior.revenue AS was,
           floor((this.units - prior.units)::DOUBLE * (prior.revenue * 100)::HUGEINT / nullif(prior.units, 0))::BIGINT
               * 0.01 AS volume
    FROM sold this FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM sold) prior
    USING (month, stock_code))
SELECT strftime(month, '%Y-%m') AS month_key, {money_sql("sum(was)")} AS prior_revenue,
       {money_sql("sum(now) FILTER (was IS NULL)")} AS gained_products,
       {money_sql("-sum(was) FILTER (now IS NULL)")} AS lost_products, {money_sql("sum(volume)")} AS volume_effect,
       {money_sql("sum(now - was) - volume_effect")} AS price_effect, {money_sql("sum(now)")} AS revenue
FROM pairs WHERE month <= (SELECT max(month) FROM sold) GROUP BY month
"""

_TRANSACTION_LINES = f"""(
SELECT stock_code, t, c, starts_with(invoice_no, 'C') AS is_cancellation, round(abs(q) * p, 2) AS value
FROM ({CLASSIFIED_ROWS}) WHERE t IS NOT NULL AND p > 0 AND (is_cancellation OR q > 0) AND {IS_STORABLE}
QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code, t ORDER BY id) = 1)"""

RETURN_RATES = f"""
SELECT stock_code, count(*) FILTER (NOT is_cancellation) AS sold_lines,
       {money_sql("sum(value) FILTER (NOT is_cancellation)")} AS sold_value,
       count(*) FILTER (is_cancellation) AS cancelled_lines,
       {money_sql("sum(value) FILTER (is_cancellation)")} AS cancelled_value,
       cancelled_value::DOUBLE / nullif(sold_value, 0) AS return_rate
FROM {_TRANSACTION_LINES} GROUP BY stock_code
"""

NET_REVENUE = f"""
SELECT strftime(t, '%Y-%m') AS month_key,
       {money_sql("sum(value) FILTER (NOT is_cancellation AND c IS NOT NULL)")} AS customer_revenue,
       {money_sql("sum(value) FILTER (NOT is_cancellation AND c IS NULL)")} AS guest_revenue,
       {money_sql("sum(value) FILTER (is_cancellation)")} AS cancelled_value,
       {money_sql("customer_revenue + guest_revenue - cancelled_value")} AS net_revenue
FROM {_TRANSACTION_LINES} GROUP BY month_key
"""

MATCHED_CANCELLATIONS = f"""
WITH lines AS MATERIALIZED ({CLASSIFIED_ROWS})
SELECT cancel.id AS cancel_id, sale.id AS sale_id, sale.invoice_no AS sale_invoice_no,
       {elapsed_days_sql("sale.t", "cancel.t")} AS days_elapsed
FROM (SELECT * FROM lines WHERE starts_with(invoice_no, 'C')) cancel
LEFT JOIN (SELECT * FROM lines WHERE reject_reason IS NULL) sale
    ON sale.stock_code = cancel.stock_code AND trunc(sale.c) = trunc(cancel.c) AND sale.t <= cancel.t
QUALIFY row_number() OVER (PARTITION BY cancel.id ORDER BY sale.t DESC, sale.id) = 1
"""

TOP_PRODUCTS_BY_COUNTRY_MONTH = f"""
SELECT country, month_key,
       (row_number() OVER (PARTITION BY country, month_key ORDER BY revenue DESC, description))::INT AS place,
       description, revenue
FROM (SELECT country, strftime(date_key, '%Y-%m') AS month_key, description, {_REVENUE}
      FROM ({SALES_WITH_PRODUCT}) WHERE description IS NOT NULL GROUP BY ALL)
QUALIFY place <= 15
"""

ABC_CLASSES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS whole
    FROM (SELECT stock_code, {_REVENUE} FROM ({FACT_SALES}) GROUP BY ALL)
    WINDOW w AS (ORDER BY revenue DESC, stock_code))
SELECT stock_code, place, revenue, {money_sql("so_far")} AS cumulative_revenue,
       CASE WHEN whole <= 0 THEN 'C' WHEN so_far - revenue < 0.8 * whole THEN 'A'
            WHEN so_far - revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_HISTORY = """
WITH days AS (
    SELECT stock_code, invoice_date::DATE AS day, unit_price FROM sales_valid GROUP BY stock_code, day, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, unit_price) = 1),
ahead AS (
    SELECT *, list(unit_price) OVER (PARTITION BY stock_code ORDER BY day ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                  = [unit_price FOR _ IN range(5)] AS lasts,
           min(day) OVER (PARTITION BY stock_code) AS first_day,
           count(*) OVER (PARTITION BY stock_code, unit_price) AS price_days
    FROM days),
prevailing AS (
    SELECT * FROM ahead QUALIFY lasts
        OR row_number() OVER (PARTITION BY stock_code ORDER BY lasts DESC, price_days DESC, unit_price) = 1),
changes AS (
    SELECT *, lag(unit_price) OVER (PARTITION BY stock_code ORDER BY day) AS previous_price FROM prevailing
    QUALIFY unit_price IS DISTINCT FROM previous_price)
SELECT stock_code, (row_number() OVER w)::INT AS version_no, unit_price, previous_price,
       if(previous_price IS NULL, first_day, day) AS valid_from,
       lead(day) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY stock_code ORDER BY day)
"""

BASKET_PAIRS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS orders, count(DISTINCT invoice_no) OVER () AS all_orders
    FROM {_BASKETS})
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_orders,
       pair_orders / a.orders AS confidence_a, pair_orders / b.orders AS confidence_b,
       pair_orders * a.all_orders / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY code_a, code_b, a.orders, b.orders, a.all_orders HAVING pair_orders >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE singles AS MATERIALIZED (
    SELECT stock_code, list(invoice_no) AS invoices, (SELECT count(DISTINCT invoice_no) FROM sales_valid) AS all_orders
    FROM {_BASKETS} GROUP BY stock_code),
sets(stock_codes, invoices, all_orders) AS (
    SELECT [stock_code], invoices, all_orders FROM singles
    UNION ALL
    SELECT list_append(stock_codes, stock_code), list(invoice_no), all_orders
    FROM (SELECT stock_codes, all_orders, unnest(invoices) AS invoice_no FROM sets) JOIN {_BASKETS} USING (invoice_no)
    WHERE stock_code > stock_codes[-1]
    GROUP BY stock_codes, stock_code, all_orders HAVING count(*) >= 10 AND 500 * count(*) >= all_orders)
SELECT stock_codes, len(stock_codes)::INT AS set_size, len(invoices) AS order_count, order_count / all_orders AS support
FROM sets WHERE set_size > 1
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT stock_code, description FROM sales_valid WHERE trim(description, ' ') <> ''),
links AS (SELECT DISTINCT a.stock_code AS one, b.stock_code AS other FROM uses a JOIN uses b USING (description)),
reachable(stock_code, other) AS (
    SELECT DISTINCT stock_code, stock_code FROM sales_valid
    UNION
    SELECT stock_code, links.other FROM reachable JOIN links ON links.one = reachable.other)
SELECT stock_code, group_code, count(*) OVER same AS group_size, {money_sql("sum(revenue) OVER same")} AS group_revenue
FROM (SELECT stock_code, min(other) AS group_code FROM reachable GROUP BY ALL)
JOIN (SELECT stock_code, {_REVENUE} FROM sales_valid GROUP BY ALL) USING (stock_code)
WINDOW same AS (PARTITION BY group_code)
"""
