"""DuckDB reference query for testing the drift monitor. The trained models have no exact expected output."""

from __future__ import annotations

from tillhouse.plans.sql import CUSTOMER_RFM, customer_rfm_sql

_BASELINE_LINES = """(
SELECT * FROM sales_valid WHERE invoice_date <= (SELECT max(invoice_date) - INTERVAL 90 DAY FROM sales_valid))"""

RFM_DRIFT = f"""
WITH measures AS (SELECT unnest(['recency_days', 'frequency', 'monetary']) AS measure),
observed AS (
    SELECT in_baseline, unnest(['recency_days', 'frequency', 'monetary']) AS measure,
           unnest([recency_days, frequency, monetary]) AS value
    FROM (SELECT true AS in_baseline, * FROM ({customer_rfm_sql(_BASELINE_LINES)})
          UNION ALL SELECT false, * FROM ({CUSTOMER_RFM}))),
cuts AS (
    SELECT measure, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (SELECT measure, list(value ORDER BY value) AS ascending FROM observed WHERE in_baseline GROUP BY measure)),
binned AS (
    SELECT measure, in_baseline, coalesce(len([point FOR point IN points IF point < value]), 0) AS bin
    FROM observed LEFT JOIN cuts USING (measure)),
bins AS (
    SELECT measure, count(*) FILTER (in_baseline) AS b, count(*) FILTER (NOT in_baseline) AS c
    FROM (SELECT measure, unnest(range(10)) AS bin FROM measures) LEFT JOIN binned USING (measure, bin)
    GROUP BY measure, bin),
shares AS (
    SELECT *, (b + 0.5) / (sum(b) OVER same + 5) AS before, (c + 0.5) / (sum(c) OVER same + 5) AS after
    FROM bins WINDOW same AS (PARTITION BY measure))
SELECT measure, sum(b)::BIGINT AS baseline_customers, sum(c)::BIGINT AS current_customers,
       CASE WHEN sum(b) > 0 THEN sum((after - before) * ln(after / before)) END AS psi
FROM shares GROUP BY measure
"""
