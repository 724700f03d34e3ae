"""DuckDB reference queries for streaming results that have no batch equivalent. Used only by tests."""

from __future__ import annotations

from tillhouse.plans.sql import CLASSIFIED_ROWS, MERGED_FACT_SALES

STREAMED_FACT_SALES = f"SELECT * EXCLUDE (id) FROM ({MERGED_FACT_SALES})"

REJECT_RATES = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY load_date) AS row_share
FROM (SELECT loaded_at::DATE AS load_date, coalesce(reject_reason, 'valid') AS outcome, count(*) AS row_count
      FROM ({CLASSIFIED_ROWS}) GROUP BY ALL)
"""
