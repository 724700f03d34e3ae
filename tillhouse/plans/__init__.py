"""Batch jobs: load, validate, rebuild, merge, backfill and the daily pipeline that orchestrates them."""
