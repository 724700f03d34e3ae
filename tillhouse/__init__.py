"""Tillhouse: a retail sales warehouse on Spark, from landing CSV files to marts and reports."""

__version__ = "0.2.0"
