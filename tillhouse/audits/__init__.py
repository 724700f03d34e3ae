"""Data quality audits that report which rows validation rejects, drops or accepts, and why."""
