"""Data sources and sinks: landing folders, the warehouse, snapshots and databases."""
