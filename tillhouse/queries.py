"""All ready-made queries by name. Each takes a session and the folder of a snapshot, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import queries as audits
from tillhouse.models import queries as models
from tillhouse.plans import queries as jobs
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (jobs, streams, reports, audits, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
