"""Registry of built-in queries by name. Each takes a Spark session and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradewell.analysis import queries as analysis
from gradewell.cleaning import queries as cleaning
from gradewell.dashboard import queries as dashboard
from gradewell.models import queries as models
from gradewell.plans import queries as plans
from gradewell.quality import queries as quality
from gradewell.reports import queries as reports
from gradewell.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        quality,
        cleaning,
        analysis,
        reports,
        dashboard,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
