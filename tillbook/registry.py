"""Registry of predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import queries as analytics
from tillbook.learning import queries as learning
from tillbook.plans import queries as plans
from tillbook.preparation import queries as preparation
from tillbook.profiling import queries as profiling
from tillbook.quality import queries as quality
from tillbook.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            sources,
            preparation,
            profiling,
            quality,
            analytics,
            learning,
            plans,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
