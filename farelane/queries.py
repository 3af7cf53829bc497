"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelane.analytics import queries as analytics
from farelane.models import queries as models
from farelane.operators import queries as operators
from farelane.plans import queries as plans
from farelane.quality import queries as quality
from farelane.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, streaming, quality, analytics, models, operators)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
