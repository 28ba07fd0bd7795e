"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import (
    book,
    deliveries,
    estimates,
    evaluation,
    features,
    models,
    portfolio,
    reports,
    risk,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        reports,
        deliveries,
        book,
        portfolio,
        risk,
        features,
        models,
        evaluation,
        estimates,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB statement, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
