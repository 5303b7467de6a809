"""Query lookup by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    activity,
    cleaning,
    dashboard,
    estimates,
    feed_health,
    loading,
    predictions,
    quality,
    scoring,
    segments,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    quality,
    cleaning,
    feed_health,
    loading,
    activity,
    scoring,
    segments,
    dashboard,
    trends,
    streams,
    estimates,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
