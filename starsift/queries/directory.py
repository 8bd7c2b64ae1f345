"""Registry for looking up built-in queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    authors,
    categories,
    cleaning,
    feed,
    files,
    graphs,
    models,
    products,
    sketches,
    stages,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stages,
    cleaning,
    files,
    statistics,
    products,
    categories,
    authors,
    feed,
    streams,
    sketches,
    graphs,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    constant_name = query.__name__.upper().removesuffix("_SQL") + "_SQL"
    return getattr(sys.modules[query.__module__], constant_name, None)
