"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    cleaning,
    credit,
    estimates,
    members,
    preparing,
    profiling,
    quality,
    streams,
    upkeep,
    voucher_use,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    profiling,
    cleaning,
    preparing,
    upkeep,
    credit,
    voucher_use,
    members,
    quality,
    streams,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
