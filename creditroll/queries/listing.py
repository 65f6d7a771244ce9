"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditroll.queries import (
    dumps,
    edits,
    indexing,
    models,
    pages,
    people,
    reports,
    search_log,
    searches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        dumps,
        pages,
        reports,
        indexing,
        searches,
        search_log,
        edits,
        people,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
