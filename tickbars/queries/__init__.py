"""Predefined queries over a directory of tables.

Each query takes a SparkSession and a directory containing the tables in ``schemas.TABLE_SCHEMAS``
as ``<name>.parquet``, and returns a DataFrame. Queries that run a job write to a new path in the
shared directory and return the output read back from it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickbars.queries import analytics, feed, lake, models, topic, trade_streams, trades

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in (feed, topic, trades, trade_streams, lake, analytics, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
