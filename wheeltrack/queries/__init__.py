"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)`.

Queries that write files use a scratch directory and return the data read back from it.

Where the result can be specified exactly, a `<QUERY>_SQL` constant next to the query provides a
reference implementation in plain DuckDB SQL, not optimized for scale. The tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.queries import (
    audits,
    geometry,
    ingest,
    learning,
    live,
    network,
    quality,
    reports,
    stores,
    traffic,
)

QUERY_MODULES = (
    ingest,
    reports,
    audits,
    quality,
    stores,
    geometry,
    traffic,
    network,
    live,
    learning,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
