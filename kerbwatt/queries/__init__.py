"""Built-in queries, grouped by topic. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output accept an ``output_dir`` and default to scratch space. The ``.sql`` file next to
a query is a simple reference implementation that the tests compare its result against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    queries = {}
    for topic in pkgutil.iter_modules(__path__, f"{__name__}."):
        if topic.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(topic.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in functions
                if query.__module__ == topic.name
            }
    return {
        name: query
        for name, query in sorted(queries.items())
        if not name.startswith("_")
    }
