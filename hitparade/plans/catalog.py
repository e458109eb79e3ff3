"""Discovery and lookup of the predefined queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from hitparade import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public = func.__module__ == module.name and not name.startswith("_")
            if is_public and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = func
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
