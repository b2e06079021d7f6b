"""Named queries: each takes a SparkSession and an input table directory and returns a DataFrame.

They run the library's jobs on the standard tables with default settings. Queries that write
outputs use ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, ``sql/<name>.sql`` provides an independent DuckDB reference
implementation. The tests compare its results with Spark's.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_SQL = files(__name__) / "sql"


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in this package's modules and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def run_query(
    name: str, spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the query ``name``, passing ``out_dir`` if the query accepts it."""
    query = named_queries()[name]
    if "out_dir" in inspect.signature(query).parameters:
        return query(spark, data_dir, out_dir)
    return query(spark, data_dir)


def sql_names() -> set[str]:
    """Return the names of all SQL queries and shared fragments."""
    return {file.name.removesuffix(".sql") for file in _SQL.iterdir()}


def sql_for(name: str) -> str:
    """Load the DuckDB statement ``name``, recursively inlining ``${other}`` references."""
    template = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{sql_for(match[1])}", template)
