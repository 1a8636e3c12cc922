"""Look up a predefined query by name and write its result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import links, messages, quarantine, sales, users, videos, words
from tallymill.sinks.versions import publish


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``tallymill.plans``, keyed by ``module.function``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": query
        for module in (links, messages, quarantine, sales, users, videos, words)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a query such as videos.build_uploader_profiles on a directory of tables and write the result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return spark.read.schema(result.schema).parquet(
        publish(spark, output, result.write.parquet)
    )
