"""Predefined jobs over a directory of the Parquet tables declared in :data:`shelfrank.schemas.TABLE_SCHEMAS`.

Every public function in the modules listed in :data:`TOPICS` takes ``(spark, data_dir)`` and returns a DataFrame.
Intermediate output is written to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``_sql``
module with simple reference implementations in DuckDB SQL; the tests compare their results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "quality",
    "preparation",
    "features",
    "serving",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
