"""Helpers for referencing columns whose names come from the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since file headers and JSON keys may contain any character."""
    return F.col("`" + name.replace("`", "``") + "`")
