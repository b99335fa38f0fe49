"""Parquet table readers and writers. Reads always use an explicit schema."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank import schemas
from shelfrank.runtime import PARQUET_CODEC
from shelfrank.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a single file or a directory of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from :data:`shelfrank.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream an input table, picking up new part files and splitting any backlog into size-limited micro-batches."""
    # The file source accepts a directory or glob but not a plain file path. This glob matches both table layouts.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(
        filesystem.check_overwrite_path(rows.sparkSession, path),
        compression=PARQUET_CODEC,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if filesystem.exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of tuples, using Arrow so the plan needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
