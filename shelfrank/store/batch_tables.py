"""Parquet tables with idempotent writes, keyed by batch number."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.ordering import last_per_key
from shelfrank.runtime import materialize
from shelfrank.sources import filesystem
from shelfrank.sources.tables import create_small_dataframe, read_parquet_or_empty
from shelfrank.store.journal import Journal


class AppendTable:
    """An append-only table. Each batch has its own subdirectory in each partition, which is overwritten on replay."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append one batch of rows."""
        batch_df = df.select(*self._columns, F.lit(batch_no).alias("batch_no"))
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self._partition_by, "batch_no").parquet(self._path)

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return filesystem.exists(self._spark, self._path)

    def read(self, partition_dirs: Sequence[str] = ()) -> DataFrame:
        """Read the full table, or list and read only the given ``partition_dirs``, such as ``year=2026/month=01``."""
        return self._scan(partition_dirs).select(*self._columns)

    def unseen(
        self, df: DataFrame, key: Sequence[str], batch_no: int, history_filter: Column
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` was not written by another batch, using null-safe comparison.

        ``df`` must be stored or materialized, and unique on ``key``. Only existing rows matching ``history_filter``
        are searched, so a predicate that every duplicate must satisfy avoids scanning most of the history. Keys of
        small batches are broadcast to avoid shuffling the history.
        """
        row_key = F.struct(*key).alias("row_key")
        existing_keys_df = (
            self._scan()
            .where(history_filter & (F.col("batch_no") != batch_no))
            .select(row_key)
        )
        duplicate_keys_df = existing_keys_df.join(
            broadcast_if_small(df.select(row_key)), "row_key", "semi"
        )
        return (
            df.select("*", row_key)
            .join(materialize(duplicate_keys_df), "row_key", "anti")
            .drop("row_key")
        )

    def _scan(self, partition_dirs: Sequence[str] = ()) -> DataFrame:
        schema = f"{self._schema}, batch_no bigint"
        if not partition_dirs:
            return read_parquet_or_empty(self._spark, self._path, schema)
        paths = (f"{self._path}/{partition_dir}" for partition_dir in partition_dirs)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts. Keys must not be null.

    Each batch writes only its changed rows, and reads return the latest row per key. The table is compacted every
    ``max_parts`` batches, so a read never merges more than that many parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_parts: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._max_parts = max_parts
        self._commits = Journal(spark, f"{path}/commits")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered to ``keys``, which must be stored or materialized."""
        commit = self._commits.last()
        if commit is None:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(f"{self._schema}, part bigint").option(
            "basePath", f"{self._path}/rows"
        )
        df = reader.parquet(*map(self._part_path, commit["parts"]))
        if keys is not None:
            df = df.join(
                broadcast_if_small(keys.select(*self._key)), self._key, "semi"
            ).select(*df.columns)
        return (
            last_per_key(df, self._key, ["part"]) if len(commit["parts"]) > 1 else df
        ).drop("part")

    def next_batch_no(self) -> int:
        """Return the highest committed batch number plus one, or 0 if there are no commits."""
        commit = self._commits.last()
        return commit["highest_batch_no"] + 1 if commit else 0

    def has_applied(self, batch_no: int) -> bool:
        """Return whether the batch has been committed. With increasing batch numbers, only the last commit is read."""
        for commit in self._commits.newest_first():
            if commit["batch_no"] == batch_no or commit["highest_batch_no"] < batch_no:
                return commit["batch_no"] == batch_no
        return False

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Insert rows with new keys and replace rows with existing keys. ``df`` must not contain duplicate keys."""
        if self.has_applied(batch_no):
            return
        last_commit = self._commits.last() or {
            "entry_no": -1,
            "parts": [],
            "highest_batch_no": batch_no,
        }
        new_part = last_commit["entry_no"] + 1
        active_parts = last_commit["parts"]
        df = df.to(StructType.fromDDL(self._schema))
        if len(active_parts) >= self._max_parts:
            combined_df = (
                self.read()
                .withColumn("is_new", F.lit(False))
                .union(df.withColumn("is_new", F.lit(True)))
            )
            df = last_per_key(combined_df, self._key, ["is_new"]).drop("is_new")
            active_parts = []
        df.write.mode("overwrite").parquet(self._part_path(new_part))
        highest_batch_no = max(batch_no, last_commit["highest_batch_no"])
        self._commits.append(
            {
                "batch_no": batch_no,
                "highest_batch_no": highest_batch_no,
                "parts": [*active_parts, new_part],
            }
        )

    def merge(
        self, df: DataFrame, batch_no: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge new and existing rows with ``combine``, which must return one row per key, and upsert the result."""
        if self.has_applied(batch_no):
            return
        df = combine(df)
        if self._commits.last() is not None:
            df = materialize(df)
            df = combine(self.read(keys=df).unionByName(df))
        self.upsert(df, batch_no)

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Increment the stored totals for each key by the values in ``df``."""
        value_columns = [name for name in df.columns if name not in self._key]
        self.merge(
            df,
            batch_no,
            lambda combined_df: combined_df.groupBy(*self._key).agg(
                *(F.sum(c).alias(c) for c in value_columns)
            ),
        )

    def _part_path(self, part: int) -> str:
        return f"{self._path}/rows/part={part}"
