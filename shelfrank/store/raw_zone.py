"""Raw zone storage: unmodified data partitioned by source and ingestion date, with a manifest of ingested batches."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.times import date_folder, date_partitions
from shelfrank.operators.fingerprints import write_fingerprinted
from shelfrank.sources import files, filesystem
from shelfrank.sources.tables import create_small_dataframe
from shelfrank.store.journal import Journal, Record

# Source names for the interactions, the product catalogue and the product feed.
INTERACTIONS_SOURCE = "ratings"
PRODUCTS_SOURCE = "api"
FEED_SOURCE = "external_api"

_MANIFEST_SCHEMA = """
    entry_no bigint, ingested_at timestamp_ntz,
    files array<struct<source string, path string, file_format string, row_count bigint, distinct_products bigint>>
"""

# Maximum number of date partitions that a single write can produce without a sort.
STREAMED_DAYS = 127

# Spark falls back to a sort-based write once a task has this many files open.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_DAYS = STREAMED_DAYS + 1
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


@dataclass(frozen=True)
class LandedPartition:
    """Metadata for a source's daily partition. Paths are relative to the zone root; counts come from the written files.

    ``parsed_path`` points to an immutable Parquet copy, if there is one, and ``digest`` is a fingerprint of its rows.
    """

    source: str
    path: str
    file_format: str
    schema: str
    row_count: int = 0
    distinct_products: int = 0
    parsed_path: str | None = None
    digest: str | None = None


class RawZone:
    """Stores ``<source>/year=…/month=…/day=…`` under ``root``. Re-ingesting a date overwrites only its partition."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._manifest = Journal(spark, f"{root}/manifest")

    def land(
        self, df: DataFrame, source: str, file_format: str, day: date
    ) -> LandedPartition:
        """Write ``df`` to the ``day`` partition as ``csv`` or ``json``, with a parsed Parquet copy for later reads.

        Files are staged and replace the partition only once complete. The previous files are archived under
        ``replaced``, and batches already in the manifest stay readable if the write fails at any point.
        """
        path = _day_partition_path(source, day)
        schema = df.schema.toNullable().toDDL()
        write_id = uuid.uuid4().hex
        staging_path = f"incoming/{write_id}"
        parsed_path = f"parsed/{path}/{write_id}"
        target_path = f"{self.root}/{path}"
        files.save_files(df, file_format, f"{self.root}/{staging_path}")
        row_count, digest = write_fingerprinted(
            self._scan(staging_path, file_format, schema),
            lambda parsed_df: parsed_df.write.parquet(f"{self.root}/{parsed_path}"),
        )
        _, distinct_products = _count_rows_and_products(
            self._scan(parsed_path, "parquet", schema)
        ).first()
        if filesystem.exists(self.spark, target_path):
            filesystem.move(
                self.spark, target_path, f"{self.root}/replaced/{path}/{write_id}"
            )
        filesystem.move(self.spark, f"{self.root}/{staging_path}", target_path)
        return LandedPartition(
            source,
            path,
            file_format,
            schema,
            row_count,
            distinct_products,
            parsed_path,
            digest,
        )

    def land_by_date(
        self, df: DataFrame, source: str, file_format: str, time_column: str
    ) -> None:
        """Write ``df`` partitioned by the date in ``time_column``, dropping that column from the files.

        Each task keeps one writer open per date partition to avoid sorting its rows.
        """
        partition_columns = date_partitions(F.col(time_column))
        writer = files.file_writer(
            df.withColumns(partition_columns).drop(time_column), file_format
        )
        with _enable_concurrent_writers(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                *partition_columns
            ).save(f"{self.root}/{source}")

    def read(self, partition: LandedPartition) -> DataFrame:
        """Read one daily partition of a source."""
        if not partition.row_count:
            return create_small_dataframe(self.spark, [], partition.schema)
        if partition.parsed_path:
            return self._scan(partition.parsed_path, "parquet", partition.schema)
        return self._scan(partition.path, partition.file_format, partition.schema)

    def read_dates(
        self, source: str, file_format: str, schema: StructType
    ) -> DataFrame:
        """Read all rows of a source with their ``ingest_date``. Filters on that column use partition pruning."""
        partitioned_schema = (
            f"{schema.toNullable().toDDL()}, year int, month int, day int"
        )
        source_exists = filesystem.exists(self.spark, f"{self.root}/{source}")
        df = (
            self._scan(source, file_format, partitioned_schema)
            if source_exists
            else create_small_dataframe(self.spark, [], partitioned_schema)
        )
        return df.withColumn("ingest_date", F.make_date("year", "month", "day")).drop(
            "year", "month", "day"
        )

    def describe(
        self, source: str, file_format: str, schema: StructType, days: Sequence[date]
    ) -> list[LandedPartition]:
        """Return a source's partition metadata for each of ``days``, computed in a single scan."""
        date_filter = (
            F.col("ingest_date").cast("string").isin([day.isoformat() for day in days])
        )
        df = self.read_dates(source, file_format, schema).where(date_filter)
        counts = {
            day: day_counts
            for day, *day_counts in _count_rows_and_products(
                df, "ingest_date"
            ).collect()
        }
        ddl = schema.toNullable().toDDL()
        return [
            LandedPartition(
                source,
                _day_partition_path(source, day),
                file_format,
                ddl,
                *counts.get(day, ()),
            )
            for day in days
        ]

    def record(
        self, ingested_at: datetime, partitions: Iterable[LandedPartition]
    ) -> None:
        """Append a batch to the manifest. Call this only after all its data has been written."""
        last_entry = self._manifest.last()
        latest_time = (
            max(ingested_at, _latest_time(last_entry)) if last_entry else ingested_at
        )
        self._manifest.append(
            {
                "ingested_at": ingested_at,
                "latest_time": latest_time,
                "files": [*map(asdict, partitions)],
            }
        )

    def newest_batch(
        self, as_of: datetime = datetime.max
    ) -> tuple[datetime, dict[str, LandedPartition]]:
        """Return the ingestion time and partitions of the latest batch up to ``as_of``. Ties go to the last recorded.

        Each entry stores the running maximum ingestion time, so the scan stops once no earlier entry can be newer.
        """
        latest_ingested_at, partitions = None, []
        for entry in self._manifest.newest_first():
            ingested_at = datetime.fromisoformat(entry["ingested_at"])
            if ingested_at <= as_of and (
                latest_ingested_at is None or ingested_at > latest_ingested_at
            ):
                latest_ingested_at, partitions = ingested_at, entry["files"]
            if latest_ingested_at is not None and latest_ingested_at >= min(
                _latest_time(entry), as_of
            ):
                break
        if latest_ingested_at is None:
            raise FileNotFoundError(f"The manifest of {self.root} names no batch")
        return latest_ingested_at, {
            partition["source"]: LandedPartition(**partition)
            for partition in partitions
        }

    def read_batch(self, as_of: datetime = datetime.max) -> tuple[DataFrame, DataFrame]:
        """Read the interactions and products of :meth:`newest_batch` without scanning other batches' files."""
        _, partitions = self.newest_batch(as_of)
        return self.read(partitions[INTERACTIONS_SOURCE]), self.read(
            partitions[PRODUCTS_SOURCE]
        )

    def manifest(self) -> DataFrame:
        """Return the ingestion history, one row per batch and source."""
        entries = self._manifest.table(_MANIFEST_SCHEMA).select(
            "entry_no", "ingested_at", F.inline("files")
        )
        return entries.withColumn("date_folder", date_folder(F.col("ingested_at")))

    def _scan(self, path: str, file_format: str, schema: str) -> DataFrame:
        if file_format == "parquet":
            return self.spark.read.schema(schema).parquet(f"{self.root}/{path}")
        read = files.read_csv if file_format == "csv" else files.read_json
        return read(self.spark, f"{self.root}/{path}", schema)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures a limit.

    This is a session config rather than a write option, so it stays set until all overlapping writes finish. Once a
    task reaches the open file limit, Spark sorts only its remaining rows.
    """
    with _active_writes_lock:
        owns_setting = (
            _active_writes[spark] > 0
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_DAYS)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def _latest_time(entry: Record) -> datetime:
    return (
        datetime.fromisoformat(entry["latest_time"])
        if "latest_time" in entry
        else datetime.max
    )


def _day_partition_path(source: str, day: date) -> str:
    return f"{source}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def _count_rows_and_products(df: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows and distinct non-empty product ids."""
    product_id = F.col("product_id") if "product_id" in df.columns else F.lit("")
    return df.groupBy(*group_columns).agg(
        F.count("*"), F.count_distinct(F.nullif(product_id, F.lit("")))
    )
