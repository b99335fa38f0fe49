"""Table lineage and content change detection between runs of the daily job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.features import build_features
from shelfrank.operators.fingerprints import table_fingerprint
from shelfrank.operators.prepare import prepare
from shelfrank.runtime import run_concurrently, spill
from shelfrank.store.journal import Journal

DEPENDENCIES = {
    "interactions": (),
    "products": (),
    "prepared": ("interactions", "products"),
    "categories": ("prepared",),
    "features": ("prepared",),
}

_SCHEMA = """
    entry_no bigint, run_name string,
    tables array<struct<table_name string, depends_on array<string>, rows bigint, digest string>>
"""


def build_stage_tables(
    interactions: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build the tables listed in :data:`DEPENDENCIES` from the given inputs.

    The prepared table is materialized so that its consumers do not each repeat the catalogue join.
    """
    prepared_df = spill(prepare(interactions, products))
    return {
        "interactions": interactions,
        "products": products,
        "prepared": prepared_df,
        "categories": prepared_df.select("category", "category_code").distinct(),
        "features": build_features(prepared_df).table,
    }


class FingerprintLog:
    """A persistent log of table fingerprints by run name, used to compare runs without reading their tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._journal = Journal(spark, path)

    def record(self, run_name: str, tables: dict[str, DataFrame]) -> None:
        """Fingerprint a run's tables and log the results with each table's upstream dependencies."""
        fingerprints = run_concurrently(
            self._spark, *(partial(table_fingerprint, df) for df in tables.values())
        )
        entries = [
            {
                "table_name": name,
                "depends_on": DEPENDENCIES.get(name, ()),
                **fingerprint._asdict(),
            }
            for name, fingerprint in zip(tables, fingerprints)
        ]
        self._journal.append({"run_name": run_name, "tables": entries})

    def compare(self, old_run: str, new_run: str) -> DataFrame:
        """Return old and new row counts and fingerprints, and a ``changed`` flag, for each table in either run."""
        entries = self._journal.table(_SCHEMA).where(
            F.col("run_name").isin(old_run, new_run)
        )
        old, new = (
            F.max_by(
                F.struct("rows", "digest"),
                F.when(F.col("run_name") == name, F.col("entry_no")),
            )
            for name in (old_run, new_run)
        )
        return (
            entries.select("entry_no", "run_name", F.inline("tables"))
            .groupBy("table_name")
            .agg(
                old["rows"].alias("old_rows"),
                new["rows"].alias("new_rows"),
                (~old["digest"].eqNullSafe(new["digest"])).alias("changed"),
                old["digest"].alias("old_fingerprint"),
                new["digest"].alias("new_fingerprint"),
            )
        )
