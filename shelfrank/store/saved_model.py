"""Persistence for models made up of DataFrames and a few JSON-serializable values."""

import uuid
from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.joins import (
    TableSize,
    measure_size,
    materialize_with_size,
    with_known_size,
)
from shelfrank.runtime import run_concurrently
from shelfrank.sources.tables import save_table
from shelfrank.store.journal import Journal


@dataclass(frozen=True)
class SavedModel:
    """Base class for persisted models. DataFrame fields are stored as Parquet tables, all others as JSON."""

    def save(self, path: str) -> Self:
        """Replace the model at ``path`` and return the reloaded model.

        Tables are written to a new directory and committed atomically, so readers never see a mix of two versions.
        Table sizes are collected during the write, so later joins need no extra scan to measure them.
        """
        field_values = {field.name: getattr(self, field.name) for field in fields(self)}
        tables = {
            name: value
            for name, value in field_values.items()
            if isinstance(value, DataFrame)
        }
        spark = next(iter(tables.values())).sparkSession
        version_dir = uuid.uuid4().hex

        def write_table(name: str) -> TableSize:
            return measure_size(
                materialize_with_size(
                    tables[name],
                    partial(save_table, path=f"{path}/{version_dir}/{name}"),
                )
            )

        sizes = run_concurrently(
            spark, *(partial(write_table, name) for name in tables)
        )
        Journal(spark, f"{path}/saves").append(
            {
                "folder": version_dir,
                "schemas": {name: df.schema.toDDL() for name, df in tables.items()},
                "sizes": dict(zip(tables, sizes)),
                "values": {
                    name: value
                    for name, value in field_values.items()
                    if name not in tables
                },
            }
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``."""
        metadata = Journal(spark, f"{path}/saves").last()
        if metadata is None:
            raise FileNotFoundError(f"No model has been saved at {path}")
        version_dir = f"{path}/{metadata['folder']}"
        tables = {
            name: spark.read.schema(ddl).parquet(f"{version_dir}/{name}")
            for name, ddl in metadata["schemas"].items()
        }
        tables |= {
            name: with_known_size(tables[name], TableSize(*size))
            for name, size in metadata.get("sizes", {}).items()
        }
        return cls(**tables, **metadata["values"])
