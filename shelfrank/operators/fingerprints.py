"""Fingerprints for detecting changes to a table or to the files under a path."""

import hashlib
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.names import column
from shelfrank.sources import filesystem

_HASH_MODULUS = 1 << 64


class Fingerprint(NamedTuple):
    """A table's row count and content digest."""

    rows: int
    digest: str


def compute_digest(*parts: object) -> str:
    """Return a short, deterministic digest of plain Python values."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def table_fingerprint(rows: DataFrame) -> Fingerprint:
    """Fingerprint a table as a multiset of rows, in one pass without a shuffle.

    Row hashes are summed, so the result ignores order and partitioning but reflects duplicates. Spark's hash skips
    nulls, so each value is prefixed with a flag that distinguishes null from "" and from a null in another column.
    """
    row_count, hash_sum = rows.agg(*_sums(_row_hash(rows))).first()
    return Fingerprint(row_count, compute_digest(rows.dtypes, row_count, str(hash_sum)))


def write_fingerprinted(
    rows: DataFrame, write: Callable[[DataFrame], object]
) -> Fingerprint:
    """Call ``write`` on the rows and compute their :func:`table_fingerprint` in the same pass."""
    observation = Observation()
    hash_col = f"hash_{compute_digest(rows.columns)}"
    write(
        rows.withColumn(hash_col, _row_hash(rows))
        .observe(observation, *_sums(F.col(hash_col)))
        .drop(hash_col)
    )
    row_count = observation.get["rows"]
    hash_sum = observation.get["hashes"]
    return Fingerprint(row_count, compute_digest(rows.dtypes, row_count, str(hash_sum)))


def _row_hash(rows: DataFrame) -> Column:
    return F.xxhash64(
        *(
            part
            for name in rows.columns
            for part in (column(name).isNull(), column(name))
        )
    )


def _sums(row_hash: Column) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28, 0)")).alias("hashes"),
    ]


def content_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the names and contents of the files under ``paths``, ignoring modification times.

    Files of any format and size are read in splits, as text lines. Each line's hash is weighted by its line number,
    so the digest depends on line order but not on split boundaries. One summary row per split is collected.
    """
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    if not existing_paths:
        return compute_digest(existing_paths)
    lines = spark.read.text(
        existing_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("line"),
        F.xxhash64("value").cast("decimal(19, 0)").alias("hash"),
    )
    aggregates = (
        F.min("line"),
        F.count("*"),
        F.sum("hash"),
        F.sum(F.col("hash") * F.col("line").cast("decimal(10, 0)")),
    )
    splits = sorted(
        lines.groupBy("file_path", "file_size", "file_block_start")
        .agg(*aggregates)
        .collect()
    )
    file_checksums = []
    for file_key, file_splits in groupby(splits, key=lambda split: split[:2]):
        line_no, checksum = 1, 0
        for *_, first_line, line_count, hash_sum, weighted_hash_sum in file_splits:
            checksum += int(weighted_hash_sum) + (line_no - first_line) * int(hash_sum)
            line_no += line_count
        file_checksums.append((*file_key, checksum % _HASH_MODULUS))
    return compute_digest(existing_paths, file_checksums)


def files_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the names, sizes and modification times of the files under ``paths``.

    No content is read, so this is a cheap check that a job's output has not been modified since it was written.
    """
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    if not existing_paths:
        return compute_digest(existing_paths)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
        .drop("content")
    )
    return compute_digest(
        existing_paths,
        write_fingerprinted(
            listing, lambda rows: rows.write.save(format="noop", mode="append")
        ),
    )
