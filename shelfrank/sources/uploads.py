"""Read and parse small uploaded files, loaded one per row as ``file_path``, ``dataset`` and ``file_text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.documents import (
    get_csv_field,
    parse_csv_records,
    parse_json_records,
    let,
    quote_json_numbers,
)
from shelfrank.functions.numbers import to_decimal, to_integer
from shelfrank.functions.times import to_timestamp
from shelfrank.runtime import repartition_small_scan
from shelfrank.schemas import INTERACTION_COLUMNS

_TEXT_KEYS = ("product_id", "name", "category")


def read_uploads(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read uploads recursively, assigning ``.csv`` files to dataset ``interactions`` and ``.json`` to ``products``."""
    files_df = spark.read.text(
        upload_dir,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.{csv,json}",
    )
    path = F.col("_metadata.file_path")
    return files_df.select(
        path.alias("file_path"),
        F.when(path.endswith(".csv"), "interactions")
        .otherwise("products")
        .alias("dataset"),
        F.col("value").alias("file_text"),
    )


def filter_uploads(uploads_df: DataFrame, dataset: str) -> DataFrame:
    """Filter uploads to one dataset and repartition small inputs for parallel parsing."""
    return repartition_small_scan(uploads_df.where(F.col("dataset") == dataset))


def parse_uploaded_interactions(uploads_df: DataFrame) -> DataFrame:
    """Parse interaction files into typed records, with a 1-based ``record_no`` within each file.

    Columns are matched by exact header name. Missing columns and unparseable values become null.
    """

    def apply_header(records: Column) -> Column:
        header = F.get(records, 0)
        positions = F.array(
            *(
                F.array_position(header, name).cast("int") - 1
                for name in INTERACTION_COLUMNS
            )
        )
        return let(
            positions,
            lambda indices: F.transform(
                records, lambda fields: to_struct(fields, indices)
            ),
        )

    def to_struct(fields: Column, positions: Column) -> Column:
        return F.struct(
            *(
                get_csv_field(fields, positions[i]).alias(name)
                for i, name in enumerate(INTERACTION_COLUMNS)
            )
        )

    records = let(parse_csv_records(F.col("file_text")), apply_header)
    return (
        filter_uploads(uploads_df, "interactions")
        .select("file_path", F.posexplode(records).alias("record_no", "cells"))
        .where(F.col("record_no") > 0)
        .select(
            "file_path",
            "record_no",
            "cells.user_id",
            "cells.product_id",
            to_decimal(F.col("cells.rating")).alias("rating"),
            to_timestamp(F.col("cells.event_timestamp")).alias("event_timestamp"),
            to_integer(F.col("cells.purchase_flag")).alias("purchase_flag"),
            "cells.session_id",
        )
    )


def parse_product_files(uploads_df: DataFrame) -> DataFrame:
    """Parse each product file into ``records``, which is null unless the file is one complete JSON array of objects."""
    records = parse_json_records(quote_json_numbers(F.col("file_text"), _TEXT_KEYS))
    return filter_uploads(uploads_df, "products").select(
        "file_path", records.alias("records")
    )


def extract_uploaded_products(parsed_files_df: DataFrame) -> DataFrame:
    """Explode the valid files from :func:`parse_product_files` into typed records with a 1-based ``record_no``."""
    record = F.col("record")
    return parsed_files_df.select(
        "file_path", F.posexplode("records").alias("position", "record")
    ).select(
        "file_path",
        (F.col("position") + 1).alias("record_no"),
        *(record[name].alias(name) for name in _TEXT_KEYS),
        *(
            to_decimal(record[name]).alias(name)
            for name in ("price", "popularity_score")
        ),
    )


def unreadable_files(parsed_files_df: DataFrame) -> DataFrame:
    """Return the paths of files that :func:`parse_product_files` could not parse."""
    return parsed_files_df.where(F.col("records").isNull()).select("file_path")
