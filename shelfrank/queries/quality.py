"""Queries for table and upload validation, quarantine, and the quality gate that runs before preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import utc_now
from shelfrank.operators import upload_quality
from shelfrank.operators.events import ingest_date
from shelfrank.operators.prepare import audit_catalog_keys
from shelfrank.operators.quality import (
    INTERACTIONS,
    PRODUCTS,
    metric_map,
    rating_range_ok,
    validate,
)
from shelfrank.operators.quarantine import quarantine
from shelfrank.plans.stages import (
    QualityGateError,
    Run,
    Workspace,
    ingest_stage,
    validate_stage,
)
from shelfrank.queries import inputs
from shelfrank.runtime import scratch_path
from shelfrank.sources.tables import read_table


def validate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the interactions and return their data quality metrics and issues."""
    return validate(
        read_table(spark, data_dir, "raw_interactions"), INTERACTIONS
    ).select(
        "row_count",
        "missing_values",
        "duplicate_rows",
        "invalid_rating_values",
        rating_range_ok(INTERACTIONS),
        "invalid_timestamps",
        "issues",
    )


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalogue and return its data quality metrics and issues."""
    return validate(read_table(spark, data_dir, "raw_products"), PRODUCTS).drop(
        "passed"
    )


def daily_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction quality metrics per ingest date, with one row per date and metric."""
    interactions = read_table(spark, data_dir, "raw_interactions").withColumn(
        "ingest_date", ingest_date()
    )
    results = validate(interactions, INTERACTIONS, by=["ingest_date"])
    return results.select(
        "ingest_date",
        F.explode(metric_map(INTERACTIONS)).alias("metric", "metric_value"),
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the shop tables, run the quality gate, and return the saved report even if the gate fails."""
    run = Run(
        Workspace(spark, scratch_path(spark, "workspace")),
        utc_now(),
        [inputs.shop_dataset(data_dir)],
    )
    ingest_stage(run)
    try:
        report = spark.read.parquet(*validate_stage(run).paths)
    except QualityGateError as error:
        report = error.report
    return report.drop("columns", "metrics", "rating_range_ok", "issues")


def quarantine_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the interactions into clean and quarantine tables, and return the rejected rows with their reasons."""
    interactions = read_table(spark, data_dir, "raw_interactions").drop("received_at")
    return quarantine(
        interactions, INTERACTIONS, "row_seq", scratch_path(spark, "quarantine")
    ).rejected


def quarantine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalogue into clean and quarantine tables, and return the rejected rows with their reasons."""
    products = read_table(spark, data_dir, "raw_products")
    return quarantine(
        products, PRODUCTS, "record_seq", scratch_path(spark, "quarantine")
    ).rejected


def catalog_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product IDs that are missing from the catalogue, duplicated or unrated. Validation allows all three."""
    return audit_catalog_keys(*inputs.read_shop_tables(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each uploaded file."""
    return upload_quality.detect_schema_drift(
        read_table(spark, data_dir, "source_files")
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each uploaded interaction file."""
    return upload_quality.validate_csv_uploads(
        read_table(spark, data_dir, "source_files")
    )


def validate_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each uploaded product file."""
    return upload_quality.validate_json_uploads(
        read_table(spark, data_dir, "source_files")
    )
