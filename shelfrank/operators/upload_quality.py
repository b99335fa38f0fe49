"""Validation of each uploaded file using its own columns. Each file is a single row, so the checks need no shuffle."""

import json
from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.documents import (
    get_csv_field,
    parse_csv_header,
    parse_csv_records,
    parse_json_records,
    let,
)
from shelfrank.functions.numbers import sum_columns
from shelfrank.operators.quality import INTERACTIONS, PRODUCTS, Rule, QualitySpec
from shelfrank.runtime import repartition_small_scan
from shelfrank.sources.uploads import filter_uploads


def detect_schema_drift(uploads: DataFrame) -> DataFrame:
    """Return each file's missing required columns and issue message. Unreadable files count as having no columns."""
    text = F.col("file_text")
    is_csv = F.col("dataset") == INTERACTIONS.dataset
    missing = F.col("missing_columns")
    missing_expr = F.when(
        is_csv, INTERACTIONS.missing_columns(parse_csv_header(text))
    ).otherwise(PRODUCTS.missing_columns(_json_keys(parse_json_records(text))))
    issue = F.when(is_csv, INTERACTIONS.schema_issue(missing)).otherwise(
        PRODUCTS.schema_issue(missing)
    )
    drift_df = repartition_small_scan(uploads).select(
        "file_path", "dataset", missing_expr.alias("missing_columns")
    )
    return drift_df.withColumn("schema_issue", issue)


def validate_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Return quality metrics and ``passed`` per interaction file. A header-only file can pass; an empty one cannot."""

    def compute_metrics(records: Column) -> Column:
        header = F.get(records, 0)
        rows = F.transform(
            F.slice(records, 2, F.size(records)),
            lambda fields: F.transform(
                header, lambda _, index: get_csv_field(fields, index)
            ),
        )
        return let(
            rows,
            lambda data_rows: _build_file_metrics(
                INTERACTIONS, header, data_rows, count_distinct_rows(data_rows)
            ),
        )

    def count_distinct_rows(rows: Column) -> Column:
        # Serialize rows so array_distinct can deduplicate by hash; arrays would be compared pairwise.
        return F.array_size(
            F.array_distinct(F.transform(rows, lambda row: F.to_json(row)))
        )

    metrics = let(parse_csv_records(F.col("file_text")), compute_metrics)
    return _build_validation_results(
        filter_uploads(uploads, INTERACTIONS.dataset), INTERACTIONS, metrics
    )


def validate_json_uploads(uploads: DataFrame) -> DataFrame:
    """Return quality metrics and ``passed`` per product file. Metrics are null for unreadable files.

    Duplicates are detected by JSON value: key order is ignored, ``100`` equals ``1e2``, and ``4.5`` differs
    from ``"4.5"``.
    """

    def compute_metrics(records: Column, keys: Column) -> Column:
        rows = F.transform(
            records, lambda record: F.transform(keys, lambda key: record[key])
        )
        return let(
            rows,
            lambda data_rows: _build_file_metrics(
                PRODUCTS, keys, data_rows, F.col("distinct_records")
            ),
        )

    @F.arrow_udf("int")
    def count_distinct_records(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_count_distinct_json_objects(text.as_py()) for text in texts), pa.int32()
        )

    metrics = let(
        parse_json_records(F.col("file_text")),
        lambda records: let(
            _json_keys(records), lambda keys: compute_metrics(records, keys)
        ),
    )
    files = filter_uploads(uploads, PRODUCTS.dataset).withColumn(
        "distinct_records", count_distinct_records("file_text")
    )
    return _build_validation_results(files, PRODUCTS, metrics)


def _count_distinct_json_objects(text: str | None) -> int | None:
    """Count the distinct objects in a JSON array.

    Runs in Python because Spark's types either lose a value's JSON type or preserve its literal formatting.
    """

    def to_hashable(value: object) -> Hashable:
        if isinstance(value, dict):
            return frozenset(
                (key, to_hashable(member)) for key, member in value.items()
            )
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, list)
            else (isinstance(value, bool), value)
        )

    try:
        records = json.loads(text or "")
        return len(
            {
                to_hashable(
                    {key: value for key, value in record.items() if value is not None}
                )
                for record in records
            }
        )
    except (ValueError, TypeError, AttributeError, RecursionError):
        return None


def _json_keys(records: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.transform(records, lambda record: F.map_keys(record)))
    )


def _build_file_metrics(
    spec: QualitySpec, column_names: Column, rows: Column, distinct_count: Column
) -> Column:
    """Build a struct of metrics for one file. Each element of ``rows`` is an array aligned with ``column_names``."""

    def count_failures(rule: Rule) -> Column:
        column_index = F.array_position(column_names, rule.column).cast("int") - 1
        values = F.transform(rows, lambda row: F.get(row, column_index))
        return F.array_size(F.filter(values, lambda value: rule.fails(value))).alias(
            rule.metric
        )

    return F.struct(
        F.array_size(rows).cast("bigint").alias("row_count"),
        F.array_size(F.filter(F.flatten(rows), lambda value: value.isNull())).alias(
            "missing_values"
        ),
        (F.array_size(rows) - distinct_count).alias("duplicate_rows"),
        *(count_failures(rule) for rule in spec.value_rules),
        F.size(spec.missing_columns(column_names)).alias("missing_columns"),
    )


def _build_validation_results(
    files: DataFrame, spec: QualitySpec, metrics: Column
) -> DataFrame:
    failure_count = sum_columns(
        F.col(name) for name in (*spec.metrics, "missing_columns")
    )
    return files.select("file_path", F.inline(F.array(metrics))).select(
        "file_path",
        "row_count",
        *(F.col(name).cast("bigint") for name in spec.metrics),
        failure_count.eqNullSafe(0).alias("passed"),
    )
