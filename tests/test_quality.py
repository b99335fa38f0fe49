"""Tests for validation rules and data quality reports against hand-computed results."""

import math

from shelfrank import schemas
from shelfrank.operators.quality import (
    INTERACTIONS,
    PRODUCTS,
    build_quality_report,
    validate,
)
from shelfrank.sources.tables import read_table
from tests.comparison import assert_rows
from tests.usage import usage_of

TYPED_INTERACTION_SCHEMA = """
    user_id string, product_id string, rating bigint, event_timestamp string, purchase_flag bigint, session_id string
"""
VALID_ROWS = [
    ("A1", "B1", 3, "2025-02-03 04:05:06", 0, "s1"),
    ("A2", "B2", 1, "2025-02-04 04:05:06", 1, "s2"),
]


def test_valid_interactions_have_no_issues(table):
    assert_rows(
        validate(table(TYPED_INTERACTION_SCHEMA, *VALID_ROWS), INTERACTIONS),
        [(2, 0, 0, 0, 0, [], True)],
    )


def test_empty_table_passes_validation(table):
    assert_rows(
        validate(table(TYPED_INTERACTION_SCHEMA), INTERACTIONS),
        [(0, 0, 0, 0, 0, [], True)],
    )


def test_missing_columns_fail_all_rows_but_only_rating_is_reported_separately(table):
    issues = [
        "Schema mismatch - missing interaction columns: event_timestamp, rating",
        "Ratings outside allowed range 1-5",
    ]
    df = table(TYPED_INTERACTION_SCHEMA, *VALID_ROWS).drop("rating", "event_timestamp")
    assert_rows(validate(df, INTERACTIONS), [(2, 0, 0, 2, 2, issues, False)])


def test_product_with_null_category_fails_validation(table):
    issues = [
        "Schema mismatch - missing product columns: name, popularity_score, price",
        "Missing values detected in products data",
        "Missing category values",
    ]
    result = validate(
        table("product_id string, category string", ("B1", None)), PRODUCTS
    )
    assert_rows(result, [(1, 1, 0, 1, 1, issues, False)])


def test_nan_is_treated_as_null_in_missing_and_duplicate_counts(table):
    df = table(
        schemas.PRODUCT,
        ("a", "n", "c", math.nan, 5.0),
        ("a", "n", "c", None, 5.0),
        ("b", "", "", 0.01, 0.0),
    )
    assert_rows(validate(df, PRODUCTS).drop("issues"), [(3, 2, 1, 2, 0, False)])


def test_extra_columns_are_validated_regardless_of_name(table):
    df = table(
        f"{TYPED_INTERACTION_SCHEMA}, `note.text` string, count int",
        (*VALID_ROWS[0], None, 1),
        (*VALID_ROWS[0], "x", 1),
    )
    assert_rows(validate(df, INTERACTIONS).drop("issues"), [(2, 1, 0, 0, 0, False)])


def test_report_fails_if_any_dataset_fails(table):
    zero_price_df = table(schemas.PRODUCT, ("a", "n", "c", 0.0, 1.0))
    report = build_quality_report(
        {
            INTERACTIONS: table(TYPED_INTERACTION_SCHEMA, *VALID_ROWS),
            PRODUCTS: zero_price_df,
        }
    )
    assert_rows(
        report.select("dataset", "issues", "datasets_checked", "passed"),
        [
            ("interactions", [], 2, False),
            ("products", ["Invalid price values"], 2, False),
        ],
    )


def test_report_shuffles_full_rows_only_for_duplicate_candidates(spark):
    df = spark.range(20_200).selectExpr(
        "id AS row_seq", "sha2(string(id % 20000), 512) AS user_id", "'4' AS rating"
    )
    with usage_of(spark) as usage:
        (report,) = build_quality_report({INTERACTIONS: df}).collect()
    assert (report.row_count, report.duplicate_rows) == (20_200, 200)
    assert usage.shuffled < 32 * 20_000


def test_report_does_not_count_hash_collisions_as_duplicates(table):
    df = table(
        "user_id string, product_id string",
        ("a", None),
        (None, "a"),
        (None, None),
        (None, None),
        ("a", "b"),
    )
    (report,) = build_quality_report({INTERACTIONS: df}).collect()
    assert (report.row_count, report.missing_values, report.duplicate_rows) == (5, 6, 1)
