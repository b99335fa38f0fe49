"""Tests for sharing interaction and catalog scans across feature versions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.times import time_literal
from shelfrank.operators.features import TotalsHistory, build_features_from_raw
from shelfrank.queries import features, features_sql
from shelfrank.sources.tables import read_table, table_path
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.usage import usage_of

DAYS = [datetime(2026, 1, day) for day in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def shop(table):
    """Synthetic data with nulls, duplicates, non-numeric ratings, a hot user key, and duplicate or unlisted products."""
    interactions = table(
        "row_seq bigint, user_id string, product_id string, rating string, received_at timestamp_ntz",
        *[(i, "hot", "ab"[i % 2], str(i % 5), DAYS[1 + i % 3]) for i in range(60)],
        *[(60, "u", "a", "4.5", DAYS[1])] * 2,
        *[
            (61, None, "a", "1", DAYS[1]),
            (62, "u", None, "1", DAYS[1]),
            (63, "u", "a", None, DAYS[1]),
        ],
        *[(64, "", "unlisted", "good", DAYS[1]), (65, "", "unlisted", "2", DAYS[2])],
        *[
            (66, "v", "late", "3", DAYS[3]),
            (67, "v", "", "5", None),
            (68, "hot", "b", "5", None),
        ],
    )
    products = table(
        "record_seq bigint, product_id string, name string, category string, price string, popularity_score string",
        *[(1, "a", "A", "Toys", "10", "1")] * 2,
        *[
            (2, "a", "A", None, None, "2"),
            (3, "b", "B", "Games", "30", None),
            (4, None, "N", "Toys", "1", "1"),
        ],
        *[
            (5, "late", "L", "Art", "90", "5"),
            (6, "", "", "", "", ""),
            (7, "unrated", "U", "Bags", "7", "3"),
        ],
    )
    return interactions, products


@pytest.fixture(scope="module")
def history(shop):
    return TotalsHistory(*shop, [DAYS[2], None, DAYS[0], DAYS[1], DAYS[2]])


@pytest.mark.parametrize("time", [*DAYS[:3], None])
def test_features_from_shared_totals_match_standalone_build(shop, history, time):
    interactions, products = shop
    received = (
        interactions.where(F.col("received_at") <= time_literal(time))
        if time
        else interactions
    )
    expected = collect_sorted_rows(build_features_from_raw(received, products).table)
    assert_rows(
        build_features_from_raw(received, products, history.until(time)).table,
        expected,
        tolerance=0,
    )


def test_lookup_aggregates_interactions_once_for_all_versions(spark, small_dir):
    table_count = (
        read_table(spark, small_dir, "feature_saves")
        .select("version_label")
        .distinct()
        .count()
        + 1
    )
    with usage_of(spark) as usage:
        assert_matches_sql(
            features.lookup_features(spark, small_dir),
            features_sql.LOOKUP_FEATURES,
            small_dir,
        )
    # Allow two scans per table (write and lookup), three shared scans, and one more to cover the small inputs.
    assert (
        usage.rows_read
        < (2 * table_count + 4)
        * read_table(spark, small_dir, "raw_interactions").count()
    )


def test_replaying_saves_aggregates_interactions_once(spark, small_dir):
    save_count = read_table(spark, small_dir, "feature_saves").count()
    with usage_of(spark) as usage:
        version = features.read_feature_version(spark, small_dir)
    assert_matches_sql(version, features_sql.READ_FEATURE_VERSION, small_dir)
    assert (
        usage.rows_read
        < (save_count + 4) * read_table(spark, small_dir, "raw_interactions").count()
    )


def test_feature_version_is_empty_without_saves(spark, table, tmp_path):
    for name in ("feature_saves", "raw_interactions", "raw_products"):
        table(schemas.TABLE_SCHEMAS[name]).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert_rows(features.read_feature_version(spark, str(tmp_path)), [])


def test_rows_after_last_save_are_ignored_without_broadcast_joins(
    shop, limit_broadcasts
):
    interactions, products = shop
    received = interactions.where(F.col("received_at") <= time_literal(DAYS[2]))
    expected = collect_sorted_rows(build_features_from_raw(received, products).table)
    limit_broadcasts(1)
    assert_rows(
        build_features_from_raw(
            received, products, TotalsHistory(*shop, DAYS[1:3]).until(DAYS[2])
        ).table,
        expected,
    )
