"""Tests for shuffle volume, partition skew and driver result size on large tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.operators import joins
from shelfrank.operators.features import FEATURE_SCHEMA
from shelfrank.operators.films import build_film_catalog
from shelfrank.plans.lineage import build_stage_tables
from shelfrank.queries import inputs
from shelfrank.runtime import materialize
from shelfrank.schemas import GENRE_COLUMNS
from tests.comparison import assert_rows, get_physical_plan, collect_sorted_rows
from tests.usage import usage_of


@pytest.fixture
def skewed(spark):
    """A skewed table of 6,000 rows: half have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 11 > 0, F.col("id") % 500)
    return spark.range(6000, numPartitions=4).select("id", key.alias("key"))


def test_finds_hot_keys_without_shuffling_all_keys(spark):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id % 10 = 0, 0, id) AS key"
    )
    with usage_of(spark) as usage:
        (hot_key,) = joins.find_hot_keys(df, ["key"]).collect()
    assert (
        hot_key.key_rows == pytest.approx(20_000, rel=0.02)
        and usage.shuffled_rows < 100
    )
    assert joins.find_hot_keys(df.where("key < 0"), ["key"]).isEmpty()


def test_salted_key_sums_match_window_sum_without_skew(spark, skewed):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        actual = materialize(
            joins.SaltedKeySums(
                skewed, "key", {"total": F.col("id")}, salt="id"
            ).attach(skewed)
        )
    finally:
        spark.conf.unset(conf_key)
    expected = skewed.select(
        "*",
        F.when(F.col("key").isNotNull(), F.sum("id").over(Window.partitionBy("key"))),
    )
    assert_rows(actual.select("id", "key", "total"), collect_sorted_rows(expected))
    assert (
        max(
            count
            for _, count in actual.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1800
    )


def test_stage_tables_do_not_recompute_catalog_join(spark, awkward_dir):
    tables = build_stage_tables(*inputs.read_shop_tables(spark, awkward_dir))
    assert "Join" not in get_physical_plan(tables["prepared"]) + get_physical_plan(
        tables["categories"]
    )
    assert tables["features"].count() == tables["prepared"].count() > 0


def test_film_catalog_does_not_collect_films_to_driver(spark):
    genre_exprs = (f"0 AS {name}" for name in GENRE_COLUMNS)
    films = spark.range(100_010).selectExpr(
        "id AS movie_id", "'t' AS title", *genre_exprs
    )
    with usage_of(spark) as usage:
        catalog = materialize(
            build_film_catalog(
                films, spark.range(100_000).selectExpr("id AS item_id", "5D AS rating")
            )
        )
    assert_rows(
        catalog.groupBy("popularity_score").count(), [(5.0, 100_000), (0.0, 10)]
    )
    assert usage.largest_result < 2 * 100_000
