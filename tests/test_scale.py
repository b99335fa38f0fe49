"""Tests for operators that mitigate data skew and avoid single-task bottlenecks."""

import random
import statistics
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank import runtime
from shelfrank.operators import joins, ordering
from shelfrank.operators.point_in_time import with_point_in_time_features
from shelfrank.operators.scaling import ScalingStats, fit_scaling_stats
from tests.comparison import assert_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def facts(spark):
    """A skewed fact table of 6,000 rows: half have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 11 > 0, F.col("id") % 500)
    return spark.range(6000, numPartitions=4).select("id", key.alias("key"))


@pytest.fixture
def lookup(table):
    return table(
        "key bigint, value string",
        (0, "a"),
        (0, "b"),
        (None, "c"),
        *((key, "d") for key in range(1, 300)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(facts, lookup, either_scale, how):
    assert_rows(
        joins.lookup_join(facts, lookup, "key", how, salt="id"),
        collect_sorted_rows(facts.join(lookup, "key", how)),
    )


def test_lookup_is_broadcast_only_within_size_threshold(
    facts, lookup, limit_broadcasts
):
    size = joins.measure_size(lookup)
    assert (
        size
        == joins.measure_size(joins.materialize_with_size(lookup))
        == (302, 302 * (32 + 8 + 8 + 1))
    )
    assert joins.measure_size(joins.materialize_with_size(lookup.limit(0))) == (0, 0)
    limit_broadcasts(size.bytes)
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(facts, lookup, "key", "left", salt="id")
    )
    limit_broadcasts(size.bytes - 1)
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(facts, lookup, "key", "left", salt="id")
    )


def test_salted_join_spreads_hot_key_without_reshuffling_cached_facts(facts, lookup):
    salted = joins.SaltedFacts(facts, ["key"], salt="id")
    salted.persist()
    joined = salted.join(lookup.dropDuplicates(["key"]), "left")
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    post_cache_plan = get_physical_plan(joined).split("InMemoryTableScan")[0]
    salted.unpersist()
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1800
    assert "Exchange" not in post_cache_plan


def test_lookup_join_salts_hot_keys_on_lookup_side(
    table, facts, limit_broadcasts, many_ranges
):
    limit_broadcasts(1)
    small_df = table("key bigint, row bigint", *((key, key) for key in range(500)))
    joined = runtime.materialize(
        joins.lookup_join(small_df, facts, "key", "inner", salt="row", lookup_salt="id")
    )
    assert_rows(joined, collect_sorted_rows(small_df.join(facts, "key")))
    assert (
        max(
            count
            for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1800
    )


def test_lookup_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(facts, lookup, "key", "full", salt="id")


@pytest.fixture
def many_ranges(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)


def test_row_index_and_running_total_continue_across_range_partitions(
    table, many_ranges
):
    values = random.Random(0).sample(range(10**6), 500)
    df = table("value bigint", *((value,) for value in values))
    assert_rows(
        ordering.with_row_index(df, ["value"], "position"),
        zip(sorted(values), range(500)),
    )
    expected_totals = zip(sorted(values), accumulate(sorted(values)))
    assert_rows(
        ordering.with_running_total(df, ["value"], "value", "sum"), expected_totals
    )
    assert ordering.with_row_index(df.limit(0), ["value"], "position").count() == 0


def test_first_and_last_per_key_preserve_nulls(table):
    rows = [(2, "a", "x"), (1, "a", None), (None, "b", "y"), (3, "b", None)]
    df = table("position int, key string, value string", *rows)
    assert_rows(
        ordering.first_per_key(df, ["key"], ["position"]),
        [(1, "a", None), (None, "b", "y")],
    )
    assert_rows(
        ordering.last_per_key(df, ["key"], ["position"]),
        [(2, "a", "x"), (3, "b", None)],
    )


@pytest.mark.parametrize(
    "weights",
    [
        {10.0: 2, 20.0: 1, 40.0: 1, None: 1},
        {1.0: 1, 2.0: 50, 3.0: 2},
        {1e9 + step / 8: step % 5 + 1 for step in range(200)},
        {-1e150: 1, 0.0: 1, 1e200: 1, None: 3},
    ],
)
def test_weighted_scaling_stats_match_repeated_values(
    table, either_scale, many_ranges, weights
):
    values = [
        value
        for value, weight in weights.items()
        if value is not None
        for _ in range(weight)
    ]
    median = statistics.median(values)
    null_count = weights.get(None, 0)
    imputed = values + [median] * null_count
    stats = fit_scaling_stats(
        table("price double, weight bigint", *weights.items()), ["price"]
    )["price"]
    assert (stats.value_count, stats.filled_count, stats.median) == (
        len(values),
        null_count,
        median,
    )
    assert stats.mean == pytest.approx(statistics.fmean(imputed), rel=1e-12)
    assert stats.std == pytest.approx(statistics.pstdev(imputed), rel=1e-12)


def test_scaling_does_not_depend_on_partitioning(table):
    rng = random.Random(0)
    df = table(
        "price double, weight bigint",
        *((rng.lognormvariate(3, 2), rng.randint(1, 99)) for _ in range(999)),
    )
    assert fit_scaling_stats(df.repartition(7), ["price"]) == fit_scaling_stats(
        df.coalesce(1), ["price"]
    )


def test_constant_and_all_null_columns_scale_to_zero_and_null(table):
    df = table(
        "same double, none double, weight bigint", (0.1, None, 3), (None, None, 1)
    )
    constant_stats, null_stats = fit_scaling_stats(df, ["same", "none"]).values()
    assert (constant_stats, null_stats) == (
        ScalingStats(3, 1, 0.1, 0.1, 0.0),
        ScalingStats(0, 4),
    )
    assert_rows(
        df.select(constant_stats.standardize(df.same), null_stats.standardize(df.none)),
        [(0.0, None)] * 2,
    )


def test_point_in_time_features_match_window_functions_without_skew(spark, many_ranges):
    # The hot product's events all come first, so global period boundaries would not split them evenly.
    row_seq = F.col("id")
    events = spark.range(6000).select(
        row_seq.alias("row_seq"),
        F.when(row_seq % 3 == 0, 0)
        .otherwise(row_seq % 400)
        .cast("string")
        .alias("user_id"),
        F.when(row_seq < 3000, 0)
        .otherwise(row_seq % 300)
        .cast("string")
        .alias("product_id"),
        F.nullif(row_seq % 6, F.lit(0)).cast("double").alias("rating"),
    )
    by_user, by_item = (
        Window.partitionBy(key)
        .orderBy("row_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
        for key in ("user_id", "product_id")
    )
    count, mean = F.count("*"), F.avg("rating")
    expected = events.select(
        "*",
        count.over(by_user),
        mean.over(by_user),
        mean.over(by_item),
        count.over(by_item),
    )
    features = runtime.materialize(with_point_in_time_features(events))
    assert_rows(features, collect_sorted_rows(expected))
    assert (
        features.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1800
    )


def test_point_in_time_features_can_be_planned_with_thousands_of_periods(spark):
    events = spark.range(20_000).selectExpr(
        "id AS row_seq", "'u' AS user_id", "'p' AS product_id", "1D AS rating"
    )
    spark.conf.set("spark.sql.shuffle.partitions", 2000)
    try:
        counts = collect_sorted_rows(
            with_point_in_time_features(events).select(
                "row_seq", "user_activity_frequency", "item_popularity"
            )
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert sorted(counts) == [(row_seq,) * 3 for row_seq in range(20_000)]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.scratch_path(
        spark, "anything"
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
