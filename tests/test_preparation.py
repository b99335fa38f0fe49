"""Tests for data preparation, profiling and the accuracy of approximate aggregates."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.operators.events import ingest_date, to_rating_events
from shelfrank.operators.features import build_features, build_features_from_raw
from shelfrank.operators.fingerprints import table_fingerprint
from shelfrank.operators.prepare import (
    Encoding,
    count_product_events,
    prepare,
    build_weighted_catalog,
)
from shelfrank.operators.sketches import (
    ReachSketchStore,
    approx_medians,
    approx_sparsity,
    find_frequent_products,
)
from shelfrank.queries import inputs, preparation
from shelfrank.queries.inputs_sql import EVENTS, JOINED
from shelfrank.queries.preparation_sql import SPARSITY
from tests.comparison import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.usage import usage_of


@pytest.fixture
def interactions(table):
    def build(*product_ids):
        rows = (
            (i, "u", product_id, "4", None, None, None, None)
            for i, product_id in enumerate(product_ids)
        )
        return table(schemas.TABLE_SCHEMAS["raw_interactions"], *rows)

    return build


@pytest.fixture
def products(table):
    records = zip(
        "abcde",
        ["beauty", None, "Action", "Action", "toys"],
        ["10", "20", "40", "?", "30"],
    )
    rows = (
        (i, key, "name", category, price, "3")
        for i, (key, category, price) in enumerate(records)
    )
    return table(schemas.TABLE_SCHEMAS["raw_products"], *rows)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_to_rating_events_keeps_malformed_and_drops_missing_ratings(table):
    string_df = table(
        "user_id string, product_id string, rating string",
        ("u", "p", "NaN"),
        ("u", "q", None),
    )
    numeric_df = table(
        "user_id string, product_id string, rating double",
        ("u", "p", math.nan),
        ("u", "q", 4.0),
    )
    assert_rows(to_rating_events(string_df), [("u", "p", None)])
    assert_rows(to_rating_events(numeric_df), [("u", "q", 4.0)])


def test_prepare_imputes_weighted_median_and_encodes_in_code_point_order(
    interactions, products
):
    prepared = prepare(interactions("a", "a", "b", "c", "d"), products)
    assert_rows(
        prepared.select(
            "product_id", "price", "category", "category_code", "popularity_scaled"
        ).distinct(),
        [
            ("a", 10.0, "beauty", 2, 0.0),
            ("b", 20.0, "Unknown", 1, 0.0),
            ("c", 40.0, "Action", 0, 0.0),
            ("d", 15.0, "Action", 0, 0.0),
        ],
    )


def test_fitted_encoding_applies_to_new_data(interactions, products):
    encoding = Encoding.fit(
        build_weighted_catalog(count_product_events(interactions("a", "b")), products)
    )
    prepared = prepare(interactions("a", "e", "unlisted"), products, encoding)
    assert_rows(
        prepared.select("product_id", "price_scaled", "category_code"),
        [("a", -1.0, 1), ("e", 3.0, None), ("unlisted", 0.0, 0)],
    )


def test_features_from_prepared_and_raw_tables_match(spark, awkward_dir):
    tables = inputs.read_shop_tables(spark, awkward_dir)
    for from_prepared, from_raw in zip(
        build_features(prepare(*tables)), build_features_from_raw(*tables)
    ):
        assert from_prepared.dtypes == from_raw.dtypes
        assert_rows(from_prepared, collect_sorted_rows(from_raw))


def test_fingerprint_depends_on_content_not_row_order(table):
    single_rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    variants = [[], [("x", None)] * 2, *([row] for row in single_rows)]
    assert len(
        {
            table_fingerprint(table("a string, b string", *rows)).digest
            for rows in variants
        }
    ) == len(variants)
    df = table("a string, b string", *(rows[0] for rows in variants[1:]))
    assert table_fingerprint(df.repartition(3)) == table_fingerprint(
        df.orderBy(F.desc("a")).coalesce(1)
    )


def test_approx_sparsity_is_within_tolerance(spark, data_dir):
    ((*exact, _),) = fetch_sql_rows(data_dir, SPARSITY)
    event_count, user_count, product_count, pair_count, sparsity = (
        preparation.approx_sparsity(spark, data_dir).first()
    )
    assert [(event_count,)] == fetch_sql_rows(
        data_dir, f"WITH {EVENTS} SELECT count(*) FROM events"
    )
    assert [user_count, product_count, pair_count] == pytest.approx(exact, rel=0.03)
    assert sparsity == pytest.approx(1 - pair_count / (user_count * product_count))


def test_approx_medians_are_observed_values_within_rank_error(spark, data_dir):
    estimates = preparation.approx_medians(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == ["price", "popularity_score"]
    for name, count, median in estimates:
        non_null_sql = (
            f"WITH {JOINED} SELECT {name} FROM joined WHERE {name} IS NOT NULL"
        )
        values = [value for value, in fetch_sql_rows(data_dir, non_null_sql)]
        assert count == len(values) and median in values
        below = sum(value < median for value in values)
        above = sum(value > median for value in values)
        assert max(below, above) <= 0.501 * count + 1


def test_coarse_median_sketch_respects_rank_error(table):
    rng = random.Random(0)
    rows = [
        (rng.lognormvariate(0, 2), rng.choice([1, 2, 3, 1000, 2**33 + 5]))
        for _ in range(5000)
    ]
    catalog = (
        table("price double, weight bigint", *rows)
        .repartition(6)
        .withColumn("none", F.lit(None).cast("double"))
    )
    null_stats, (_, count, median) = sorted(
        approx_medians(catalog, ["price", "none"], rank_error=0.02).collect()
    )
    assert null_stats == ("none", 0, None) and count == sum(
        weight for _, weight in rows
    )
    assert sum(weight for value, weight in rows if value < median) <= 0.52 * count
    assert sum(weight for value, weight in rows if value > median) <= 0.52 * count


def test_sketches_handle_empty_input(interactions):
    assert_rows(approx_sparsity(interactions()), [(0, 0, 0, 0, None)])
    assert_rows(find_frequent_products(interactions()), [])


def test_approx_top_items_finds_all_frequent_products(spark, data_dir):
    exact = dict(
        fetch_sql_rows(
            data_dir,
            f"WITH {EVENTS} SELECT product_id, count(*) FROM events GROUP BY ALL",
        )
    )
    total_events = sum(exact.values())
    top_items = preparation.approx_top_items(spark, data_dir).collect()
    assert {row.product_id for row in top_items} >= {
        key for key, count in exact.items() if count >= 0.005 * total_events
    }
    for product_id, estimate, event_count in top_items:
        assert event_count == total_events and exact[product_id] >= 0.004 * total_events
        assert abs(estimate - exact[product_id]) <= 0.0005 * total_events


def test_approx_product_reach_is_within_tolerance(spark, data_dir):
    aggregates = (
        "count(*), count(DISTINCT CAST(received_at AS DATE)), count(DISTINCT user_id)"
    )
    exact = sorted(
        fetch_sql_rows(
            data_dir,
            f"WITH {EVENTS} SELECT product_id, {aggregates} FROM events GROUP BY ALL",
        )
    )
    estimated = sorted(preparation.approx_product_reach(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.04
    )


def test_reach_sketches_merge_over_date_range_and_update_idempotently(
    spark, awkward_dir, tmp_path
):
    events = inputs.events(spark, awkward_dir)
    store = ReachSketchStore(spark, str(tmp_path / "reach"))
    store.update(events)
    store.update(events.where(ingest_date() == "2026-03-08"))
    expected_sql = f"""
        WITH {EVENTS} SELECT product_id, count(*), count(DISTINCT CAST(received_at AS DATE)), count(DISTINCT user_id)
        FROM events WHERE CAST(received_at AS DATE) BETWEEN '2026-03-07' AND '2026-03-08' GROUP BY ALL
    """
    assert_rows(
        store.reach(date(2026, 3, 7), date(2026, 3, 8)),
        fetch_sql_rows(awkward_dir, expected_sql),
    )


def test_weighted_catalog_does_not_collect_products_to_driver(spark):
    product_id_expr = "sha2(string(id), 256) AS product_id"
    attribute_exprs = "'c' AS category", "'1' AS price", "'2' AS popularity_score"
    products = spark.range(20_000).selectExpr(
        "id AS record_seq", product_id_expr, *attribute_exprs
    )
    with usage_of(spark) as usage:
        catalog = build_weighted_catalog(
            spark.range(100, 20_050).selectExpr(product_id_expr, "id AS weight"),
            products,
        )
    assert catalog.where("record_seq = weight").count() == 19_900
    assert (
        catalog.where("record_seq != weight").count()
        == catalog.where("category = 'Unknown'").count()
        == 50
    )
    assert usage.largest_result < 32 * 20_000
