"""Tests for holdout splits, model predictions and hybrid recommendations."""

import os
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.model.biases import BiasModel
from shelfrank.model.factors import FactorModel
from shelfrank.model.hybrid import build_hybrid_model
from shelfrank.model.liking import LikingModel
from shelfrank.model.recommend import Recommender
from shelfrank.operators.split import Ratings, hold_out_last_liked
from shelfrank.queries import serving
from shelfrank.queries.inputs_sql import EVENTS
from shelfrank.queries.serving_sql import POPULARITY_BASELINE
from shelfrank.sources.tables import read_table
from tests.comparison import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.dense import load_dense_ratings, to_factor_matrix

EVENT_SCHEMA = "row_seq bigint, user_id string, product_id string, rating double"


@pytest.fixture
def events(table):
    return lambda *rows: table(
        EVENT_SCHEMA, *((row_seq, *row) for row_seq, row in enumerate(rows))
    )


def split_factor_matrices(df):
    """Split (side, id, factors) rows into user and product factor matrices."""
    rows = [
        (side, key, np.ravel(factors).tolist()) for side, key, *factors in df.collect()
    ]
    return (
        to_factor_matrix([row[1:] for row in rows if row[0] == side])
        for side in ("user", "product")
    )


def test_holds_out_last_liked_event_and_keeps_duplicates_in_training(events):
    df = events(
        ("u", "a", 5.0),
        ("u", "b", 4.0),
        ("u", "b", 4.0),
        ("u", "c", 2.0),
        ("v", "a", 9.0),
        ("w", "a", None),
    )
    assert_rows(
        hold_out_last_liked(df).where("is_test").select("row_seq"), [(2,), (4,)]
    )


def test_holds_out_one_row_when_event_has_multiple_prepared_rows(table):
    df = table(
        f"record_seq bigint, {EVENT_SCHEMA}",
        (1, 7, "u", "a", 5.0),
        (2, 7, "u", "a", 5.0),
        (3, 6, "u", "b", 5.0),
    )
    held_out = hold_out_last_liked(df, ["row_seq", "record_seq"]).where("is_test")
    assert_rows(held_out.select("row_seq", "record_seq"), [(7, 2)])


LAST_VALID_EVENTS = f"""
WITH {EVENTS} SELECT user_id, max_by(product_id, row_seq), max_by(rating, row_seq)
FROM events WHERE rating BETWEEN 1 AND 5 GROUP BY ALL
"""


@pytest.mark.parametrize(
    "ratings",
    [[], [5.0, 5.0], [1.0, 5.0, 2.0, 4.0]],
    ids=["none", "all liked", "mixed"],
)
def test_predict_handles_cold_start_without_label_leakage(
    table, events, tmp_path, ratings
):
    train_df = events(*((f"u{i % 2}", "a", rating) for i, rating in enumerate(ratings)))
    test_df = events(
        ("u0", "a", 1.0), ("u0", "a", 5.0), ("new", "new", 1.0), ("new", "new", 5.0)
    )
    for model in (
        BiasModel.fit(train_df),
        LikingModel.fit(train_df, table(schemas.TABLE_SCHEMAS["raw_products"])),
    ):
        predictions = sorted(model.save(str(tmp_path)).predict(test_df).collect())
        known_low, known_high, unseen_low, unseen_high = (
            row[-1] for row in predictions
        )
        assert (
            known_low == known_high
            and unseen_low == unseen_high
            and np.isfinite([known_low, unseen_low]).all()
        )


def test_cold_start_users_and_products_are_matched_by_attributes(table, events):
    books = [f"book{i}" for i in range(6)]
    pans = [f"pan{i}" for i in range(6)]
    products = [
        *((key, "books") for key in [*books, "new book"]),
        *((key, "pans") for key in [*pans, "new pan"]),
    ]
    catalog = table(
        schemas.TABLE_SCHEMAS["raw_products"],
        *((1, key, "n", category, "9", "3") for key, category in products),
    )
    history = [("reader", key, 5.0) for key in books] + [
        ("new cook", key, 5.0) for key in pans
    ]
    history.append(("silent", "pan3", None))
    ratings = Ratings.of(events(*history))
    vectors = [(key, [1.0, 0.0]) for key in books] + [(key, [0.0, 1.0]) for key in pans]
    factors = table(schemas.PRODUCT_FACTORS_SCHEMA, *vectors)
    model = FactorModel(
        table(schemas.USER_FACTORS_SCHEMA, ("reader", [5.0, 0.0])),
        factors,
        ratings.seen,
        rank=2,
    )
    recommendations = Recommender(
        build_hybrid_model(model, ratings, catalog)
    ).for_everyone(1)
    expected = [("reader", "new book"), ("new cook", "new pan"), ("silent", "pan3")]
    assert_rows(recommendations.select("user_id", "product_id"), expected)


def test_hybrid_recommends_unseen_products_to_every_user(spark, medium_dir):
    dense = load_dense_ratings(medium_dir, hold_out=False)
    known_users = dict(fetch_sql_rows(medium_dir, "FROM model_users"))
    recommendations = serving.hybrid_recommender(spark, medium_dir)
    expected = [
        (user, user not in known_users, 5) for user in {*dense.users, *known_users}
    ]
    assert_rows(
        recommendations.groupBy("user_id", "is_new_user").agg(
            F.count_distinct("product_id")
        ),
        expected,
    )
    seen = {
        (dense.users[row], dense.products[column])
        for row, column in np.argwhere(dense.cells)
    }
    assert not seen & set(
        collect_sorted_rows(recommendations.select("user_id", "product_id"))
    )


def test_hybrid_recommends_cold_start_product_to_every_user(spark, medium_dir):
    known_products = dict(fetch_sql_rows(medium_dir, "FROM model_products"))
    rows = sorted(serving.hybrid_recommender(spark, medium_dir).collect())
    assert all(
        row.is_new_product == (row.product_id not in known_products) for row in rows
    )
    assert {row.user_id for row in rows if row.is_new_product} == {
        row.user_id for row in rows
    }
    assert all(
        row.rank_no == 1 or row.score <= previous.score
        for previous, row in pairwise(rows)
    )
