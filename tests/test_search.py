"""Tests for single-task and sharded pruned search against brute force, on data with many ties."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank import schemas
from shelfrank.model import search
from shelfrank.model.box_search import NEGATED_SCORE, SQUARED_DISTANCE, BoxSearch, Cost
from shelfrank.model.factors import FactorModel
from shelfrank.model.recommend import (
    Recommender,
    find_nearest_products,
    format_responses,
)
from shelfrank.model.search import index_products
from shelfrank.operators.joins import measure_size
from shelfrank.runtime import materialize
from tests.comparison import assert_rows

COSTS = {"score": NEGATED_SCORE, "distance": SQUARED_DISTANCE}
VECTOR = pa.list_(pa.float64())
IDS = pa.list_(pa.string())
PRODUCT_SCHEMA = pa.schema({"product_id": pa.string(), "factors": VECTOR})
QUERY_SCHEMA = pa.schema(
    {"query_id": pa.string(), "factors": VECTOR, "k": pa.int32(), "excluded": IDS}
)


def make_case(seed, product_count, rank, levels):
    """Generate products and queries quantized to ``levels`` values. About a third of the products share one vector."""
    rng = np.random.default_rng(seed)

    def make_vector():
        return (rng.integers(0, levels, rank) * (rng.random(rank) < 0.7) / 7).tolist()

    shared_vector = make_vector()
    products = [
        (f"p{i}", shared_vector if rng.random() < 1 / 3 else make_vector())
        for i in range(product_count)
    ]
    queries = []
    for i in range(30):
        exclusion_rate = rng.choice([0, 0.1, 0.9, 1])
        excluded = [
            "unlisted",
            *(key for key, _ in products if rng.random() < exclusion_rate),
        ]
        queries.append(
            (
                f"q{i}",
                make_vector(),
                int(rng.choice([0, 1, 5, 5, 40, 2**31 - 1])),
                excluded,
            )
        )
    return products, queries


def brute_force_top_k(products, queries, metric):
    def compute_cost(query, vector):
        result = 0.0
        for a, b in zip(query, vector):
            result += -a * b if metric == "score" else (a - b) * (a - b)
        return result

    return {
        key: sorted(
            (compute_cost(query, vector), product)
            for product, vector in products
            if product not in excluded
        )[:k]
        for key, query, k, excluded in queries
    }


def to_arrow_table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def get_hits_by_query(results):
    return {
        row["query_id"]: [tuple(hit.values()) for hit in row["hits"]]
        for row in results.to_pylist()
    }


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 999),
    product_count=st.integers(0, 300),
    rank=st.integers(1, 5),
    levels=st.sampled_from([1, 3, 999]),
    name=st.sampled_from(list(COSTS)),
)
def test_single_shard_search_matches_brute_force(
    seed, product_count, rank, levels, name
):
    products, queries = make_case(seed, product_count, rank, levels)
    (batch,) = to_arrow_table(QUERY_SCHEMA, queries).to_batches()
    results = BoxSearch(
        to_arrow_table(PRODUCT_SCHEMA, products), rank, COSTS[name]
    ).answer(batch)
    assert get_hits_by_query(pa.Table.from_batches(list(results))) == brute_force_top_k(
        products, queries, name
    )


@pytest.mark.parametrize("name", COSTS)
def test_search_prunes_most_products_despite_duplicate_vectors(name):
    products, queries = make_case(0, 20_000, 3, 999)
    term_counts = []

    def term_spy(query, values):
        result = COSTS[name].term(query, values)
        term_counts.append(result.size)
        return result

    (batch,) = to_arrow_table(
        QUERY_SCHEMA,
        [(key, vector, 5, []) for key, vector, *_ in [*queries, *products[:30]]],
    ).to_batches()
    list(
        BoxSearch(
            to_arrow_table(PRODUCT_SCHEMA, products),
            3,
            Cost(term_spy, COSTS[name].best),
        ).answer(batch)
    )
    assert sum(term_counts) < 0.05 * 3 * len(products) * batch.num_rows


@pytest.mark.parametrize("limit", [10**6, 1200], ids=["broadcast", "sharded"])
@pytest.mark.parametrize("name", COSTS)
def test_index_search_matches_brute_force(table, limit_broadcasts, name, limit):
    products, queries = make_case(1, 200, 3, 4)
    limit_broadcasts(limit)
    results = index_products(
        table(schemas.PRODUCT_FACTORS_SCHEMA, *products), 3, COSTS[name]
    ).search(
        table(
            "query_id string, factors array<double>, k int",
            *(query[:3] for query in queries),
        ),
        table(
            "query_id string, product_id string",
            *((key, product) for key, *_, excluded in queries for product in excluded),
        ),
    )
    assert get_hits_by_query(results.toArrow()) == brute_force_top_k(
        products, queries, name
    )


def test_identical_products_are_mutual_nearest_neighbors(table, either_scale):
    products = table(
        schemas.PRODUCT_FACTORS_SCHEMA,
        ("a", [0.0, 0.0]),
        ("b", [0.0, 0.0]),
        ("c", [3.0, 4.0]),
    )
    assert_rows(
        find_nearest_products(products, 2, k=1),
        [("a", 1, "b", 0.0), ("b", 1, "a", 0.0), ("c", 1, "a", 25.0)],
    )


def test_responses_report_status_allow_fewer_than_k_and_break_ties_lexicographically(
    table,
):
    model = FactorModel(
        table(schemas.USER_FACTORS_SCHEMA, ("u", [1.0])),
        table(
            schemas.PRODUCT_FACTORS_SCHEMA, ("9", [1.0]), ("10", [1.0]), ("best", [2.0])
        ),
        table("user_id string, product_id string", ("u", "best")),
        rank=1,
    )
    request_rows = [(1, "u", None), (2, "u", 0), (3, "u", -1), (4, "U", -1)]
    requests = table("request_id bigint, user_id string, k int", *request_rows)
    assert_rows(
        format_responses(Recommender(model).answer(requests)),
        [
            (1, "u", "ok", 5, ["10", "9"], None),
            (2, "u", "ok", 0, [], None),
            (3, "u", "invalid_k", None, [], None),
            (4, "U", "user_not_found", None, [], "User not present in training matrix"),
        ],
    )
    with pytest.raises(ValueError, match="negative"):
        Recommender(model).for_everyone(-1)


def test_loaded_model_reports_table_sizes_without_aggregating(
    table, tmp_path, monkeypatch
):
    users = table(schemas.USER_FACTORS_SCHEMA, ("u", [1.0]))
    products = table(schemas.PRODUCT_FACTORS_SCHEMA, ("pp", [1.0]))
    seen = table("user_id string, product_id string")
    expected = [measure_size(df) for df in (users, products, seen)]
    model = FactorModel(users, products, seen, rank=1).save(str(tmp_path))
    monkeypatch.setattr(type(users), "agg", None)
    assert [
        measure_size(df) for df in (model.users, model.products, model.seen)
    ] == expected
