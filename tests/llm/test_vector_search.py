"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from shelfrank.llm.vector_search import (
    ApproximationFile,
    ApproximationFiles,
    to_fixed_point,
    search_files,
)
from tests.comparison import assert_rows

SCHEMA = "vec_id long, embedding array<double>, score string, lane string"


def brute_force_top_k(rows, k):
    valid_rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(value is not None and abs(value) < 1e9 for value in vector)
    ]
    for query_id in {vec_id for vec_id, _ in valid_rows if vec_id % 5 == 0}:
        query = max(vector for vec_id, vector in valid_rows if vec_id == query_id)
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def search(table, rows, k, **options):
    vectors = table(SCHEMA, *((*row, "extra", "extra") for row in rows))
    index = ApproximationFiles.build(
        vectors, "vec_id", to_fixed_point("embedding"), **options
    )
    return index.search(
        vectors.where("vec_id % 5 = 0"), "vec_id", to_fixed_point("embedding"), k
    )


@pytest.mark.parametrize(
    ("k", "cell_bits", "block_rows", "lane_bytes"),
    [(5, 5, 8192, 1 << 20), (1, 8, 300, 1 << 20), (7, 1, 40, 3000), (5, 3, 4, 8000)],
)
def test_search_matches_brute_force(table, k, cell_bits, block_rows, lane_bytes):
    rng = np.random.default_rng(k)
    vectors = [
        *rng.normal(size=(300, 6)).tolist(),
        *(rng.integers(-1, 2, (100, 6)) / 256).tolist(),
    ]
    rows = list(enumerate([*vectors, *[[3.0] * 6] * 200], -20))
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan] * 6,
        [math.inf] * 6,
        [1e30] * 6,
        [1e12] * 6,
    ]
    edge_cases = [[], [0.0] * 6, [2.0], [1.0] * 9, [3e6, -3e6, 1.0], [3e6, -3e6, 1.004]]
    rows += [
        *zip(range(1000, 2000, 5), invalid_vectors + edge_cases),
        (None, [9.0] * 6),
        rows[20],
        rows[21],
        (5, [-4.0] * 6),
    ]
    actual = search(
        table,
        rows,
        k,
        cell_bits=cell_bits,
        block_rows=block_rows,
        lane_bytes=lane_bytes,
    )
    assert_rows(actual, brute_force_top_k(rows, k))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-1.0]), (5, [0.5])]]
)
def test_search_handles_fewer_than_k_rows(table, rows):
    assert_rows(search(table, rows, 5), brute_force_top_k(rows, 5))


def test_search_prunes_most_exact_vector_reads():
    vectors = (np.random.default_rng(0).normal(size=(8000, 64)) * 32).astype(np.int64)
    file = ApproximationFile.of(np.arange(8000), vectors, cell_bits=5)
    assert np.hstack(list(file.search(np.arange(100), vectors[:100], 5))).shape == (
        3,
        500,
    )
    assert file.reads < 0.05 * 100 * 8000


def test_later_blocks_require_fewer_reads():
    ids = np.arange(16_000)
    vectors = (np.random.default_rng(0).normal(size=(16_000, 64)) * 32).astype(np.int64)
    files = [
        ApproximationFile.of(block, vectors[block], cell_bits=5)
        for block in np.split(ids, 8)
    ]
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -(1 << 40))
    expected = np.argsort(-scores, kind="stable")[:, :5]
    assert (
        search_files(files, ids[:100], vectors[:100], 5)[1].tolist()
        == expected.ravel().tolist()
    )
    assert files[-1].reads < 0.5 * files[0].reads
