"""Dense NumPy representations of the rating matrix and model, for brute-force checks on small data."""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from shelfrank.model.factors import FactorModel
from shelfrank.queries.inputs_sql import EVENTS, SEEN, SPLIT
from tests.comparison import fetch_sql_rows


class DenseRatings(NamedTuple):
    """A zero-filled rating matrix, its sorted user and product ids, and held-out (user, product, rating) triples."""

    users: list[str]
    products: list[str]
    cells: np.ndarray
    test: list[tuple]

    def best_explained(self, rank: int) -> float:
        """Return the sum of squares explained by the optimal approximation of this rank (truncated SVD)."""
        return float(
            np.square(np.linalg.svd(self.cells, compute_uv=False)[:rank]).sum()
        )

    def lists(self, scores: np.ndarray) -> dict[str, list[str]]:
        """Return the top five unseen products for each user."""
        order = np.argsort(-scores, axis=1, kind="stable")
        return {
            user: [self.products[column] for column in ranked[ratings[ranked] == 0][:5]]
            for user, ranked, ratings in zip(self.users, order, self.cells)
        }

    def metrics(self, scores: np.ndarray) -> dict[str, float]:
        """Compute the training loss and holdout metrics for a score matrix."""
        recommendations = self.lists(scores)
        hit_ranks = [
            recommendations[user].index(product) + 1
            for user, product, _ in self.test
            if product in recommendations[user]
        ]
        errors = [
            rating - scores[self.users.index(user), self.products.index(product)]
            for user, product, rating in self.test
        ]
        return {
            "loss": np.square(self.cells - scores).sum(),
            "rmse": math.sqrt(np.square(errors).mean()),
            "precision_at_5": len(hit_ranks) / 5 / len(self.test),
            "recall_at_5": len(hit_ranks) / len(self.test),
            "ndcg_at_5": sum(1 / math.log2(rank + 1) for rank in hit_ranks)
            / len(self.test),
        }


def load_dense_ratings(
    data_dir: str,
    hold_out: bool = True,
    user_table: str = "events",
    product_table: str = "events",
) -> DenseRatings:
    """Load the rating matrix from ``data_dir``, indexed by the ids in ``user_table`` and ``product_table``."""
    no_holdout_ctes = f"{EVENTS}, train AS (FROM events), test AS (FROM events LIMIT 0)"
    ctes = f"WITH {SPLIT if hold_out else no_holdout_ctes}, {SEEN}"
    user_ids = sorted(
        key
        for key, in fetch_sql_rows(
            data_dir, f"{ctes} SELECT DISTINCT user_id FROM {user_table}"
        )
    )
    product_ids = sorted(
        key
        for key, in fetch_sql_rows(
            data_dir, f"{ctes} SELECT DISTINCT product_id FROM {product_table}"
        )
    )
    ratings = {
        (user, product): rating
        for user, product, rating in fetch_sql_rows(data_dir, f"{ctes} FROM seen")
    }
    matrix = np.array(
        [
            [ratings.get((user, product), 0.0) for product in product_ids]
            for user in user_ids
        ]
    )
    test_rows = fetch_sql_rows(
        data_dir, f"{ctes} SELECT user_id, product_id, rating FROM test"
    )
    return DenseRatings(user_ids, product_ids, matrix, test_rows)


def build_dense_holdout(events: list[tuple]) -> DenseRatings:
    """Build a matrix from ordered, valid (user, product, rating) triples, holding out each user's last rating >= 4."""
    holdout_indices = {
        user: index for index, (user, _, rating) in enumerate(events) if rating >= 4
    }
    users, products = (sorted({event[axis] for event in events}) for axis in (0, 1))
    matrix = np.zeros((len(users), len(products)))
    ratings = defaultdict(list)
    for index, (user, product, rating) in enumerate(events):
        if index != holdout_indices.get(user):
            ratings[users.index(user), products.index(product)].append(rating)
    for cell, values in ratings.items():
        matrix[cell] = np.mean(values)
    return DenseRatings(
        users, products, matrix, [events[index] for index in holdout_indices.values()]
    )


def compute_score_matrix(model: FactorModel) -> np.ndarray:
    """Compute all user-product scores, summing components from first to last to match the library."""
    user_factors = to_factor_matrix(model.users.collect())
    product_factors = to_factor_matrix(model.products.collect())
    return sum(
        np.outer(user_factors[:, component], product_factors[:, component])
        for component in range(model.rank)
    )


def to_factor_matrix(rows: list) -> np.ndarray:
    """Convert (id, factors) rows to a matrix sorted by id."""
    return np.array([factors for _, factors in sorted(rows)])
