"""The factor model, stored as three tables, and the factor aggregations shared by training and evaluation."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import dot, total
from shelfrank.model.arrays import from_matrix, to_matrix
from shelfrank.model.solvers import Rule
from shelfrank.operators.joins import join_users_and_products
from shelfrank.store.saved_model import SavedModel

DEFAULT_RANK = 3


@dataclass(frozen=True)
class FactorModel(SavedModel):
    """Latent ``factors`` of length ``rank`` for ``users`` and ``products``, plus the distinct ``seen`` pairs.

    ``covers_seen`` indicates that every seen product is in ``products``, which is the case after fitting.
    """

    users: DataFrame
    products: DataFrame
    seen: DataFrame
    rank: int = DEFAULT_RANK
    covers_seen: bool = False

    def score(
        self, df: DataFrame, salt: str | None = None, may_broadcast: bool = True
    ) -> DataFrame:
        """Add ``user_known``, ``product_known`` and the dot product ``score``, which is null unless both are known.

        If ``df`` can contain duplicate user-product pairs, ``salt`` must name a column that distinguishes them. If
        ``may_broadcast`` is false, factor tables are not broadcast even when they are small.
        """
        users = self.users.withColumnRenamed("factors", "user_factors")
        products = self.products.withColumnRenamed("factors", "product_factors")
        df = join_users_and_products(
            df, users, products, "left", salt=salt, may_broadcast=may_broadcast
        )
        user_vec = F.col("user_factors")
        product_vec = F.col("product_factors")
        flags = {
            "user_known": user_vec.isNotNull(),
            "product_known": product_vec.isNotNull(),
        }
        return df.withColumns(
            flags | {"score": dot(user_vec, product_vec, self.rank)}
        ).drop(user_vec, product_vec)

    def known_seen(self) -> DataFrame:
        """Return the seen pairs whose user and product are both in the model."""
        return join_users_and_products(
            self.seen,
            self.users.select("user_id"),
            self.products.select("product_id"),
            "semi",
        )


def gram_matrix(factors_df: DataFrame, rank: int) -> np.ndarray:
    """Compute the ``rank`` by ``rank`` Gram matrix (``X.T @ X``) of a factor table."""
    exploded = factors_df.select(
        "factors", F.posexplode("factors").alias("component", "weight")
    )
    gram = np.zeros((rank, rank))
    for component, sums in (
        exploded.groupBy("component").agg(factor_sum(F.col("weight"), rank)).collect()
    ):
        gram[component] = sums
    return gram


def factor_sum(weight: Column, rank: int) -> Column:
    """Return an aggregate for the element-wise sum of ``weight`` times ``factors``; zeros for empty input."""
    return F.array(
        *(total(weight * F.col("factors")[component]) for component in range(rank))
    )


def mean_factors(factors_df: DataFrame, rank: int) -> list[float]:
    """Return the mean factor vector, or zeros if the table is empty."""
    return list(
        factors_df.agg(
            *(F.zeroifnull(F.avg(F.col("factors")[i])) for i in range(rank))
        ).first()
    )


def solve_rows(
    df: DataFrame,
    rule: Rule,
    gram: np.ndarray,
    on_batch: Callable[[np.ndarray, np.ndarray], None] | None = None,
) -> DataFrame:
    """Replace each row's ``targets`` with the ``factors`` that ``rule`` computes from them.

    If ``rule.continues`` is set, the update also uses the row's current factors. The ``on_batch`` callback runs on the
    executor with the factors and targets of each batch.
    """
    passthrough_df = df.drop("factors", "targets")
    passthrough_cols = passthrough_df.columns
    input_cols = ["targets", "factors"] if rule.continues else ["targets"]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets, *current_factors = (
                to_matrix(batch[name], len(batch[name][0])) for name in input_cols
            )
            factors = rule.update(targets, gram, *current_factors)
            if on_batch:
                on_batch(factors, targets)
            yield batch.select(passthrough_cols).append_column(
                "factors", from_matrix(factors)
            )

    output_fields = [*passthrough_df.dtypes, ("factors", "array<double>")]
    return df.mapInArrow(
        solve_batches, ", ".join(f"{name} {dtype}" for name, dtype in output_fields)
    )
