"""Star rating prediction from observed ratings only: the global mean plus user and product biases.

This is the baseline predictor of Koren (2008). Unlike the zero-filled factor model, it treats an unrated pair as
missing, so its predictions are on the rating scale.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import join_users_and_products, lookup_join
from shelfrank.runtime import materialize
from shelfrank.store.saved_model import SavedModel

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0


@dataclass(frozen=True)
class BiasModel(SavedModel):
    """Baseline rating model with a global ``mean`` and ``user_bias`` and ``product_bias`` lookup tables."""

    mean: float
    users: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls, events: DataFrame, damping: float = 3.0, num_iterations: int = 2
    ) -> Self:
        """Fit the biases to stored events by alternating ridge regression.

        ``damping`` shrinks each bias towards zero, like adding that many average ratings.
        """
        mean = events.agg(
            F.coalesce(F.avg("rating"), F.lit((LOWEST_RATING + HIGHEST_RATING) / 2))
        ).first()[0]

        def fit_biases(df: DataFrame, entity: str, other_entity: str) -> DataFrame:
            residual = F.col("rating") - mean - F.col(f"{other_entity}_bias")
            bias = F.sum(residual) / (F.count(residual) + damping)
            return materialize(
                df.groupBy(f"{entity}_id").agg(bias.alias(f"{entity}_bias"))
            )

        users = None
        for _ in range(num_iterations):
            df = (
                events.withColumn("user_bias", F.lit(0.0))
                if users is None
                else _join_biases(events, users, "user")
            )
            products = fit_biases(df, "product", "user")
            users = fit_biases(
                _join_biases(events, products, "product"), "user", "product"
            )
        return cls(mean, users, products)

    def predict(self, events: DataFrame) -> DataFrame:
        """Add a ``prediction`` column clipped to [1, 5]. Unknown users and products have zero bias."""
        joined = join_users_and_products(
            events, self.users, self.products, "left", salt="row_seq"
        )
        estimate = self.mean + F.zeroifnull("user_bias") + F.zeroifnull("product_bias")
        clipped = F.least(
            F.greatest(estimate, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
        return joined.select(*events.columns, clipped.alias("prediction"))


def _join_biases(events: DataFrame, biases: DataFrame, entity: str) -> DataFrame:
    return lookup_join(events, biases, f"{entity}_id", "left", salt="row_seq")
