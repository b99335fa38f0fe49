"""Logistic regression on engineered features to predict the probability that a user will like a product."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import sum_columns
from shelfrank.operators.events import is_liked
from shelfrank.operators.joins import join_users_and_products, lookup_join
from shelfrank.operators.prepare import (
    SCALED_COLUMNS,
    UNKNOWN_CATEGORY,
    get_latest_products,
    fit_scalings,
)
from shelfrank.runtime import materialize, run_concurrently
from shelfrank.store.saved_model import SavedModel

# Pseudo-count, in ratings, for smoothing mean ratings towards the global mean.
_DAMPING = 3.0

FEATURE_DEFINITIONS = {
    "user_activity": "log(1 + number of the user's other training events)",
    "user_rating": "Damped mean of the user's other training ratings, minus the overall mean",
    "product_activity": "log(1 + number of the product's other training events)",
    "product_rating": "Damped mean of the product's other training ratings, minus the overall mean",
    "category_rating": "Damped mean training rating of the other products in the category, minus the overall mean",
    "price_scaled": "Standardized price of the product's last record, gaps filled with the median",
    "popularity_scaled": "Standardized popularity score of that record, gaps filled with the median",
}


@dataclass(frozen=True)
class LikingModel(SavedModel):
    """Per-user and per-product training statistics, and the regression weights of the features derived from them."""

    users: DataFrame
    products: DataFrame
    intercept: float
    weights: dict[str, float]
    feature_definitions: dict[str, str]

    @classmethod
    def fit(cls, events: DataFrame, catalog: DataFrame) -> Self:
        """Fit the model on stored events with numeric ratings and the raw catalogue."""
        count, likes, mean = events.agg(
            F.count("*"), F.count_if(is_liked()), F.zeroifnull(F.avg("rating"))
        ).first()
        centered_rating = F.col("rating") - mean

        def compute_stats(side: str) -> DataFrame:
            aggs = (
                F.count("*").alias(f"{side}_events"),
                F.sum(centered_rating).alias(f"{side}_offsets"),
            )
            return events.groupBy(f"{side}_id").agg(*aggs)

        users, products = run_concurrently(
            events.sparkSession,
            lambda: materialize(compute_stats("user")),
            lambda: _build_product_features(compute_stats("product"), catalog),
        )
        if likes in (0, count):
            return cls(
                users,
                products,
                math.log((likes + 1) / (count - likes + 1)),
                {},
                FEATURE_DEFINITIONS,
            )

        # Exclude each training row from its own features (leave-one-out) to prevent target leakage.
        features = _build_feature_columns(own_events=1, own_offset=centered_rating)
        train_df = join_users_and_products(
            events, users, products, "left", salt="row_seq"
        ).select(
            array_to_vector(F.array(*features.values())).alias("features"),
            is_liked().cast("double").alias("label"),
        )
        lr_model = LogisticRegression(maxIter=50, tol=1e-4, regParam=1e-4).fit(train_df)
        weights = dict(zip(features, lr_model.coefficients.toArray().tolist()))
        return cls(users, products, lr_model.intercept, weights, FEATURE_DEFINITIONS)

    def predict(self, events: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Unknown users and products are treated as average, with no activity."""
        features = _build_feature_columns(own_events=0, own_offset=F.lit(0.0))
        log_odds = self.intercept + sum_columns(
            weight * features[name] for name, weight in self.weights.items()
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
        enriched = join_users_and_products(
            events, self.users, self.products, "left", salt="row_seq"
        )
        return enriched.select(*events.columns, probability)


def _build_product_features(product_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the statistics, category rating and scaled attributes of every rated or catalogued product."""
    products = materialize(
        product_stats.join(
            get_latest_products(catalog).drop("name"), "product_id", "full"
        )
        .fillna(
            {"product_events": 0, "product_offsets": 0.0, "category": UNKNOWN_CATEGORY}
        )
        .withColumn("weight", F.lit(1))
    )
    category_stats = products.groupBy("category").agg(
        F.sum("product_events").alias("category_events"),
        F.sum("product_offsets").alias("category_offsets"),
    )
    category_rating = (F.col("category_offsets") - F.col("product_offsets")) / (
        F.col("category_events") - F.col("product_events") + _DAMPING
    )
    scaled_cols = (
        scaling.standardize(F.col(name)).alias(SCALED_COLUMNS[name])
        for name, scaling in fit_scalings(products).items()
    )
    return materialize(
        lookup_join(
            products,
            materialize(category_stats),
            "category",
            "inner",
            salt="product_id",
        ).select(
            *product_stats.columns,
            category_rating.alias("category_rating"),
            *scaled_cols,
        )
    )


def _build_feature_columns(own_events: int, own_offset: Column) -> dict[str, Column]:
    features = {}
    for side in ("user", "product"):
        other_event_count = F.col(f"{side}_events") - own_events
        features[f"{side}_activity"] = F.log1p(other_event_count)
        features[f"{side}_rating"] = (F.col(f"{side}_offsets") - own_offset) / (
            other_event_count + _DAMPING
        )
    return {
        name: F.zeroifnull(features.get(name, name)) for name in FEATURE_DEFINITIONS
    }
