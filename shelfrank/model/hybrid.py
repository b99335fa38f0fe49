"""A factor model extended with product attributes to handle cold-start users and products.

The result is also a :class:`FactorModel`, and is served, saved and evaluated like any other.

* A product's factors are predicted from its attributes: the mean factors of the model's products in the same category
  and price band, smoothed towards the category and global means. New products use this prediction, and known products
  blend it with their fitted factors.
* New users are folded in against these product factors.
* An extra bias component holds each product's ``appeal``, derived from its event count and catalogue popularity score,
  and is 1 for every user. It determines the ranking for users with no other signal.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import dot
from shelfrank.model.factors import FactorModel, factor_sum, mean_factors
from shelfrank.model.nmf import fold_in
from shelfrank.model.recommend import DEFAULT_K, Recommender, explode_recommendations
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.prepare import UNKNOWN_CATEGORY, get_latest_products
from shelfrank.operators.split import Ratings
from shelfrank.runtime import materialize

# Pseudo-count, in products, for smoothing a group's mean factors towards those of its parent group.
_DAMPING = 3.0


def build_hybrid_model(
    model: FactorModel,
    ratings: Ratings,
    catalog: DataFrame,
    attribute_weight: float = 0.2,
    appeal_weight: float = 1.0,
) -> FactorModel:
    """Extend ``model`` to every user and product in stored ``ratings`` and every product in the raw ``catalog``.

    ``attribute_weight`` is the weight of the prediction in a known product's factors. With an ``appeal_weight`` of 1,
    the product with the highest appeal gets a boost equal to the average user's top score.
    """
    products = materialize(
        get_latest_products(catalog)
        .join(ratings.products, "product_id", "full")
        .join(model.products, "product_id", "full")
        .select(
            "product_id",
            "factors",
            F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
            F.coalesce(F.floor(F.log2("price")).cast("string"), F.lit("none")).alias(
                "price_band"
            ),
            F.sqrt(F.zeroifnull("item_popularity") + _catalog_popularity()).alias(
                "appeal"
            ),
        )
    )
    predicted = _predict_factors(products, model.rank)
    blended = F.zip_with(
        "factors",
        "predicted",
        lambda fitted, pred: fitted + attribute_weight * (pred - fitted),
    )
    products = materialize(
        predicted.select(
            "product_id", F.coalesce(blended, "predicted").alias("factors"), "appeal"
        )
    )

    extended_model = FactorModel(
        model.users, products.drop("appeal"), ratings.seen, model.rank
    )
    users = materialize(model.users.unionByName(fold_in(extended_model, ratings)))

    mean_user_factors = mean_factors(users, model.rank)
    max_score, max_appeal = products.agg(
        F.max(dot(F.lit(mean_user_factors), F.col("factors"), model.rank)),
        F.max("appeal"),
    ).first()
    appeal = F.col("appeal") * (
        appeal_weight * (max_score or 1.0) / (max_appeal or 1.0)
    )
    return FactorModel(
        users.withColumn("factors", F.array_append("factors", 1.0)),
        products.select(
            "product_id", F.array_append("factors", appeal).alias("factors")
        ),
        ratings.seen,
        model.rank + 1,
    )


def recommend_hybrid(
    hybrid: FactorModel, base: FactorModel, k: int = DEFAULT_K, new_places: int = 1
) -> DataFrame:
    """Return ``k`` unseen products per user of ``hybrid``, one row each, flagging ids missing from ``base``.

    Predicted factors are averages and would rarely outscore the most extreme fitted ones, so ``new_places`` slots in
    each list are reserved for the user's top new products. This gives them the exposure to collect ratings.
    """
    if not 0 <= new_places <= k:
        raise ValueError("new_places must be from 0 to k")
    new_products = materialize(
        hybrid.products.join(base.products, "product_id", "anti")
    )
    new_recs = (
        Recommender(replace(hybrid, products=new_products))
        .all_lists(k)
        .withColumnRenamed("hits", "new_hits")
    )
    merged_hits = F.slice(
        F.array_union(F.slice("new_hits", 1, new_places), "hits"), 1, k
    )
    recs = (
        Recommender(hybrid)
        .all_lists(k)
        .join(new_recs, "user_id")
        .join(
            base.users.select("user_id", F.lit(False).alias("is_new_user")),
            "user_id",
            "left",
        )
        .fillna({"is_new_user": True})
        .withColumn("hits", F.sort_array(merged_hits))
    )
    is_new_product = F.array_contains("new_hits.product_id", F.col("product_id")).alias(
        "is_new_product"
    )
    return explode_recommendations(recs, "user_id", "is_new_user", "new_hits").select(
        "user_id", "rank_no", "product_id", "score", "is_new_user", is_new_product
    )


def _catalog_popularity() -> Column:
    """Return the popularity score as a pseudo-count of events, or 0 if it is null or out of range."""
    score = F.col("popularity_score")
    return F.when(score.between(0, 5), score).otherwise(0.0)


def _predict_factors(products: DataFrame, rank: int) -> DataFrame:
    """Add ``predicted`` factors by hierarchical smoothing: global mean, then category, then price band."""
    known = products.where(F.col("factors").isNotNull())
    predictions = products.withColumn("predicted", F.lit(mean_factors(known, rank)))
    damped = F.zip_with(
        "sums",
        "predicted",
        lambda sums, prior: (sums + _DAMPING * prior) / (F.col("size") + _DAMPING),
    )
    for group_cols in (["category"], ["category", "price_band"]):
        stats = known.groupBy(*group_cols).agg(
            factor_sum(F.lit(1), rank).alias("sums"), F.count("*").alias("size")
        )
        joined = lookup_join(
            predictions, materialize(stats), group_cols, "left", salt="product_id"
        )
        predictions = joined.withColumn(
            "predicted", F.coalesce(damped, "predicted")
        ).drop("sums", "size")
    return predictions
