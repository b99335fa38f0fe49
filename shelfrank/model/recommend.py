"""Top-k recommendations, ordered by score with ties broken by product id, excluding products the user has seen."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import dot
from shelfrank.model.box_search import NEGATED_SCORE, SQUARED_DISTANCE
from shelfrank.model.factors import FactorModel, factor_sum
from shelfrank.model.search import index_products
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import top_n_rows
from shelfrank.operators.split import Ratings
from shelfrank.runtime import materialize, spill

DEFAULT_K = 5
UNKNOWN_USER_MESSAGE = "User not present in training matrix"


class Recommender:
    """Serves recommendations from a model. The product index is built once, so reuse the instance across requests.

    Pass the saved ``shards`` from :func:`shelfrank.model.search.shard_products` to avoid re-sorting a large catalogue.
    """

    def __init__(self, model: FactorModel, shards: DataFrame | None = None) -> None:
        self._model = model
        self._index = index_products(model.products, model.rank, NEGATED_SCORE, shards)

    def for_everyone(self, k: int = DEFAULT_K) -> DataFrame:
        """Return the top ``k`` unseen products for every user in the model, one row per recommendation."""
        return explode_recommendations(self.all_lists(k), "user_id")

    def all_lists(self, k: int = DEFAULT_K) -> DataFrame:
        """Return one row of top ``k`` ``hits`` per ``user_id``. ``cost`` is the negated score, to sort best first."""
        if k < 0:
            raise ValueError("k must not be negative")
        return self._lists(
            self._model.users.withColumn("k", F.lit(k)), self._model.seen
        )

    def lists_for(self, users: DataFrame) -> DataFrame:
        """Return ``hits`` for a table of distinct ``user_id`` and their ``k``, dropping users not in the model."""
        known_users = materialize(users.join(self._model.users, "user_id"))
        seen = lookup_join(
            self._model.seen,
            known_users.select("user_id"),
            "user_id",
            "semi",
            salt="product_id",
        )
        return self._lists(known_users, seen)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``user_id``, ``status``, ``k`` and ``hits`` for each ``request_id``. A null ``k`` defaults to 5.

        Each user is searched once, with their largest requested ``k``. Only ``ok`` requests have a ``k`` and hits.
        """
        k, hits = F.col("k"), F.col("hits")
        requests = materialize(
            requests.select("request_id", "user_id", "k")
            .distinct()
            .fillna({"k": DEFAULT_K})
        )
        user_max_k = requests.groupBy("user_id").agg(
            F.greatest(F.max(k), F.lit(0)).alias("k")
        )
        results = lookup_join(
            requests,
            materialize(self.lists_for(user_max_k)),
            "user_id",
            "left",
            salt="request_id",
        )
        status = (
            F.when(hits.isNull(), "user_not_found")
            .when(k < 0, "invalid_k")
            .otherwise("ok")
        )
        return results.select(
            "request_id",
            "user_id",
            status.alias("status"),
            F.when(status == "ok", k).alias("k"),
            F.when(status == "ok", F.slice(hits, 1, F.least(k, F.size(hits))))
            .otherwise(F.array())
            .alias("hits"),
        )

    def _lists(self, users: DataFrame, seen: DataFrame) -> DataFrame:
        queries = users.select(F.col("user_id").alias("query_id"), "factors", "k")
        recs = self._index.search(
            queries,
            seen.withColumnRenamed("user_id", "query_id"),
            self._model.covers_seen,
        )
        return recs.withColumnRenamed("query_id", "user_id")


def explode_recommendations(recs: DataFrame, *keys: str) -> DataFrame:
    """Return one row per hit, with the ``keys`` columns, a 1-based ``rank_no``, ``product_id`` and ``score``."""
    score = (0.0 - F.col("cost")).alias("score")
    return _explode_hits(recs, *keys).select(*keys, "rank_no", "product_id", score)


def _explode_hits(results: DataFrame, *keys: str) -> DataFrame:
    hits = results.select(*keys, F.posexplode("hits").alias("position", "hit"))
    return hits.select(*keys, (F.col("position") + 1).alias("rank_no"), "hit.*")


def format_responses(results: DataFrame) -> DataFrame:
    """Format :meth:`Recommender.answer` output for callers: product ids only, plus a message for unknown users."""
    message = F.when(F.col("status") == "user_not_found", UNKNOWN_USER_MESSAGE)
    return results.withColumns(
        {"recommendations": F.col("hits.product_id"), "message": message}
    ).drop("hits")


def format_example_lines(
    model: FactorModel, events: DataFrame, num_users: int = 5, k: int = DEFAULT_K
) -> DataFrame:
    """Format the recommendations for the first ``num_users`` known users in ``events`` as report text."""
    first_seen = (
        events.groupBy("user_id")
        .agg(F.min("row_seq").alias("first_seq"))
        .join(model.users, "user_id", "semi")
    )
    users = materialize(
        top_n_rows(first_seen, [F.col("first_seq")], num_users, "user_no")
    )
    recs = Recommender(model).lists_for(users.select("user_id", F.lit(k).alias("k")))
    text = F.array_join("hits.product_id", ", ").alias("recommendations")
    return users.join(recs, "user_id").select("user_id", "user_no", text)


def summarize_candidates(model: FactorModel) -> DataFrame:
    """Return each user's unseen and seen product counts, and the mean and max score of the unseen products.

    Scores are linear, so their sum is the dot product of the user's factors with the catalogue's factor sum minus the
    seen products' factor sum.
    """
    seen = spill(model.seen)
    sum_expr = factor_sum(F.lit(1), model.rank)
    product_count, catalog_sum = model.products.agg(F.count("*"), sum_expr).first()
    seen_sums = (
        lookup_join(seen, model.products, "product_id", "inner", salt="user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("excluded_count"), sum_expr.alias("seen_sum"))
    )
    top_recs = Recommender(
        FactorModel(model.users, model.products, seen, model.rank)
    ).for_everyone(1)

    excluded_count = F.zeroifnull("excluded_count")
    max_score = F.col("score")
    candidate_count = product_count - excluded_count
    unseen_sum = F.array(
        *(
            total - F.zeroifnull(F.col("seen_sum")[i])
            for i, total in enumerate(catalog_sum)
        )
    )
    # Subtracting the seen products introduces rounding error, so clamp the mean to the range the max score allows.
    score_sum = F.greatest(dot(F.col("factors"), unseen_sum, model.rank), max_score)
    mean_score = F.least(F.try_divide(score_sum, candidate_count), max_score)
    return (
        model.users.join(seen_sums, "user_id", "left")
        .join(top_recs, "user_id", "left")
        .select(
            "user_id",
            candidate_count.alias("candidate_count"),
            excluded_count.alias("excluded_count"),
            mean_score.alias("mean_score"),
            max_score.alias("max_score"),
        )
    )


def fit_popularity_model(ratings: Ratings) -> FactorModel:
    """Build a rank-1 model that scores each product by its training event count, for every user."""

    def to_factors(value: Column) -> Column:
        return F.array(value.cast("double")).alias("factors")

    products = materialize(
        ratings.products.select("product_id", to_factors(F.col("item_popularity")))
    )
    return FactorModel(
        ratings.users.select("user_id", to_factors(F.lit(1))),
        products,
        ratings.seen,
        rank=1,
    )


def find_nearest_products(
    products: DataFrame, rank: int, k: int = DEFAULT_K
) -> DataFrame:
    """Return each product's ``k`` nearest neighbours by squared distance in factor space, breaking ties by id."""
    queries = products.select(
        F.col("product_id").alias("query_id"), "factors", F.lit(k).alias("k")
    )
    self_pairs = queries.select("query_id", F.col("query_id").alias("product_id"))
    results = index_products(products, rank, SQUARED_DISTANCE).search(
        queries, self_pairs
    )
    return _explode_hits(results, "query_id").select(
        F.col("query_id").alias("product_id"),
        "rank_no",
        F.col("product_id").alias("similar_id"),
        F.col("cost").alias("squared_distance"),
    )
