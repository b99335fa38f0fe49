"""Recommendation and evaluation queries for the deployed model."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.model import evaluate, recommend
from shelfrank.model.factors import DEFAULT_RANK
from shelfrank.model.hybrid import recommend_hybrid, build_hybrid_model
from shelfrank.model.recommend import Recommender
from shelfrank.operators.events import PAIR, union_entities
from shelfrank.operators.split import Ratings, hold_out_last_liked
from shelfrank.queries import inputs
from shelfrank.runtime import scratch_path
from shelfrank.sources.tables import read_table, save_table


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top five unseen products for each user in the deployed model."""
    model = inputs.load_deployed_model(
        spark, data_dir, inputs.load_holdout_ratings(spark, data_dir)
    )
    return save_table(
        Recommender(model).for_everyone(), scratch_path(spark, "recommendations")
    )


def approx_recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unseen products per user without scoring the full catalogue or writing the result.

    The search only prunes candidates that provably cannot reach the top five, so the result is exact.
    """
    return Recommender(
        inputs.load_deployed_model(
            spark, data_dir, inputs.load_holdout_ratings(spark, data_dir)
        )
    ).for_everyone()


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status and a recommendation list for each request."""
    model = inputs.load_deployed_model(
        spark, data_dir, inputs.load_holdout_ratings(spark, data_dir)
    )
    return recommend.format_responses(
        Recommender(model).answer(read_table(spark, data_dir, "recommend_requests"))
    )


def sample_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first five users' recommendations as text lines for a report."""
    model = inputs.load_deployed_model(
        spark, data_dir, inputs.load_holdout_ratings(spark, data_dir)
    )
    return recommend.format_example_lines(model, inputs.events(spark, data_dir))


def score_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean score and max score of unseen products for each user in the deployed model."""
    return recommend.summarize_candidates(
        inputs.load_deployed_model(
            spark, data_dir, inputs.load_holdout_ratings(spark, data_dir)
        )
    )


def score_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout event whose user and product are both in the deployed model."""
    split_df = hold_out_last_liked(inputs.events(spark, data_dir))
    scored_df = inputs.load_deployed_model(spark, data_dir, Ratings.of(split_df)).score(
        split_df.where("is_test")
    )
    return scored_df.where(F.col("score").isNotNull()).select(*PAIR, "rating", "score")


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holdout event's rank in the user's top five, along with precision, recall and NDCG."""
    ratings = inputs.load_holdout_ratings(spark, data_dir).stored()
    recommendations_df = Recommender(
        inputs.load_deployed_model(spark, data_dir, ratings)
    ).for_everyone()
    return evaluate.holdout_metrics(ratings.test, recommendations_df).drop("rating")


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's RMSE and mean ranking metrics on the holdout set."""
    ratings = inputs.load_holdout_ratings(spark, data_dir).stored()
    model = inputs.load_deployed_model(spark, data_dir, ratings)
    metrics_df = evaluate.evaluate_holdout(
        model, ratings.test, Recommender(model).for_everyone()
    )
    return metrics_df.select(
        ratings.totals().select("training_rows").scalar().alias("training_rows"), "*"
    )


def temporal_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's ranking metrics on the last week's positive ratings, at four values of k."""
    events_df = inputs.events(spark, data_dir)
    in_last_week = evaluate.is_recent(
        read_table(spark, data_dir, "raw_interactions"), timedelta(weeks=1)
    )
    model = inputs.load_deployed_model(
        spark, data_dir, Ratings.of(events_df.where(~in_last_week))
    )
    return evaluate.evaluate_period(model, events_df.where(in_last_week))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often the deployed model recommends each product with its observed popularity."""
    ratings = inputs.load_holdout_ratings(spark, data_dir).stored()
    model = inputs.load_deployed_model(spark, data_dir, ratings)
    return evaluate.exposure(model.products, Recommender(model).for_everyone(), ratings)


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular unseen products per user as a baseline for trained models."""
    ratings = inputs.load_holdout_ratings(spark, data_dir).stored()
    recommendations_df = Recommender(
        recommend.fit_popularity_model(ratings)
    ).for_everyone()
    popularity_df = recommendations_df.withColumn(
        "item_popularity", F.col("score").cast("bigint")
    ).drop("score")
    return evaluate.mark_hits(popularity_df, ratings.test)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours in the deployed model's factor space."""
    return recommend.find_nearest_products(
        read_table(spark, data_dir, "model_products"), DEFAULT_RANK
    )


def hybrid_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen products per user from factors and product attributes, flagging cold-start IDs."""
    ratings = Ratings.of(inputs.events(spark, data_dir)).stored()
    deployed_model = inputs.load_deployed_model(spark, data_dir, ratings)
    return recommend_hybrid(
        build_hybrid_model(
            deployed_model, ratings, read_table(spark, data_dir, "raw_products")
        ),
        deployed_model,
    )


def model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed model with its seen pairs and return each reloaded ID with its factors and seen count."""
    deployed_model = inputs.load_deployed_model(
        spark, data_dir, inputs.load_holdout_ratings(spark, data_dir)
    )
    saved_model = replace(deployed_model, seen=deployed_model.known_seen()).save(
        scratch_path(spark, "model")
    )

    def with_seen_count(factors_df: DataFrame, join_key: str) -> DataFrame:
        counts_df = saved_model.seen.groupBy(join_key).agg(
            F.count("*").alias("seen_count")
        )
        return factors_df.join(counts_df, join_key, "left").fillna({"seen_count": 0})

    return union_entities(
        with_seen_count(saved_model.users, "user_id"),
        with_seen_count(saved_model.products, "product_id"),
    )
