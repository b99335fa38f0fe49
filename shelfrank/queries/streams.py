"""Streaming interaction and request queries. Each job processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.split import Ratings
from shelfrank.queries import inputs
from shelfrank.runtime import scratch_path
from shelfrank.sources.tables import read_table, stream_table
from shelfrank.streaming.interactions import (
    DailyActivity,
    InteractionDeduplicator,
    StreamingItemFeatures,
    ModelMonitor,
)
from shelfrank.streaming.requests import RecommendationRequestJob


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered interactions."""
    job = InteractionDeduplicator(spark, scratch_path(spark, "distinct_interactions"))
    return job.drain(stream_table(spark, data_dir, "raw_interactions")).interactions()


def stream_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running event count and mean rating for each product."""
    job = StreamingItemFeatures(spark, scratch_path(spark, "item_features"))
    return job.drain(stream_table(spark, data_dir, "raw_interactions")).table.read()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interactions, purchases, late arrivals and mean rating by event date and category."""
    job = DailyActivity(
        spark,
        scratch_path(spark, "daily_activity"),
        read_table(spark, data_dir, "raw_products"),
    )
    return job.drain(stream_table(spark, data_dir, "raw_interactions")).activity()


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's daily RMSE and count the events it cannot score."""
    model = inputs.load_deployed_model(
        spark, data_dir, Ratings.of(inputs.events(spark, data_dir))
    )
    job = ModelMonitor(spark, scratch_path(spark, "model_error"), model)
    return job.drain(stream_table(spark, data_dir, "raw_interactions")).errors()


def stream_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve incoming requests with one row per recommendation, excluding products the user has already rated."""
    model = inputs.load_deployed_model(
        spark, data_dir, Ratings.of(inputs.events(spark, data_dir)).stored()
    )
    job = RecommendationRequestJob(spark, scratch_path(spark, "requests"), model)
    return job.drain(stream_table(spark, data_dir, "recommend_requests")).answers.read()
