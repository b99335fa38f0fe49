"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.model.factors import FactorModel
from shelfrank.model.recommend import Recommender, explode_recommendations
from shelfrank.runtime import materialize, run_concurrently
from shelfrank.store.batch_tables import AppendTable
from shelfrank.streaming.job import StreamJob


class RecommendationRequestJob(StreamJob):
    """Appends recommendations for each new ``request_id`` to ``answers``, and the request with its status to ``log``.

    The log includes requests that returned no recommendations, and is used to deduplicate redelivered requests.
    """

    def __init__(self, spark: SparkSession, root: str, model: FactorModel) -> None:
        super().__init__(spark, root)
        self._recommender = Recommender(model)
        response_schema = "request_id bigint, rank_no int, user_id string, product_id string, score double"
        self.answers = AppendTable(spark, f"{root}/answers", response_schema)
        self.log = AppendTable(
            spark, f"{root}/log", "request_id bigint, user_id string, status string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.log.exists():
            batch_df = materialize(batch_df.distinct())
            min_id, max_id = batch_df.agg(
                F.min("request_id"), F.max("request_id")
            ).first()
            batch_df = self.log.unseen(
                batch_df,
                ["request_id"],
                batch_id,
                F.col("request_id").between(min_id, max_id),
            )
        responses = self._recommender.answer(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.answers.append(
                explode_recommendations(responses, "request_id", "user_id"), batch_id
            ),
            lambda: self.log.append(responses, batch_id),
        )
