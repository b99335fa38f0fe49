"""Tables updated incrementally from the interaction stream. No job uses a watermark, so late data is never dropped."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import to_timestamp
from shelfrank.model.factors import FactorModel
from shelfrank.operators.events import ingest_date, to_rating_events
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.prepare import UNKNOWN_CATEGORY
from shelfrank.runtime import materialize
from shelfrank.schemas import INTERACTION_COLUMNS, INTERACTION_STRING_SCHEMA
from shelfrank.store.batch_tables import AppendTable, KeyedTable
from shelfrank.streaming.job import StreamJob

# Matches the 2,400 months that get their own partition. All other event times share a fallback partition.
_MONTH_PATTERN = "^(19|20)[0-9]{2}-(0[1-9]|1[0-2])$"


def _count_if(condition: Column, weight: Column | int = 1) -> Column:
    return F.when(condition, weight).otherwise(0)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


class InteractionDeduplicator(StreamJob):
    """Appends each distinct interaction once, no matter how late a duplicate arrives.

    The state store holds a 16-byte digest per row, so cost scales with batch size and the target table is never
    read. Each Arrow batch is deduplicated before the shuffle, so heavily duplicated rows do not cause skew.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._table = AppendTable(
            spark,
            f"{root}/interactions",
            f"{INTERACTION_STRING_SCHEMA}, month string",
            ["month"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        df = stream.select(*INTERACTION_COLUMNS).mapInArrow(
            _deduplicate_per_batch, INTERACTION_STRING_SCHEMA
        )
        digest = F.unhex(F.md5(F.to_json(F.array(*INTERACTION_COLUMNS))))
        return df.withColumn("digest", digest).dropDuplicates(["digest"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        month = F.col("event_timestamp").substr(1, 7)
        self._table.append(
            batch_df.withColumn(
                "month", F.when(month.rlike(_MONTH_PATTERN), month).otherwise("other")
            ),
            batch_id,
        )

    def interactions(self) -> DataFrame:
        """Return the deduplicated interactions processed so far."""
        return self._table.read().drop("month")


class StreamingItemFeatures(StreamJob):
    """Maintains each product's event count, mean rating and latest sequence number. Upserts only changed products."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "product_id string, item_popularity bigint, item_avg_rating double, last_seq bigint"
        self.table = KeyedTable(spark, f"{root}/item_features", schema, ["product_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            to_rating_events(stream)
            .groupBy("product_id")
            .agg(
                F.count("*").alias("item_popularity"),
                F.avg("rating").alias("item_avg_rating"),
                F.max("row_seq").alias("last_seq"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the state store advances even on a replay, where the upsert would not evaluate it.
        self.table.upsert(materialize(batch_df), batch_id)


class StreamingUserFeatures(StreamJob):
    """Maintains each user's event count and mean rating by merging batch aggregates into the stored totals."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "user_id string, events bigint, ratings bigint, rating_sum double, received_at timestamp_ntz"
        self._sums = KeyedTable(spark, f"{root}/user_features", schema, ["user_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_by_user(df: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name) for name in ("events", "ratings", "rating_sum")
            )
            return df.groupBy("user_id").agg(
                *sums, F.max("received_at").alias("received_at")
            )

        increments = to_rating_events(batch_df).select(
            "user_id",
            F.lit(1).alias("events"),
            _count_if(F.col("rating").isNotNull()).alias("ratings"),
            F.col("rating").alias("rating_sum"),
            "received_at",
        )
        self._sums.merge(increments, batch_id, aggregate_by_user)

    def features(self) -> DataFrame:
        """Return one row of features per user, equivalent to a full recompute over all processed batches."""
        return self._sums.read().select(
            "user_id",
            F.col("events").alias("user_activity_frequency"),
            F.try_divide("rating_sum", "ratings").alias("user_avg_rating"),
            F.col("received_at").alias("last_received_at"),
        )


class DailyActivity(StreamJob):
    """Counts prepared rows per event date and category. Late rows update the stored totals for their event date."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame) -> None:
        super().__init__(spark, root)
        self._listings = materialize(
            products.groupBy("product_id", "category").agg(
                F.count("*").alias("records")
            )
        )
        schema = """
            event_date date, category string, interaction_count bigint, purchase_count bigint, late_count bigint,
            ratings bigint, rating_sum double
        """
        self._sums = KeyedTable(
            spark, f"{root}/daily_activity", schema, ["event_date", "category"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        event_date = F.col("event_date")
        rating = F.col("rating")
        record_count = F.coalesce("records", F.lit(1))
        events = lookup_join(
            to_rating_events(batch_df),
            self._listings,
            "product_id",
            "left",
            salt="row_seq",
        )
        increments = events.withColumn(
            "event_date", to_timestamp(F.col("event_timestamp")).cast("date")
        ).select(
            event_date,
            F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
            record_count.alias("interaction_count"),
            _count_if(F.col("purchase_flag") == "1", record_count).alias(
                "purchase_count"
            ),
            _count_if(ingest_date() > event_date, record_count).alias("late_count"),
            _count_if(rating.isNotNull(), record_count).alias("ratings"),
            (record_count * rating).alias("rating_sum"),
        )
        self._sums.add(increments.where(event_date.isNotNull()), batch_id)

    def activity(self) -> DataFrame:
        """Return activity metrics per event date and category."""
        avg_rating = F.try_divide("rating_sum", "ratings")
        return (
            self._sums.read()
            .withColumn("avg_rating", avg_rating)
            .drop("ratings", "rating_sum")
        )


class ModelMonitor(StreamJob):
    """Tracks a model's rating error and the number of events it cannot score, per ingestion date."""

    def __init__(self, spark: SparkSession, root: str, model: FactorModel) -> None:
        super().__init__(spark, root)
        self._model = model
        schema = """
            ingest_date date, event_count bigint, unknown_user_count bigint, unknown_product_count bigint,
            scored_count bigint, squared_error double
        """
        self._sums = KeyedTable(spark, f"{root}/model_error", schema, ["ingest_date"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        error = F.col("rating") - F.col("score")
        increments = self._model.score(
            to_rating_events(batch_df), salt="row_seq"
        ).select(
            ingest_date().alias("ingest_date"),
            F.lit(1).alias("event_count"),
            _count_if(~F.col("user_known")).alias("unknown_user_count"),
            _count_if(~F.col("product_known")).alias("unknown_product_count"),
            _count_if(error.isNotNull()).alias("scored_count"),
            (error * error).alias("squared_error"),
        )
        self._sums.add(increments, batch_id)

    def errors(self) -> DataFrame:
        """Return the RMSE and event counts for each ingestion date that has events."""
        rmse = F.sqrt(F.try_divide("squared_error", "scored_count"))
        return self._sums.read().withColumn("rmse", rmse).drop("squared_error")
