"""Train/test splitting and the resulting sparse rating matrix."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import total
from shelfrank.operators.events import LIKED_RATING, PAIR, is_liked
from shelfrank.operators.joins import broadcast_if_small, materialize_with_size
from shelfrank.operators.ordering import with_row_index
from shelfrank.runtime import spill


def mark_last_event_as_test(
    events: DataFrame, is_eligible: Column, order_by: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Add ``is_test``, true for each user's last eligible event. The ``order_by`` columns must uniquely identify a row.

    The last positions are found by aggregation and joined back on position, which avoids skew from very active users.
    """
    position = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    last_positions = (
        events.where(is_eligible)
        .groupBy("user_id")
        .agg(F.max(position).alias("test_position"))
    )
    test_positions = broadcast_if_small(
        materialize_with_size(last_positions.select("test_position"))
    )
    joined_df = events.join(test_positions, position == F.col("test_position"), "left")
    return joined_df.withColumn("is_test", F.col("test_position").isNotNull()).drop(
        "test_position"
    )


def hold_out_last_liked(
    events: DataFrame,
    order_by: Sequence[str] = ("row_seq",),
    threshold: float = LIKED_RATING,
) -> DataFrame:
    """Hold out each user's last event rated at least ``threshold``. Defaults to file order, not event time."""
    return mark_last_event_as_test(events, is_liked(threshold), order_by)


def build_first_seen_index(events: DataFrame, key: str) -> DataFrame:
    """Return distinct ``key`` values with their ``first_seq`` and a zero-based ``axis_index`` in that order."""
    return with_row_index(
        events.groupBy(key).agg(F.min("row_seq").alias("first_seq")),
        ["first_seq"],
        "axis_index",
    )


@dataclass(frozen=True)
class Ratings:
    """Events aggregated to one row per user-product pair for training and evaluation.

    ``pairs`` holds the number of ``training_rows``, their ``rating_count`` and mean ``rating``, and the
    ``test_rating`` if one of the pair's events is held out.
    """

    pairs: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> Self:
        """Aggregate events by user and product. Without an ``is_test`` column, all events are training data."""
        is_test = F.col("is_test") if "is_test" in events.columns else F.lit(False)
        training_rating = F.when(~is_test, F.col("rating"))
        return cls(
            events.groupBy(*PAIR).agg(
                F.count_if(~is_test).alias("training_rows"),
                F.count(training_rating).alias("rating_count"),
                F.avg(training_rating).alias("rating"),
                F.max(F.when(is_test, F.col("rating"))).alias("test_rating"),
            )
        )

    def means_only(self) -> Self:
        """Select only the mean ratings needed for a model refresh, so the counts are pruned before the shuffle."""
        return type(self)(self.pairs.select(*PAIR, "rating"))

    def stored(self) -> Self:
        """Materialize the ratings so that multiple consumers do not recompute them."""
        return type(self)(spill(self.pairs))

    @property
    def cells(self) -> DataFrame:
        """The pairs with a positive mean training ``rating``. All other matrix entries are 0."""
        return self.pairs.where(F.col("rating") > 0).select(*PAIR, "rating")

    @property
    def seen(self) -> DataFrame:
        """The already rated pairs to exclude from recommendations."""
        return self.cells.select(*PAIR)

    @property
    def test(self) -> DataFrame:
        """The held-out pairs with their ``rating``, at most one per user."""
        return self.pairs.where(F.col("test_rating").isNotNull()).select(
            *PAIR, F.col("test_rating").alias("rating")
        )

    @property
    def users(self) -> DataFrame:
        """All distinct users, including those whose only event is held out."""
        return self.pairs.select("user_id").distinct()

    @property
    def products(self) -> DataFrame:
        """All products with at least one event, with their training event count as ``item_popularity``."""
        return self.pairs.groupBy("product_id").agg(
            F.sum("training_rows").alias("item_popularity")
        )

    def totals(self) -> DataFrame:
        """Return one row with the ``training_rows`` count and ``total_squares``, the sum of squared matrix entries."""
        rating = F.greatest("rating", F.lit(0.0))
        return self.pairs.agg(
            total("training_rows").alias("training_rows"),
            total(rating * rating).alias("total_squares"),
        )
