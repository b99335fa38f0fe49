"""Point-in-time features, computed only from earlier events to prevent target leakage.

A running total per key needs a window, which sends all rows of a key to one task. To avoid skew, a hot key's history
is split into periods. Each period is its own window partition, offset by the totals of the preceding periods.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfrank.operators.features import ITEM, USER, Entity
from shelfrank.operators.joins import find_hot_keys
from shelfrank.runtime import materialize, run_concurrently

_PERIODS_PER_SALT_BUCKET = 8


def with_point_in_time_features(events: DataFrame) -> DataFrame:
    """Add per-user and per-product counts and mean ratings to each event, over events with a lower ``row_seq``."""
    events = events.select("row_seq", "user_id", "product_id", "rating")
    user_history, item_history = run_concurrently(
        events.sparkSession,
        lambda: _HotKeyHistory(events, USER),
        lambda: _HotKeyHistory(events, ITEM),
    )
    return item_history.attach(user_history.attach(events)).select(
        *events.columns, USER.count, USER.mean, ITEM.mean, ITEM.count
    )


class _HotKeyHistory:
    """Period boundaries for an entity's hot keys, and the cumulative totals at the start of each period.

    A hot key has a few periods per salt bucket, so both tables scale with the bucket budget rather than the data.
    """

    def __init__(self, events: DataFrame, entity: Entity) -> None:
        self._entity = entity
        self._terms = {
            "events": F.lit(1),
            "ratings": F.col("rating").isNotNull().cast("int"),
            "rating_sum": F.col("rating"),
        }
        self._cuts = materialize(self._find_cuts(events))
        self._most_cuts = self._cuts.agg(F.max(F.size("cuts"))).first()[0] or 0
        period_totals = (
            self._with_period(events, "inner")
            .groupBy(entity.key, "period")
            .agg(*(F.sum(term).alias(name) for name, term in self._terms.items()))
        )
        preceding_window = _preceding_rows_window([entity.key], "period")
        self._openings = materialize(
            period_totals.withColumns(
                {name: F.sum(name).over(preceding_window) for name in self._terms}
            )
        )

    def _find_cuts(self, events: DataFrame) -> DataFrame:
        """Return each hot key's period boundaries: the sorted ``row_seq`` values at which its periods end.

        A few boundaries per salt bucket are hash-sampled from the key's own events, so they adapt to bursts and gaps.
        """
        key = self._entity.key
        sample_fraction = _PERIODS_PER_SALT_BUCKET * F.col("lanes") / F.col("key_rows")
        return (
            events.join(
                F.broadcast(find_hot_keys(events, [key])),
                F.xxhash64(key) == F.col("key_hash"),
            )
            .where(F.xxhash64("row_seq") / 2.0**64 + 0.5 < sample_fraction)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list("row_seq")).alias("cuts"))
        )

    def _with_period(self, events: DataFrame, how: str) -> DataFrame:
        """Add ``period``, the number of the key's boundaries below ``row_seq``, using an unrolled binary search."""
        rows = events.join(F.broadcast(self._cuts), self._entity.key, how).withColumn(
            "period", F.lit(0)
        )
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate_period = F.col("period") + 2**power
            is_past_boundary = F.get("cuts", candidate_period - 1) < F.col("row_seq")
            period = F.when(is_past_boundary, candidate_period).otherwise(
                F.col("period")
            )
            # The explode stops Catalyst from collapsing the projections, which would triple the expression each step.
            rows = rows.withColumn("period", F.explode(F.array(period)))
        return rows.drop("cuts")

    def attach(self, events: DataFrame) -> DataFrame:
        """Add the entity's point-in-time count and mean rating to ``events``."""
        partition_keys = [self._entity.key, "period"]
        preceding_window = _preceding_rows_window(partition_keys, "row_seq")
        prior_totals = {
            name: F.zeroifnull(name)
            + F.coalesce(F.sum(term).over(preceding_window), F.lit(0))
            for name, term in self._terms.items()
        }
        features = {
            self._entity.count: prior_totals["events"],
            self._entity.mean: F.try_divide(
                prior_totals["rating_sum"], prior_totals["ratings"]
            ),
        }
        events_with_offsets = self._with_period(events, "left").join(
            F.broadcast(self._openings), partition_keys, "left"
        )
        return events_with_offsets.withColumns(features).drop("period", *self._terms)


def _preceding_rows_window(keys: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
