"""Activity and mean rating features for users and products, and the feature table that joins them to prepared rows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import time_literal
from shelfrank.operators.events import PAIR, union_entities, to_rating_events
from shelfrank.operators.joins import (
    SaltedKeySums,
    is_small,
    lookup_join,
    materialize_with_size,
)
from shelfrank.operators.prepare import (
    ROW_ORDER,
    SCALED_COLUMNS,
    Encoding,
    repeated_ids,
    build_weighted_catalog,
    build_weighted_events,
)
from shelfrank.runtime import materialize, run_concurrently

INTERACTION_FEATURES = (
    "user_id",
    "product_id",
    "rating",
    "price_scaled",
    "popularity_scaled",
    "category_code",
)
FEATURE_COLUMNS = (
    *INTERACTION_FEATURES,
    "user_activity_frequency",
    "user_avg_rating",
    "item_avg_rating",
    "item_popularity",
)
FEATURE_SCHEMA = """
    row_seq bigint, record_seq bigint, user_id string, product_id string, rating double, price_scaled double,
    popularity_scaled double, category_code int, user_activity_frequency bigint, user_avg_rating double,
    item_avg_rating double, item_popularity bigint
"""

_SUM_COLUMNS = ("row_count", "rating_sum", "rating_count")


@dataclass(frozen=True)
class Entity:
    """Column names for an entity's key and its count and mean rating features."""

    key: str
    count: str
    mean: str


USER = Entity("user_id", count="user_activity_frequency", mean="user_avg_rating")
ITEM = Entity("product_id", count="item_popularity", mean="item_avg_rating")


class Features(NamedTuple):
    """The feature table, with the per-user and per-product tables of the same features."""

    table: DataFrame
    users: DataFrame
    items: DataFrame


class Totals(NamedTuple):
    """Aggregates over all events and products that must be computed before the feature table can be built."""

    catalog: DataFrame
    repeated_ids: DataFrame
    user_sums: SaltedKeySums


def row_weight(rows: DataFrame) -> Column:
    """Return the number of prepared rows each row represents: ``weight`` if that column exists, otherwise 1."""
    return F.col("weight") if "weight" in rows.columns else F.lit(1)


def _terms(rows: DataFrame) -> dict[str, Column]:
    """Return each row's contribution to the three sums, reusing the sum columns of pre-aggregated rows."""
    if set(_SUM_COLUMNS) <= set(rows.columns):
        return {name: F.col(name) for name in _SUM_COLUMNS}
    weight, rating = row_weight(rows), F.col("rating")
    return dict(
        zip(_SUM_COLUMNS, (weight, weight * rating, F.when(rating.isNotNull(), weight)))
    )


def _activity(rows: DataFrame, entity: Entity, by: Sequence[str] = ()) -> DataFrame:
    row_count, rating_sum, rating_count = map(F.sum, _terms(rows).values())
    return rows.groupBy(entity.key, *by).agg(
        row_count.alias(entity.count), (rating_sum / rating_count).alias(entity.mean)
    )


def _user_sums(rows: DataFrame, by: Sequence[str] = ()) -> SaltedKeySums:
    return SaltedKeySums(rows, USER.key, _terms(rows), salt="row_seq", by=by)


def _build_rated_catalog(
    rows: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return build_weighted_catalog(
        item_features(rows, by).withColumnRenamed(ITEM.count, "weight"),
        products.drop("name"),
    )


def _with_user_features(rows: DataFrame, user_sums: SaltedKeySums) -> DataFrame:
    count = F.col("row_count")
    mean = F.col("rating_sum") / F.col("rating_count")
    return user_sums.attach(rows).select(
        *rows.drop("weight").columns, count.alias(USER.count), mean.alias(USER.mean)
    )


def user_features(rows: DataFrame) -> DataFrame:
    """Compute each user's row count (including null ratings) and mean rating from prepared rows or weighted events."""
    return _activity(rows, USER)


def item_features(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean rating and row count per product and ``by`` group from prepared rows or weighted events."""
    return _activity(rows, ITEM, by).select(ITEM.key, *by, ITEM.mean, ITEM.count)


def build_features(prepared: DataFrame) -> Features:
    """Add user and product features to every prepared row.

    User features take one shuffle by user, with no join to a full user table. Product features are aggregated first
    and joined back. Neither step sends all rows of a hot key to one task.
    """
    rows = prepared.select(*ROW_ORDER, *INTERACTION_FEATURES)
    user_sums, items = run_concurrently(
        rows.sparkSession,
        lambda: _user_sums(rows),
        lambda: materialize_with_size(item_features(rows)),
    )

    def with_item_features(facts: DataFrame) -> DataFrame:
        return lookup_join(facts, items, ITEM.key, "left", salt="row_seq")

    # Rows prepared with a large catalogue are already sorted by product and compress well if shuffled by product first.
    if is_small(items):
        table = with_item_features(_with_user_features(rows, user_sums))
    else:
        table = _with_user_features(with_item_features(rows), user_sums)
    return Features(
        table.select(*ROW_ORDER, *FEATURE_COLUMNS), user_features(rows), items
    )


class TotalsHistory:
    """The :class:`Totals` of the interactions received as of one or more ``cutoffs``; None means no cutoff.

    The cutoffs split the events into periods. Sums are computed per period and then accumulated, so additional
    cutoffs require no additional passes over either table.
    """

    def __init__(
        self,
        interactions: DataFrame,
        products: DataFrame,
        cutoffs: Collection[datetime | None],
    ) -> None:
        self._ends = sorted(set(cutoffs), key=lambda end: (end is None, end))
        cutoff_filters = [
            F.lit(True) if end is None else F.col("received_at") <= time_literal(end)
            for end in self._ends
        ]
        period = F.coalesce(
            *(
                F.when(is_received, index)
                for index, is_received in enumerate(cutoff_filters)
            )
        )
        received = interactions.where(cutoff_filters[-1]).withColumn("period", period)
        columns = ["row_seq", *PAIR, "rating", "period"]

        def compute_product_totals() -> DataFrame:
            events = to_rating_events(received).select(*columns)
            sums = (F.sum(term).alias(name) for name, term in _terms(events).items())
            current_and_later_periods = F.explode(
                F.sequence("period", F.lit(len(self._ends) - 1))
            )
            partial_sums = (
                events.groupBy(ITEM.key, "period")
                .agg(*sums)
                .withColumn("period", current_and_later_periods)
            )
            return _build_rated_catalog(partial_sums, products, by=["period"])

        def compute_user_totals() -> tuple[DataFrame, SaltedKeySums]:
            duplicate_ids = repeated_ids(products)
            weighted_events = build_weighted_events(
                received, products, duplicate_ids
            ).select(*columns, "weight")
            return duplicate_ids, _user_sums(weighted_events, by=["period"])

        self._catalogs, (self._repeated, self._user_sums) = run_concurrently(
            products.sparkSession, compute_product_totals, compute_user_totals
        )

    def until(self, cutoff: datetime | None) -> Totals:
        """Return the totals as of ``cutoff``, which must be one of the cutoffs passed to the constructor."""
        period = F.col("period")
        period_index = self._ends.index(cutoff)
        catalog = materialize(
            self._catalogs.where(period == period_index).drop("period")
        )
        return Totals(
            catalog, self._repeated, self._user_sums.where(period <= period_index)
        )


def build_features_from_raw(
    interactions: DataFrame, products: DataFrame, totals: Totals | None = None
) -> Features:
    """Equivalent to ``build_features(prepare(interactions, products))``, for when the prepared rows are not stored.

    All product features are assembled on the catalogue first, which saves one pass and one join over the events.
    Given precomputed ``totals`` from a :class:`TotalsHistory`, only the feature table itself scans the interactions.
    """
    events = to_rating_events(interactions).select("row_seq", *PAIR, "rating")

    def compute_product_features() -> tuple[DataFrame, DataFrame]:
        catalog = totals.catalog if totals else _build_rated_catalog(events, products)
        item_stats = catalog.groupBy(ITEM.key).agg(
            F.max(ITEM.mean).alias(ITEM.mean), F.sum("weight").alias(ITEM.count)
        )
        items, encoding = run_concurrently(
            events.sparkSession,
            lambda: materialize_with_size(item_stats),
            lambda: Encoding.fit(catalog),
        )
        encoded_catalog = encoding.apply(catalog).select(
            ITEM.key, "record_seq", *SCALED_COLUMNS.values(), "category_code"
        )
        return items, materialize_with_size(
            lookup_join(encoded_catalog, items, ITEM.key, "inner", salt="record_seq")
        )

    def compute_user_features() -> tuple[DataFrame, DataFrame]:
        duplicate_ids = totals.repeated_ids if totals else repeated_ids(products)
        weighted_events = build_weighted_events(
            interactions, products, duplicate_ids
        ).select(*events.columns, "weight")
        user_sums = totals.user_sums if totals else _user_sums(weighted_events)
        return user_features(weighted_events), _with_user_features(
            weighted_events, user_sums
        )

    (items, product_records), (users, enriched_events) = run_concurrently(
        events.sparkSession, compute_product_features, compute_user_features
    )
    table = lookup_join(
        enriched_events,
        product_records,
        ITEM.key,
        "inner",
        salt="row_seq",
        lookup_salt="record_seq",
        fact_keys=events,
    )
    return Features(table.select(*ROW_ORDER, *FEATURE_COLUMNS), users, items)


def diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the users and products whose row counts differ between two feature tables, with old and new features."""

    def extract_entity_features(
        table: DataFrame, entity: Entity, prefix: str
    ) -> DataFrame:
        return table.groupBy(entity.key).agg(
            F.max(entity.count).alias(f"{prefix}_count"),
            F.max(entity.mean).alias(f"{prefix}_avg_rating"),
        )

    def join_old_and_new(entity: Entity) -> DataFrame:
        return extract_entity_features(old, entity, "old").join(
            extract_entity_features(new, entity, "new"), entity.key, "full"
        )

    old_count = F.col("old_count")
    new_count = F.col("new_count")
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
        .alias("change_type")
    )
    return (
        union_entities(join_old_and_new(USER), join_old_and_new(ITEM))
        .fillna({"old_count": 0, "new_count": 0})
        .where(old_count != new_count)
        .select(
            "side",
            "entity_id",
            change_type,
            old_count,
            new_count,
            "old_avg_rating",
            "new_avg_rating",
        )
    )
