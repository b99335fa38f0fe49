"""Change history derived from periodic full snapshots of a feed. Each ``file_name`` identifies one snapshot."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfrank.functions.numbers import nan_to_null
from shelfrank.functions.times import parse_snapshot_time
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import last_per_key, with_row_index
from shelfrank.runtime import materialize

TRACKED_COLUMNS = ("name", "category", "price", "popularity_score")


def normalize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``polled_at``, parsed from the file name, and convert NaN to null."""
    numeric_columns = {
        name: nan_to_null(F.col(name)) for name in ("price", "popularity_score")
    }
    return snapshots.withColumns(
        {"polled_at": parse_snapshot_time(F.col("file_name")), **numeric_columns}
    )


def _build_poll_index(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with a zero-based chronological ``poll_no``, ``polled_at`` and ``next_polled_at``."""
    polls = (
        snapshots.select("file_name")
        .distinct()
        .withColumn("polled_at", parse_snapshot_time(F.col("file_name")))
    )
    indexed_polls = with_row_index(polls, ["polled_at"], "poll_no")
    next_polls = indexed_polls.select(
        (F.col("poll_no") - 1).alias("poll_no"),
        F.col("polled_at").alias("next_polled_at"),
    )
    return materialize(indexed_polls.join(next_polls, "poll_no", "left"))


def _listings(snapshots: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Deduplicate to the last record per product and snapshot, then join the poll index.

    This leaves at most one row per product per poll, which bounds the size of each window partition.
    """
    dedup_keys = ["product_id", "file_name"]
    records = (
        normalize_snapshots(snapshots)
        .where(F.col("product_id").isNotNull())
        .select(*dedup_keys, "record_seq", *columns)
    )
    listings = last_per_key(records, dedup_keys, ["record_seq"])
    return lookup_join(
        listings, _build_poll_index(snapshots), "file_name", "inner", salt="product_id"
    )


def _product_history_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("poll_no")


def detect_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per product ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    poll_no = F.col("poll_no")
    empty_array = F.array().cast("array<string>")
    listings = _listings(snapshots, TRACKED_COLUMNS).withColumns(
        {
            "was_listed": F.lag(poll_no)
            .over(_product_history_window())
            .eqNullSafe(poll_no - 1),
            "stays_listed": F.lead(poll_no)
            .over(_product_history_window())
            .eqNullSafe(poll_no + 1),
            "old": F.lag(F.struct(*TRACKED_COLUMNS)).over(_product_history_window()),
        }
    )
    changed_columns = F.array_compact(
        F.array(
            *(
                F.when(~F.col(name).eqNullSafe(F.col("old")[name]), name)
                for name in TRACKED_COLUMNS
            )
        )
    )
    null_price = F.lit(None).cast("double")
    added = F.struct("polled_at", F.lit("added"), empty_array, null_price, "price")
    changed = F.struct(
        "polled_at", F.lit("changed"), changed_columns, "old.price", "price"
    )
    removed = F.struct(
        "next_polled_at", F.lit("removed"), empty_array, "price", null_price
    )
    change_schema = (
        "struct<polled_at timestamp_ntz, change_type string, changed_columns array<string>,"
        " old_price double, new_price double>"
    )
    changes = F.array(
        F.when(~F.col("was_listed") & (poll_no > 0), added.cast(change_schema)),
        F.when(
            F.col("was_listed") & (F.col("old") != F.struct(*TRACKED_COLUMNS)),
            changed.cast(change_schema),
        ),
        F.when(
            ~F.col("stays_listed") & F.col("next_polled_at").isNotNull(),
            removed.cast(change_schema),
        ),
    )
    return listings.select("product_id", F.inline(F.array_compact(changes))).select(
        "polled_at",
        "product_id",
        "change_type",
        "changed_columns",
        "old_price",
        "new_price",
    )


def build_price_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: one row per run of consecutive snapshots listing a product at the same price.

    ``valid_to`` is the timestamp of the first snapshot after the run, or null if the row is still current.
    """
    poll_no, price = F.col("poll_no"), F.col("price")
    is_consecutive = (
        F.lag(poll_no).over(_product_history_window()).eqNullSafe(poll_no - 1)
    )
    is_unchanged = is_consecutive & F.lag(price).over(
        _product_history_window()
    ).eqNullSafe(price)
    return (
        _listings(snapshots, ("price",))
        .withColumn("started_at", F.when(~is_unchanged, F.col("polled_at")))
        .withColumn("valid_from", F.max("started_at").over(_product_history_window()))
        .groupBy("product_id", "valid_from")
        .agg(
            F.max_by("next_polled_at", poll_no).alias("valid_to"),
            F.max(price).alias("price"),
            F.count("*").alias("snapshot_count"),
        )
    )
