"""Jobs that build the feature table, publish serving tables and manage feature store versions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import time_literal, utc_now
from shelfrank.operators import features, point_in_time
from shelfrank.operators.events import ingest_date
from shelfrank.operators.prepare import ROW_ORDER, prepare, build_weighted_events
from shelfrank.plans.stages import Run, Workspace, features_stage
from shelfrank.queries import inputs
from shelfrank.runtime import materialize, run_concurrently, scratch_path
from shelfrank.sources.tables import read_table, save_table, create_small_dataframe
from shelfrank.store.feature_store import FeatureStore, Save, version_label
from shelfrank.store.serving import ServingTables
from shelfrank.streaming.interactions import StreamingUserFeatures


def _create_feature_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(spark, scratch_path(spark, "feature_store"))


def _collect_save_calls(spark: SparkSession, data_dir: str) -> list[Row]:
    """Collect the feature table's save calls in order. Each triggers its own job, so only a few are expected."""
    return sorted(
        read_table(spark, data_dir, "feature_saves").collect(),
        key=lambda call: call.save_seq,
    )


def _replay_saves(
    spark: SparkSession,
    data_dir: str,
    store: FeatureStore,
    save_calls: Sequence[Row],
    history: features.TotalsHistory | None = None,
) -> FeatureStore:
    """Replay each save call, building features from the interactions received as of its ``saved_at``.

    All saves share one ``history``, which is built here if omitted. If provided, it must cover every save timestamp.
    """
    interactions, products = inputs.read_shop_tables(spark, data_dir)
    if save_calls and history is None:
        history = features.TotalsHistory(
            interactions, products, [call.saved_at for call in save_calls]
        )

    def write_version(call: Row) -> Save:
        received_df = interactions.where(
            F.col("received_at") <= time_literal(call.saved_at)
        )
        features_df = features.build_features_from_raw(
            received_df, products, history.until(call.saved_at)
        ).table
        return store.write(features_df, call.version_label, call.saved_at)

    for save in run_concurrently(
        spark, *(partial(write_version, call) for call in save_calls)
    ):
        store.register(save)
    return store


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared row count and mean rating for each user."""
    return features.user_features(
        build_weighted_events(*inputs.read_shop_tables(spark, data_dir))
    )


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and prepared row count for each rated product."""
    return features.item_features(
        build_weighted_events(*inputs.read_shop_tables(spark, data_dir))
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six interaction-level features for each prepared row, including duplicates."""
    return prepare(*inputs.read_shop_tables(spark, data_dir)).select(
        *features.INTERACTION_FEATURES
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table, run the daily job's feature stage on it, and return the model-ready feature table."""
    workspace = Workspace(spark, scratch_path(spark, "workspace"))
    prepared_df = prepare(*inputs.read_shop_tables(spark, data_dir))
    save_table(
        prepared_df.select(*ROW_ORDER, *features.INTERACTION_FEATURES),
        workspace.prepared_path,
    )
    features_stage(Run(workspace, utc_now()))
    return workspace.features.read()


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its user and product features as of just before the event."""
    return point_in_time.with_point_in_time_features(inputs.events(spark, data_dir))


def publish_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving tables twice to simulate a reload, and return their row and key counts."""
    feature_tables = features.build_features_from_raw(
        *inputs.read_shop_tables(spark, data_dir)
    )
    feature_tables = feature_tables._replace(users=materialize(feature_tables.users))
    serving = ServingTables(spark, scratch_path(spark, "serving"))
    for _ in range(2):
        serving.publish(feature_tables)
    return serving.sizes()


def refresh_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user features incrementally: backfill history, apply the two latest days, then replay the last batch."""
    interactions = read_table(spark, data_dir, "raw_interactions")
    ingest_dates = (
        inputs.events(spark, data_dir).select(ingest_date().alias("day")).distinct()
    )
    start_dates = sorted(
        row.day.isoformat() for row in ingest_dates.orderBy(F.desc("day")).take(2)
    )
    batches = []
    for start_date in start_dates:
        batches.append(interactions.where(ingest_date() < start_date))
        interactions = interactions.where(ingest_date() >= start_date)

    user_table = StreamingUserFeatures(spark, scratch_path(spark, "user_features"))
    for batch_id, batch_df in enumerate([*batches, interactions]):
        user_table.apply(batch_df, batch_id)
    user_table.apply(interactions, len(batches))
    return user_table.features()


def register_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature table versioned by run time, retry the save, and return the store's metadata."""
    interactions, products = inputs.read_shop_tables(spark, data_dir)
    run_time = inputs.get_max_timestamp(interactions, "received_at")
    features_df = features.build_features_from_raw(interactions, products).table
    store = _create_feature_store(spark)
    for _ in range(2):
        store.save(features_df, version_label(run_time), run_time)
    return store.metadata()


def list_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all saves and list the store's versions in creation order."""
    return (
        _replay_saves(
            spark,
            data_dir,
            _create_feature_store(spark),
            _collect_save_calls(spark, data_dir),
        )
        .versions()
        .drop("path")
    )


def read_feature_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all saves and read back the version whose label was saved first."""
    save_calls = _collect_save_calls(spark, data_dir)
    store = _replay_saves(spark, data_dir, _create_feature_store(spark), save_calls)
    label = save_calls[0].version_label if save_calls else ""
    features_df = (
        store.read(label)
        if save_calls
        else create_small_dataframe(spark, [], features.FEATURE_SCHEMA)
    )
    return features_df.select(
        "row_seq",
        "record_seq",
        F.lit(label).alias("version_label"),
        *features.FEATURE_COLUMNS
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's source and transformation per version. These depend on the schema, not the data."""
    store = _create_feature_store(spark)
    store.document(
        read_table(spark, data_dir, "feature_saves").select("version_label").distinct()
    )
    return store.catalog()


def feature_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and products whose features changed between the last two saves."""
    store = _replay_saves(
        spark,
        data_dir,
        _create_feature_store(spark),
        _collect_save_calls(spark, data_dir)[-2:],
    )
    empty_df = create_small_dataframe(spark, [], features.FEATURE_SCHEMA)
    *_, old_df, new_df = empty_df, empty_df, *map(store.read_save, store.saves(2))
    return features.diff_features(old_df, new_df)


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current features and the latest save per label, then look up each request in its specified version."""
    store = _create_feature_store(spark)
    latest_calls = {
        call.version_label: call for call in _collect_save_calls(spark, data_dir)
    }
    history = features.TotalsHistory(
        *inputs.read_shop_tables(spark, data_dir),
        [*(call.saved_at for call in latest_calls.values()), None]
    )

    def save_current() -> None:
        current_features = features.build_features_from_raw(
            *inputs.read_shop_tables(spark, data_dir), history.until(None)
        )
        save_table(current_features.table, store.current_path)

    run_concurrently(
        spark,
        lambda: _replay_saves(
            spark, data_dir, store, list(latest_calls.values()), history
        ),
        save_current,
    )
    return store.lookup(read_table(spark, data_dir, "feature_requests"))
