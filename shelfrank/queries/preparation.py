"""Queries for the prepared table, fitted preprocessing parameters, and exact and approximate data profiling."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import profile, sketches
from shelfrank.operators.prepare import (
    SCALED_COLUMNS,
    fit_category_codes,
    count_product_events,
    fit_scalings,
    prepare,
    build_weighted_catalog,
    build_weighted_events,
)
from shelfrank.queries import inputs
from shelfrank.runtime import scratch_path
from shelfrank.sources.tables import read_table, save_table, create_small_dataframe

log = logging.getLogger(__name__)


def _load_weighted_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weighted_catalog(
        count_product_events(inputs.events(spark, data_dir)),
        read_table(spark, data_dir, "raw_products"),
    )


def prepare_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table: cleaned interactions with imputed, encoded and standardised product attributes."""
    prepared = save_table(
        prepare(*inputs.read_shop_tables(spark, data_dir)),
        scratch_path(spark, "prepared"),
    )
    log.info("Prepared %d rows", prepared.count())
    return prepared


def scaling_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, mean and standard deviation used to impute and scale price and popularity."""
    scaling_params = fit_scalings(_load_weighted_catalog(spark, data_dir))
    return create_small_dataframe(
        spark,
        [(column, *astuple(params)) for column, params in scaling_params.items()],
        "column_name string, value_count bigint, filled_count bigint,"
        " median_value double, mean_value double, std_value double",
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encoding and prepared row count for each category."""
    return fit_category_codes(_load_weighted_catalog(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prepared rows in each of four rating bins."""
    return profile.rating_histogram(
        build_weighted_events(*inputs.read_shop_tables(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of rating, scaled price, scaled popularity and category code over prepared rows."""
    return profile.correlation_matrix(
        prepare(*inputs.read_shop_tables(spark, data_dir))
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by prepared row count."""
    return profile.top_items(
        build_weighted_events(*inputs.read_shop_tables(spark, data_dir))
    )


def interaction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prepared rows for each observed user-product pair."""
    return profile.interaction_crosstab(
        build_weighted_events(*inputs.read_shop_tables(spark, data_dir))
    )


def sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dimensions and sparsity of the user-product matrix."""
    return profile.sparsity(inputs.events(spark, data_dir))


def approx_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate :func:`sparsity` in a single pass, without shuffling IDs."""
    return sketches.approx_sparsity(inputs.events(spark, data_dir))


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price and popularity over the prepared rows using a bounded-size sketch."""
    return sketches.approx_medians(
        _load_weighted_catalog(spark, data_dir), list(SCALED_COLUMNS)
    )


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.5% of all events, with approximate counts."""
    return sketches.find_frequent_products(inputs.events(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches per product and use them to estimate each product's distinct user count."""
    sketch_store = sketches.ReachSketchStore(spark, scratch_path(spark, "reach"))
    sketch_store.update(inputs.events(spark, data_dir))
    return sketch_store.reach()
