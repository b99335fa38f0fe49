"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results would shuffle every id."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import numeric_array_literal, total
from shelfrank.operators.events import PAIR, ingest_date
from shelfrank.operators.profile import empty_share
from shelfrank.sources.tables import create_small_dataframe, read_parquet_or_empty

# HyperLogLog precision (log2 of the bucket count). The standard errors are about 0.8% and 1.1%.
_TABLE_SKETCH_BITS = 14
_PRODUCT_SKETCH_BITS = 13

_SKETCH_MERGE_GROUPS = 512


def _distinct_sketch(precision: int, *columns: str) -> Column:
    # Hash first because the HLL sketch ignores empty strings, which are valid ids here.
    return F.hll_sketch_agg(F.xxhash64(*columns), precision)


def _merge_partial_sketches(events: DataFrame, *sketches: Column) -> DataFrame:
    """Merge sketches by partition group so the final merge receives a few hundred rather than one per task."""
    return (
        events.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(*sketches)
    )


def approx_sparsity(events: DataFrame) -> DataFrame:
    """Return the exact ``event_count``, approximate distinct user, product and pair counts, and resulting sparsity."""
    keys_by_metric = {
        "user_count": ["user_id"],
        "product_count": ["product_id"],
        "pair_count": PAIR,
    }
    sketches = (
        _distinct_sketch(_TABLE_SKETCH_BITS, *columns).alias(name)
        for name, columns in keys_by_metric.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in keys_by_metric
    )
    return (
        _merge_partial_sketches(
            events.select(*PAIR), F.count("*").alias("events"), *sketches
        )
        .agg(total("events").alias("event_count"), *estimates)
        .withColumn("sparsity", empty_share())
    )


def approx_medians(
    catalog: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's ``value_count`` and approximate median (within ``rank_error``), weighted by ``weight``.

    Spark's quantile sketch does not support weights. Each weight is decomposed into powers of two, the values for each
    power are summarised as evenly spaced quantiles, and the median is derived from those without sorting the catalogue.
    """
    num_quantiles = math.ceil(1 / rank_error)
    midpoints = numeric_array_literal(
        [(index + 0.5) / num_quantiles for index in range(num_quantiles)], "double"
    )
    quantiles_df = (
        catalog.unpivot("weight", list(columns), "column_name", "value")
        .dropna()
        .withColumn(
            "power", F.explode(F.sequence(F.lit(0), F.length(F.bin("weight")) - 1))
        )
        .where(F.getbit("weight", "power") == 1)
        .groupBy("column_name", "power")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx("value", midpoints, 2 * num_quantiles).alias(
                "quantiles"
            ),
        )
    )
    quantile_weight = F.call_function("shiftleft", F.col("rows"), F.col("power")).alias(
        "mass"
    )
    window = Window.partitionBy("column_name")
    medians_df = (
        quantiles_df.select(
            "column_name", quantile_weight, F.explode("quantiles").alias("value")
        )
        .withColumn(
            "is_upper_half",
            2 * F.sum("mass").over(window.orderBy("value"))
            >= F.sum("mass").over(window),
        )
        .groupBy("column_name")
        .agg(
            F.call_function("div", F.sum("mass"), F.lit(num_quantiles)).alias(
                "value_count"
            ),
            F.min(F.when(F.col("is_upper_half"), F.col("value"))).alias("median_value"),
        )
    )
    column_names_df = create_small_dataframe(
        catalog.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(medians_df, "column_name", "left").fillna(
        {"value_count": 0}
    )


def find_frequent_products(
    events: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return all products with at least ``share`` of the events, and none with less than ``share - 2 * error``.

    ``estimated_count`` differs from the true count by at most ``error`` times the total event count.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    # A sketch tracking n items has a per-item count error below 3 / n of the total event count.
    max_items_tracked = math.ceil(4 / error)
    top_k = min(math.ceil(1 / (share - 2 * error)), max_items_tracked)
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
        "sketch"
    )
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        _merge_partial_sketches(
            events.select("product_id"), F.count("*").alias("events"), sketch
        )
        # Group by a constant so empty input returns no rows; a global merge of zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(frequent_items.alias("frequent"), F.sum("events").alias("event_count"))
        .select(
            F.inline("frequent").alias("product_id", "estimated_count"), "event_count"
        )
        .where(F.col("estimated_count") >= (share - error) * F.col("event_count"))
    )


class ReachSketchStore:
    """Stores one HLL sketch of users per product and day, to estimate reach for any date range without the events."""

    _SCHEMA = "product_id string, event_count bigint, users binary, ingest_date date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def update(self, events: DataFrame) -> None:
        """Build sketches from complete days of events and overwrite only those date partitions."""
        sketches_df = events.groupBy(
            "product_id", ingest_date().alias("ingest_date")
        ).agg(
            F.count("*").alias("event_count"),
            _distinct_sketch(_PRODUCT_SKETCH_BITS, "user_id").alias("users"),
        )
        writer = sketches_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("ingest_date").parquet(self._path)

    def reach(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Return exact ``event_count`` and ``active_days`` and estimated ``user_count`` per product in the range."""
        in_date_range = F.col("ingest_date").between(
            start_date.isoformat(), end_date.isoformat()
        )
        return (
            read_parquet_or_empty(self._spark, self._path, self._SCHEMA)
            .where(in_date_range)
            .groupBy("product_id")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.count("*").alias("active_days"),
                F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_count"),
            )
        )
