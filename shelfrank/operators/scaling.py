"""Median imputation and standardisation of weighted data, where each row represents ``weight`` observations."""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfrank.functions.numbers import total
from shelfrank.operators.joins import get_broadcast_limit
from shelfrank.operators.ordering import with_running_total

# Bytes per distinct value in the aggregation buffer of Spark's exact percentile.
_PERCENTILE_ENTRY_BYTES = 64


@dataclass(frozen=True)
class ScalingStats:
    """Statistics for one column. The mean and population standard deviation are computed after median imputation."""

    value_count: int
    filled_count: int
    median: float | None = None
    mean: float | None = None
    std: float | None = None

    def fill(self, value: Column) -> Column:
        """Replace nulls in ``value`` with the median."""
        return F.coalesce(value, F.lit(self.median).cast("double"))

    def standardize(self, value: Column) -> Column:
        """Return the z-score of the imputed value: 0 if the column was constant, null if it had no values."""
        if self.std is None:
            return F.lit(None).cast("double")
        return (self.fill(value) - self.mean) / self.std if self.std else F.lit(0.0)


def fit_scaling_stats(
    df: DataFrame, columns: Collection[str]
) -> dict[str, ScalingStats]:
    """Compute exact statistics for ``columns`` in three shared passes. ``df`` should be stored or materialized."""
    weight = F.col("weight")

    def collect_stats(
        names: Collection[str], build_aggs: Callable[[str], list[Column]]
    ) -> dict[str, Row]:
        return (
            df.agg(*(F.struct(*build_aggs(name)).alias(name) for name in names))
            .first()
            .asDict()
            if names
            else {}
        )

    def build_summary_aggs(name: str) -> list[Column]:
        null_count, value_count = (
            total(F.when(predicate(name), weight))
            for predicate in (F.isnull, F.isnotnull)
        )
        aggs = {
            "gaps": null_count,
            "values": value_count,
            "rows": F.count(name),
            "least": F.min(name),
            "most": F.max(name),
        }
        return [expr.alias(alias) for alias, expr in aggs.items()]

    summaries = collect_stats(columns, build_summary_aggs)
    non_constant_columns = [
        name for name, summary in summaries.items() if summary.least != summary.most
    ]
    max_buffer_entries = get_broadcast_limit(df.sparkSession) // _PERCENTILE_ENTRY_BYTES
    in_memory_columns = [
        name
        for name in non_constant_columns
        if summaries[name].rows <= max_buffer_entries
    ]
    percentiles = collect_stats(
        in_memory_columns, lambda name: [F.percentile(name, 0.5, weight)]
    )
    medians = {
        name: (
            percentiles[name][0]
            if name in percentiles
            else _compute_distributed_median(df, name, summaries[name].values)
        )
        for name in non_constant_columns
    }
    scales = {
        name: max(summaries[name].most - median, median - summaries[name].least)
        for name, median in medians.items()
    }

    # The mean is within one standard deviation of the median, so centring on the median avoids catastrophic
    # cancellation; imputed values contribute zero. Decimal sums are exact in any order, so reruns are bit-identical.
    def build_moment_aggs(name: str) -> list[Column]:
        offset = (F.col(name) - medians[name]) / scales[name]
        return [
            F.sum((weight * term).cast("decimal(38, 23)"))
            for term in (offset, offset * offset)
        ]

    scaling_stats = {
        name: ScalingStats(
            summary.values,
            summary.gaps,
            summary.least,
            summary.least,
            0.0 if summary.values else None,
        )
        for name, summary in summaries.items()
    }
    for name, sums in collect_stats(non_constant_columns, build_moment_aggs).items():
        summary, median, scale = summaries[name], medians[name], scales[name]
        first_moment, second_moment = (
            float(moment_sum) / (summary.values + summary.gaps) for moment_sum in sums
        )
        std = scale * math.sqrt(second_moment - first_moment * first_moment)
        scaling_stats[name] = ScalingStats(
            summary.values, summary.gaps, median, median + scale * first_moment, std
        )
    return scaling_stats


def _compute_distributed_median(df: DataFrame, column: str, value_count: int) -> float:
    """Compute the weighted median by averaging the one or two values at the midpoint of the cumulative weight."""
    weights_df = (
        df.dropna(subset=[column]).groupBy(column).agg(F.sum("weight").alias("weight"))
    )
    cumulative_df = with_running_total(weights_df, [column], "weight", "through")
    lower_rank = (value_count + 1) // 2
    upper_rank = value_count // 2 + 1
    middle_df = cumulative_df.where(
        (F.col("through") >= lower_rank)
        & (F.col("through") - F.col("weight") < upper_rank)
    )
    return middle_df.agg(F.avg(column)).first()[0]
