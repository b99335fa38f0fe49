"""Order-dependent operations that avoid a window over an entire table or key."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import numeric_array_literal
from shelfrank.runtime import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls sort first). Map-side aggregation avoids hot key skew."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls sort first)."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*").select(*rows.columns)


def top_n_rows(
    rows: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with their 1-based position in ``output_col``."""
    ranking = F.sort_array(
        F.collect_list(F.struct(F.struct(*order_by), F.struct("*").alias("row")))
    )
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("position", "entry"))
        .select("entry.row.*", (F.col("position") + 1).alias(output_col))
    )


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by ``order_by``, as ``output_col``.

    Each sorted partition is indexed independently, then offset by the row count of the preceding partitions.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned = materialize(
        rows.orderBy(*order_by).withColumns(
            {"range_no": F.spark_partition_id(), output_col: local_index}
        )
    )
    return partitioned.withColumn(
        output_col, F.col(output_col) + _compute_partition_offset(partitioned, F.lit(1))
    ).drop("range_no")


def with_running_total(
    rows: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running total of integer column ``weight_col``, ordered by ``order_by``, as ``output_col``."""
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum(weight_col).over(running_window) + _compute_partition_offset(
        partitioned, F.col(weight_col)
    )
    return partitioned.withColumn(output_col, running_total).drop("range_no")


def _compute_partition_offset(partitioned: DataFrame, weight: Column) -> Column:
    """Return the total weight of all preceding partitions. Collects one value per partition to the driver."""
    totals = dict(partitioned.groupBy("range_no").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return numeric_array_literal(offsets, "bigint")[F.col("range_no")]
