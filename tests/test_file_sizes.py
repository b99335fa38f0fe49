"""Tests that CSV files stay small enough for a single task, even with large rows."""

from datetime import date

import pytest
from shelfrank.store.raw_zone import RawZone


@pytest.fixture
def long_rows(spark):
    """A single 140 MB partition with embedded newlines that make the CSV output non-splittable."""
    product_id_expr = "concat(repeat('x', 10000), '\\n', id % 2) AS product_id"
    return spark.range(14_000, numPartitions=1).selectExpr(
        "id AS row_seq", product_id_expr
    )


def test_daily_partition_with_long_rows_is_split_by_file_size(
    spark, tmp_path, long_rows
):
    landed = RawZone(spark, str(tmp_path)).land(
        long_rows, "ratings", "csv", date(2026, 1, 2)
    )
    assert (
        max(file.stat().st_size for file in (tmp_path / landed.path).glob("*.csv"))
        <= 128 << 20
    )
    assert (landed.row_count, landed.distinct_products) == (14_000, 2)
