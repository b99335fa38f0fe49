"""Tests for the number of input scans made by the daily job's stages."""

import pytest
from shelfrank.operators.quality import INTERACTIONS, validate, validate_stored
from shelfrank.runtime import spill
from tests.usage import usage_of


@pytest.mark.parametrize("count", [0, 1000])
def test_validate_stored_skips_duplicate_scan_when_rows_are_unique(spark, count):
    df = spill(
        spark.range(count).selectExpr(
            "string(nullif(id, 0)) AS user_id", "string(id % 7) AS rating"
        )
    )
    with usage_of(spark) as usage:
        result = validate_stored(df, INTERACTIONS).collect()
    assert result == validate(df, INTERACTIONS).collect()
    assert usage.rows_read <= 2 * count
