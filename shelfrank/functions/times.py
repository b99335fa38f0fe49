"""Timestamp helpers. All values are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH = datetime(1970, 1, 1)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
# Epoch seconds at the start of year 1 and the end of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal column. ``lit`` would interpret it in the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_timestamp(text: Column) -> Column:
    """Parse ``text`` as a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, or return null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.when(
        seconds.between(*_EPOCH_SECONDS_RANGE),
        F.timestamp_add("SECOND", seconds, time_literal(EPOCH)),
    )


def parse_snapshot_time(file_name: Column) -> Column:
    """Parse the poll timestamp from a file name like ``external_products_20260101T000503Z.json``."""
    return F.to_timestamp_ntz(
        F.substring_index(file_name, "_", -1), F.lit("yyyyMMdd'T'HHmmss'Z.json'")
    )


def format_snapshot_name(polled_at: Column) -> Column:
    """Build the snapshot file name for ``polled_at``, to the second. Inverse of :func:`parse_snapshot_time`."""
    timestamp_str = F.translate(polled_at.cast("string").substr(1, 19), " -:", "T")
    return F.concat(F.lit("external_products_"), timestamp_str, F.lit("Z.json"))


def date_folder(timestamp: Column) -> Column:
    """Format the date of ``timestamp`` as ``yyyy/MM/dd``."""
    return F.translate(timestamp.cast("date").cast("string"), "-", "/")


def date_partitions(timestamp: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns."""
    date = timestamp.cast("date").cast("string")
    return {
        "year": date.substr(1, 4),
        "month": date.substr(6, 2),
        "day": date.substr(9, 2),
    }
