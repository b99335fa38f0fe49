"""An append-only log of small JSON records, used for manifests, registries and run metadata.

Data is always written before its journal record, so a record guarantees that the data is complete. Only one
application may write to a journal at a time.
"""

import json
import threading
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import filesystem
from shelfrank.sources.tables import create_small_dataframe

Record = dict[str, Any]

_append_lock = threading.Lock()


class Journal:
    """A log stored as one numbered file per record. Each record gets an ``entry_no``; timestamps use ISO 8601."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._known_length = 0

    def append(self, record: Record) -> None:
        """Append a record atomically."""
        with _append_lock:
            entry_no = self.length()
            text = json.dumps(
                {**record, "entry_no": entry_no}, default=datetime.isoformat
            )
            filesystem.create_text(self._spark, self._file(entry_no), text + "\n")

    def newest_first(self) -> Iterator[Record]:
        """Lazily yield records from newest to oldest."""
        for entry_no in reversed(range(self.length())):
            yield json.loads(filesystem.read_text(self._spark, self._file(entry_no)))

    def last(self, predicate: Callable[[Record], bool] | None = None) -> Record | None:
        """Return the latest record, optionally filtered by ``predicate``, or None if there is no match."""
        return next(filter(predicate, self.newest_first()), None)

    def table(self, schema: str) -> DataFrame:
        """Read all records as a DataFrame with the given schema."""
        if not self.length():
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.json(self._path, schema=schema, mode="FAILFAST")

    def length(self) -> int:
        """Return the number of records.

        Entry numbers are contiguous, so an exponential search from the cached length avoids a directory listing.
        """

        def is_missing(entry_no: int) -> bool:
            return not filesystem.exists(self._spark, self._file(entry_no))

        lower_bound, stride = self._known_length, 1
        while not is_missing(lower_bound + stride - 1):
            lower_bound = lower_bound + stride
            stride = 2 * stride
        length = self._known_length = lower_bound + bisect_left(
            range(lower_bound, lower_bound + stride - 1), True, key=is_missing
        )
        return length

    def _file(self, entry_no: int) -> str:
        return f"{self._path}/{entry_no:010d}.json"
