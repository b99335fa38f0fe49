"""Lookup tables from 64-bit hashes to count records, stored as sorted arrays that workers memory-map."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    is_run_start,
    argsort_hashes,
)
from shelfrank.model.arrays import from_matrix

_KEYS_PER_SLOT = 16
_MAX_CACHED_BYTES = 256 << 20


class Shard(NamedTuple):
    """Sorted hashes, split into leading bits and a remainder. ``directory`` maps the former to a range of ``rests``.

    Records have low cardinality, so they are dictionary-encoded: ``codes`` holds each hash's row index in ``records``.
    """

    directory: np.ndarray
    rests: np.ndarray
    codes: np.ndarray
    records: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, columns: Sequence[np.ndarray], remainder_dtype: np.dtype
    ) -> "Shard":
        """Build a shard from ``keys`` in ascending order and the ``columns`` of their records."""
        slot_bits = max((len(keys) // _KEYS_PER_SLOT).bit_length(), 1)
        slots, remainders = _split(keys, slot_bits, remainder_dtype)
        encoded = pa.array(hash_rows(columns, len(keys))).dictionary_encode()
        codes = np.asarray(encoded.indices)
        row_by_code = np.zeros(len(encoded.dictionary), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        records = np.stack([column[row_by_code] for column in columns], axis=1)
        directory = np.searchsorted(slots, np.arange((1 << slot_bits) + 1))
        return cls(
            downcast_unsigned(directory),
            remainders,
            downcast_unsigned(codes),
            downcast_unsigned(records),
        )

    @property
    def nbytes(self) -> int:
        """Total size of the shard's arrays in bytes."""
        return sum(array.nbytes for array in self)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the record for each key, or zeros if it is missing, using a vectorized binary search."""
        if not len(self.rests):
            return np.zeros((len(keys), self.records.shape[1]), np.uint8)
        slots, remainders = _split(
            keys, len(self.directory).bit_length() - 1, self.rests.dtype
        )
        low = self.directory[slots].astype(np.int64)
        high = self.directory[slots + 1].astype(np.int64)
        for power in reversed(range(int((high - low).max()).bit_length())):
            probe = low + ((1 << power) - 1)
            low += (
                (probe < high) & (self.rests.take(probe, mode="clip") < remainders)
            ) * (1 << power)
        records = self.records.take(self.codes.take(low, mode="clip"), axis=0)
        records[
            np.flatnonzero(
                (low == high) | (self.rests.take(low, mode="clip") != remainders)
            )
        ] = 0
        return records


def _split(
    keys: np.ndarray, slot_bits: int, remainder_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    remainders = keys << slot_bits >> (64 - 8 * remainder_dtype.itemsize)
    return (keys >> (64 - slot_bits)).view(np.int64), remainders.astype(remainder_dtype)


@dataclass(frozen=True)
class HashTable:
    """A directory of ``2 ** shard_bits`` Arrow files whose records each hold ``width`` counts.

    The leading bits of a hash select its shard and slot, and the next ``rest_bytes`` bytes are stored. With four
    bytes, the false positive rate is about three per billion lookups, regardless of table size.
    """

    folder: str
    shard_bits: int
    width: int
    rest_bytes: int = 4

    @property
    def can_be_mapped(self) -> bool:
        """Whether the table is locally mounted and can be memory-mapped. Object store shards are read into memory."""
        return isinstance(FileSystem.from_uri(self.folder)[0], LocalFileSystem)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash."""
        return (keys >> 1 >> (63 - self.shard_bits)).view(np.int64)

    def write(
        self, shard_id: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard atomically. The write is idempotent, so task retries are safe."""
        shard = Shard.of(
            keys << self.shard_bits, columns, np.dtype(f"u{self.rest_bytes}")
        )
        batch = pa.record_batch(
            {
                name: from_matrix(array.reshape(1, -1))
                for name, array in shard._asdict().items()
            }
        )
        fs, path = self._locate(shard_id)
        temp_path = f"{path}.draft-{uuid.uuid4().hex}"
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, path)

    def read(self, shard_id: int) -> Shard:
        """Read a shard as zero-copy views of its file. When memory-mapped, all workers on a host share one copy."""
        fs, path = self._locate(shard_id)
        with (
            pa.memory_map(path) if self.can_be_mapped else fs.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
        *arrays, records = (column.values.to_numpy() for column in batch.columns)
        return Shard(*arrays, records.reshape(-1, self.width))

    def _locate(self, shard_id: int) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(f"{self.folder}/shard-{shard_id:07d}.arrow")


class TableReader:
    """Looks up hashes in a :class:`HashTable`, loading shards lazily. The cache is bounded unless memory-mapped."""

    def __init__(self, table: HashTable) -> None:
        self._table, self._held_bytes = table, 0
        self._open: dict[int, Shard] = {}

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the record for each hash, or zeros if it is missing. Hashes are sorted and deduplicated for lookup."""
        order = argsort_hashes(keys)
        keys, inverse = keys[order], np.empty(len(keys), np.int32)
        is_first = is_run_start(keys)
        unique_keys, inverse[order] = (
            keys.compress(is_first),
            is_first.cumsum(dtype=np.int32) - 1,
        )
        shard_ids = self._table.shard_of(unique_keys)
        records = [
            self._shard(int(shard_ids[start])).find(
                unique_keys[start:end] << self._table.shard_bits
            )
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(shard_ids)), len(shard_ids)]
            )
        ]
        return np.concatenate(records).take(inverse, axis=0)

    def _shard(self, shard_id: int) -> Shard:
        if shard_id not in self._open:
            if self._held_bytes > _MAX_CACHED_BYTES and not self._table.can_be_mapped:
                self._open, self._held_bytes = {}, 0
            self._open[shard_id] = self._table.read(shard_id)
            self._held_bytes += self._open[shard_id].nbytes
        return self._open[shard_id]


def look_up_key_lists(table: HashTable, key_lists: DataFrame) -> DataFrame:
    """Look up the ``keys`` array of each unique ``owner`` and return its ``records``, concatenated in the same order.

    Keys are shuffled by shard, so a task needs only one shard at a time regardless of table size. Adaptive query
    execution splits partitions skewed by a hot key.
    """

    @F.arrow_udf("array<long>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = TableReader(table)
        return (
            from_matrix(
                reader.look_up(np.asarray(keys).view(np.uint64)).astype(np.int64)
            )
            for keys in batches
        )

    keys = key_lists.select("owner", F.posexplode("keys").alias("position", "key"))
    keys = keys.withColumn(
        "shard",
        F.shiftrightunsigned(F.shiftrightunsigned("key", 1), 63 - table.shard_bits),
    )
    records = (
        keys.hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .withColumn("record", look_up("key"))
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("position", "record")))
    return records.groupBy("owner").agg(
        F.flatten(sorted_records["record"]).alias("records")
    )
