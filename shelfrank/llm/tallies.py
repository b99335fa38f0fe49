"""Sum-by-key aggregation for high-cardinality keys, where one row per key would be too expensive.

A *tally* is a list of equal-length unsigned columns: the key columns followed by the count columns. Tasks pre-aggregate
map-side and shuffle one compressed payload per shard, so a hot key costs only one entry per payload.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from shelfrank.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    is_run_start,
    argsort_hashes,
)
from shelfrank.llm.hash_arrays import HashTable

Tally = Sequence[np.ndarray]

PACKED_TALLY_SCHEMA = "shard int, parcel binary"

_MAX_BUFFERED_ENTRIES = 5 << 18


def sum_by_key(tally: Tally, num_key_columns: int) -> tuple[np.ndarray, Tally]:
    """Sum the counts by key and return the sorted distinct key hashes with the aggregated tally."""
    hashes = hash_rows(tally[:num_key_columns], len(tally[0]))
    order = argsort_hashes(hashes)
    hashes = hashes[order]
    ends = np.flatnonzero(np.roll(is_run_start(hashes), -1))
    key_rows = order[ends]

    def sum_counts(counts: np.ndarray) -> np.ndarray:
        if not counts.any():
            return counts[: len(ends)]
        running_totals = counts[order].cumsum(dtype=np.min_scalar_type(counts.sum()))[
            ends
        ]
        return downcast_unsigned(
            np.diff(running_totals, prepend=running_totals.dtype.type(0))
        )

    return hashes[ends], [
        *(keys[key_rows] for keys in tally[:num_key_columns]),
        *map(sum_counts, tally[num_key_columns:]),
    ]


def partition_tallies(
    tallies: Iterable[Tally], num_key_columns: int, table: HashTable
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate and hash-partition tallies into ``table``'s shards as :data:`PACKED_TALLY_SCHEMA` rows."""
    compressor = zstandard.ZstdCompressor(level=1)
    for tally in _batch_tallies(tallies):
        hashes, tally = sum_by_key(tally, num_key_columns)
        shards = table.shard_of(hashes)
        starts = np.flatnonzero(is_run_start(shards))
        partitions = (
            [column[start:end] for column in tally]
            for start, end in pairwise([*starts, len(shards)])
        )
        payloads = pa.array(
            [_pack_tally(partition, compressor) for partition in partitions],
            pa.binary(),
        )
        yield pa.record_batch(
            {"shard": shards[starts].astype(np.int32), "parcel": payloads}
        )


def merge_packed_tallies(
    batches: Iterable[pa.RecordBatch], num_key_columns: int, num_columns: int
) -> tuple[np.ndarray, Tally]:
    """Merge a shard's packed tallies with :func:`sum_by_key`. Memory scales with distinct keys, not payloads."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = (
        payload
        for batch in batches
        for payload in batch["parcel"].drop_null().to_pylist()
    )
    hashes = np.zeros(0, np.uint64)
    total = [np.zeros(0, np.uint8)] * num_columns
    for tally in _batch_tallies(
        _unpack_tally(payload, num_columns, decompressor) for payload in payloads
    ):
        hashes, total = sum_by_key(_concat_tallies([total, tally]), num_key_columns)
    return hashes, total


def _concat_tallies(tallies: Sequence[Tally]) -> Tally:
    return [np.concatenate(parts) for parts in zip(*tallies)]


def _batch_tallies(tallies: Iterable[Tally]) -> Iterator[Tally]:
    """Concatenate tallies into batches of bounded size."""
    buffer, size = [], 0
    for tally in tallies:
        buffer.append(tally)
        size += len(tally[0])
        if size >= _MAX_BUFFERED_ENTRIES:
            batch = _concat_tallies(buffer)
            buffer = []
            size = 0
            yield batch
    if buffer:
        yield _concat_tallies(buffer)


def _pack_tally(tally: Tally, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialise a tally: sort by the first column, delta-encode it, and compress each byte plane separately."""
    order = np.argsort(tally[0])
    first, *rest = (column[order] for column in tally)
    first[1:] = first[1:] - first[:-1]
    widths = bytes(column.itemsize for column in tally)
    stream = compressor.compressobj(sum(widths) * len(order))
    parts = [widths]
    for column in (first, *rest):
        for plane in column.view(np.uint8).reshape(len(order), -1).T.copy():
            parts += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _unpack_tally(
    payload: bytes, num_columns: int, decompressor: zstandard.ZstdDecompressor
) -> Tally:
    widths = payload[:num_columns]
    planes = iter(
        np.frombuffer(decompressor.decompress(payload[num_columns:]), np.uint8).reshape(
            sum(widths), -1
        )
    )
    first, *rest = (
        np.stack([*islice(planes, width)], axis=1).view(f"u{width}").ravel()
        for width in widths
    )
    return [first.cumsum(dtype=first.dtype), *rest]
