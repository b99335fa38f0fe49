"""Select each document's rarest word shingles for prefix filtering, using corpus-wide document frequencies.

Each shingle is represented by a *token*: the leading bits of its hash. Chunks of documents send their distinct tokens
to buckets as packed arrays. The buckets count them and return only tokens that occur at least twice. Even a shingle
shared by a third of the corpus therefore costs one entry per chunk, and no text is shuffled. A token collision only
inflates the frequencies of the shingles involved, which changes the global ordering but never drops a candidate pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    is_run_start,
    lengths_to_segment_ids,
    concat_ranges,
)
from shelfrank.llm.words import (
    CHUNK_ROWS,
    Words,
    iter_chunks,
    hash_strings,
    to_struct_array,
    to_utf8_bytes,
)
from shelfrank.model.arrays import to_lists

# Number of bins in the token histogram that summarizes a suffix. Each bin count takes one byte.
SUFFIX_RANGES = 32
PREFIX_SCHEMA = """
    doc_id long, n_shingles long, fingerprint binary,
    prefix array<struct<token: long, position: long, suffix: array<tinyint>>>
"""

_CHUNK_BYTES = 3 << 20
_DOC_INDEX_BITS = (CHUNK_ROWS - 1).bit_length()
# For each token, ``holders`` stores the index of the chunk row containing it, or CHUNK_ROWS plus the row count if
# several rows do. One header message per chunk carries ``docs`` and, in ``crowds``, the row indices of multi-row tokens.
_MESSAGE_SCHEMA = """
    chunk long, bucket int, tokens binary, holders binary, messages long, crowds binary,
    docs array<struct<doc_id: long, n_shingles: long, fingerprint: binary>>
"""


def build_rare_first_prefixes(
    docs: DataFrame, shingle_words: int, min_percent: int, bucket_bytes: int
) -> DataFrame:
    """Return one :data:`PREFIX_SCHEMA` row for each input row of ``doc_id`` and ``text``.

    Two shingle sets with a Jaccard similarity of at least ``min_percent`` share a prefix token. Tokens unique to one
    row are omitted from ``prefix`` but count towards ``position``. Identical sets have the same ``fingerprint``.

    ``docs`` must be a materialized table, or derived from one without a shuffle, so that a retried task produces the
    same chunks. If the chunks differ, the job fails rather than missing a similar pair.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min((text_bytes // bucket_bytes).bit_length(), 32 - _DOC_INDEX_BITS)
    return (
        docs.mapInArrow(
            partial(_build_frequency_requests, shingle_words, bucket_bits),
            _MESSAGE_SCHEMA,
        )
        .repartitionById(1 << bucket_bits, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count, f"{_MESSAGE_SCHEMA}, frequencies binary")
        .repartition(1 << bucket_bits, "chunk")
        .groupBy("chunk")
        .applyInArrow(
            lambda responses: _select_prefixes(min_percent, responses), PREFIX_SCHEMA
        )
    )


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and the number of hashes per text."""
    words = Words.of(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(words.counts + size)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = hash_strings(
        words.distinct
    )[words.codes]
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    starts = concat_ranges(padded_offsets[:-1], counts)
    bounds = lengths_to_offsets(counts)
    hashes = hash_rows([padded[shift:][starts] for shift in range(size)], len(starts))
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = is_run_start(hashes)
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[bounds]
    )


def _pack_binary(values: np.ndarray, dtype: str, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one Arrow binary value."""
    offsets = (bounds * np.dtype(dtype).itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(dtype))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_binary(
    column: pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_utf8_bytes(column.combine_chunks())
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _build_frequency_requests(
    size: int, bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    running_hash = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            doc_ids, (hashes, counts) = batch["doc_id"][rows], shingle_hashes(
                texts, size
            )
            fingerprints = [
                xxhash.xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, np.cumsum(counts)[:-1])
            ]
            running_hash.update(
                b"".join(fingerprints) + np.asarray(doc_ids.fill_null(-1)).tobytes()
            )
            chunk_id = running_hash.intdigest() >> 1
            entries = np.sort(
                hashes >> (32 - bucket_bits) << _DOC_INDEX_BITS
                | lengths_to_segment_ids(counts).view(np.uint64)
            )
            tokens = (entries >> _DOC_INDEX_BITS).view(np.int64)
            doc_idx = (entries % CHUNK_ROWS).view(np.int64)
            starts = np.flatnonzero(is_run_start(tokens))
            tokens = tokens[starts]
            doc_counts = np.diff(starts, append=len(entries))
            bucket_starts = np.flatnonzero(is_run_start(tokens >> 32))
            bounds = np.concatenate([[0], bucket_starts, [len(tokens)]])
            shared_postings = doc_idx[np.repeat(doc_counts > 1, doc_counts)]
            is_header = np.arange(len(bucket_starts) + 1) == 0
            docs = to_struct_array(
                doc_id=doc_ids, n_shingles=counts, fingerprint=pa.array(fingerprints)
            )
            message = {
                "chunk": np.full(len(is_header), chunk_id),
                "bucket": np.append(
                    chunk_id % (1 << bucket_bits), tokens[bucket_starts] >> 32
                ).astype(np.int32),
                "tokens": _pack_binary(tokens, "<u4", bounds),
                "holders": _pack_binary(
                    np.where(doc_counts > 1, CHUNK_ROWS + doc_counts, doc_idx[starts]),
                    "<u2",
                    bounds,
                ),
                "messages": np.full(len(is_header), len(is_header)),
                "crowds": _pack_binary(
                    shared_postings,
                    "<u2",
                    lengths_to_offsets(is_header * len(shared_postings)),
                ),
                "docs": to_lists(is_header * len(texts), docs),
            }
            yield pa.record_batch(message)


def _decode_doc_counts(doc_refs: np.ndarray) -> np.ndarray:
    return np.maximum(doc_refs.astype(np.int64) - CHUNK_ROWS, 1)


def _count(requests: pa.Table) -> pa.Table:
    """Filter each request in a bucket to tokens found in multiple documents and attach their document frequencies."""
    (tokens, bounds), (doc_refs, _) = _unpack_binary(
        requests["tokens"], "<u4"
    ), _unpack_binary(requests["holders"], "<u2")
    codes = np.asarray(pa.array(tokens).dictionary_encode().indices)
    frequencies = np.bincount(codes, _decode_doc_counts(doc_refs))[codes]
    shared_idx = np.flatnonzero(frequencies > 1)
    bounds = np.searchsorted(shared_idx, bounds)
    response_columns = {
        "tokens": _pack_binary(tokens[shared_idx], "<u4", bounds),
        "holders": _pack_binary(doc_refs[shared_idx], "<u2", bounds),
        "frequencies": _pack_binary(frequencies[shared_idx], "<f4", bounds),
    }
    return pa.table(
        dict(zip(requests.column_names, requests.columns)) | response_columns
    )


def _select_prefixes(min_percent: int, responses: pa.Table) -> pa.Table:
    """Rank each document's shared tokens by frequency, after its unique tokens, and keep those within its prefix."""
    if len(responses) != responses["messages"][0].as_py():
        raise RuntimeError(
            "The documents came in another order when a task was retried; store them first"
        )
    responses = responses.sort_by("bucket")
    doc_ids, sizes, fingerprints = (
        pc.list_flatten(responses["docs"]).combine_chunks().flatten()
    )
    (tokens, bounds), (doc_refs, _) = _unpack_binary(
        responses["tokens"], "<u4"
    ), _unpack_binary(responses["holders"], "<u2")
    tokens = (
        np.repeat(np.asarray(responses["bucket"], np.int64) << 32, np.diff(bounds))
        | tokens
    )
    token_idx = lengths_to_segment_ids(_decode_doc_counts(doc_refs))
    doc_idx = doc_refs[token_idx]
    doc_idx[doc_idx >= CHUNK_ROWS] = _unpack_binary(responses["crowds"], "<u2")[0]

    sizes, shared_counts = np.asarray(sizes), np.bincount(doc_idx, minlength=len(sizes))
    prefix_lengths = np.clip(
        shared_counts - (min_percent * sizes + 99) // 100 + 1, 0, shared_counts
    )
    token_idx = token_idx[prefix_lengths[doc_idx] > 0]
    doc_idx = doc_idx[prefix_lengths[doc_idx] > 0]
    order = np.lexsort(
        [_unpack_binary(responses["frequencies"], "<f4")[0][token_idx], doc_idx]
    )
    tokens = tokens[token_idx[order]]
    doc_idx = doc_idx[order].astype(np.int64)
    prefix_idx = concat_ranges(
        lengths_to_offsets(shared_counts * (prefix_lengths > 0))[:-1], prefix_lengths
    )

    bin_counts = np.bincount(
        doc_idx * SUFFIX_RANGES + tokens % SUFFIX_RANGES,
        minlength=len(sizes) * SUFFIX_RANGES,
    )
    cumulative_counts = np.zeros((len(prefix_idx) + 1, SUFFIX_RANGES), np.int8)
    np.cumsum(
        tokens[prefix_idx, None] % SUFFIX_RANGES == np.arange(SUFFIX_RANGES),
        axis=0,
        dtype=np.int8,
        out=cumulative_counts[1:],
    )
    base_counts = (
        bin_counts.reshape(-1, SUFFIX_RANGES).astype(np.int8)
        + cumulative_counts[lengths_to_offsets(prefix_lengths)[:-1]]
    )
    suffixes = to_lists(
        np.full(len(prefix_idx), SUFFIX_RANGES),
        pa.array((base_counts[doc_idx[prefix_idx]] - cumulative_counts[1:]).ravel()),
    )
    prefix = to_struct_array(
        token=tokens[prefix_idx],
        position=concat_ranges(sizes - shared_counts, prefix_lengths),
        suffix=suffixes,
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "fingerprint": fingerprints,
            "prefix": to_lists(prefix_lengths, prefix),
        }
    )
