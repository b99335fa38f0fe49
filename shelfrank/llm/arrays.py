"""NumPy helpers for sorted runs, hashes and small models, for use inside tasks."""

from collections.abc import Sequence

import numpy as np

# The multipliers of the SplitMix64 generator and of its finaliser.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
# So many hashes stay in the processor's cache from one step to the next.
_CACHE_BLOCK_ROWS = 1 << 14


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of these lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes.

    Sorting values is several times faster than sorting indices, so each index rides in the low bits of its hash. The
    rare hashes that differ only in those bits are put right afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    nearly = hashes[order]
    return (
        order
        if (nearly[1:] >= nearly[:-1]).all()
        else order[np.argsort(nearly, kind="stable")]
    )


def hash_rows(columns: Sequence[np.ndarray], count: int) -> np.ndarray:
    """A 64-bit hash of each of the ``count`` rows of unsigned columns. Their order matters; there may be none."""
    hashes, columns = np.full(count, _GOLDEN), [
        np.broadcast_to(column, count) for column in columns
    ]
    for start in range(0, count, _CACHE_BLOCK_ROWS):
        part = hashes[start : start + _CACHE_BLOCK_ROWS]
        for column in columns:
            part += column[start : start + _CACHE_BLOCK_ROWS]
            part ^= part >> 30
            part *= _MIX_A
            part ^= part >> 27
            part *= _MIX_B
            part ^= part >> 31
    return hashes


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Probabilities in proportion to the exponentials of ``scores``."""
    weights = np.exp(scores - scores.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)
