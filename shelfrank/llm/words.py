"""Vectorised word tokenisation, and helpers for applying a kernel to texts in chunks of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. The input must not contain nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of :func:`to_utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def look_up_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return ``table[byte]`` for each byte in ``data``."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in ``values``."""
    return look_up_bytes(data, bytes(byte in values for byte in range(256))).view(bool)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.large_binary()))),
        np.uint64,
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Text ``t`` spans the bytes ``data[bounds[t]:bounds[t + 1]]`` and the words ``first[t]:first[t + 1]``. Word ``w``
    spans the bytes ``starts[w]:ends[w]`` and equals ``distinct[codes[w]]``. ``inside`` is true for bytes within a word.
    """

    data: np.ndarray
    inside: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space,
    ) -> "Words":
        """Split ``texts`` on the bytes matched by ``is_delimiter``. The input must not contain nulls."""
        data, offsets = to_utf8_bytes(texts)
        in_word = ~is_delimiter(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = from_utf8_bytes(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        codes = np.asarray(words.indices, np.int64)
        return cls(
            data,
            in_word,
            offsets,
            np.searchsorted(starts, offsets),
            starts,
            ends,
            codes,
            words.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    def code_points(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in each byte range."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return (
            ends
            - starts
            - (
                np.searchsorted(continuations, ends)
                - np.searchsorted(continuations, starts)
            )
        )

    def byte_offsets(
        self, text_ids: np.ndarray, char_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert code point offsets within the given texts to byte offsets into ``data``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.bounds[text_ids]
        global_offsets = (
            text_starts - np.searchsorted(continuations, text_starts) + char_offsets
        )
        return global_offsets + np.searchsorted(
            continuations - np.arange(len(continuations)), global_offsets, "right"
        )


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, chunk)`` pairs of consecutive texts, replacing nulls with empty strings.

    Texts are never split, so a chunk can exceed ``max_bytes``, but only if it holds a single text.
    """
    texts = texts.fill_null("")
    _, offsets = to_utf8_bytes(texts)
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + CHUNK_ROWS)
        yield slice(start, end), texts[start:end]
        start = end


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, chunked by :func:`iter_chunks`, returning one value per text."""

    @F.arrow_udf(result_type)
    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, chunk in iter_chunks(texts, max_bytes):
                yield kernel(chunk)

    return in_chunks(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
