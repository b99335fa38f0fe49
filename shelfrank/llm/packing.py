"""Pack documents into training sequences in input order, choosing cut points by dynamic programming.

Each input partition is treated as one token stream. A sequence may end at a document boundary at no cost, or at a
sentence boundary with a penalty. Padding plus penalties is minimized in linear time: the best predecessor of a cut is a
sliding-window minimum, maintained with a monotonic queue. There is no shuffle, so the input order is preserved.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm.arrays import concat_ranges
from shelfrank.llm.encoding import Encoder, broadcast_tokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Sentence terminators that need trailing whitespace, closing marks that may follow them, and unconditional terminators.
_STOPS = tuple(".!?…")
_CLOSERS = "\"')]»”’"
_BREAKS = tuple("\n。！？")


@dataclass(frozen=True)
class PackingSettings:
    """Packing parameters. Sequences hold at most ``max_tokens``, and ``end_id`` is appended to every document.

    Penalties are measured in padding tokens: ``sentence_penalty`` for splitting a document at a sentence boundary, and
    ``forced_penalty`` for splitting mid-sentence. Mid-sentence cuts are considered only every ``forced_cut_every``
    tokens of a longer sentence, which also bounds the padding. Each task packs about ``horizon_tokens`` at a time to
    bound memory use; the last sequence of each batch is carried over and repacked with the next.
    """

    max_tokens: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    forced_penalty: int = 96
    forced_cut_every: int = 128
    horizon_tokens: int = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one :data:`PIECE_SCHEMA` row per document piece.

    ``start`` is the piece's token offset in the document and ``offset`` is its offset in the sequence. ``ids`` holds
    the token ids as little-endian uint32. Every token belongs to exactly one piece. Sequence ids increase in input
    order, with gaps between partitions. Null or empty text yields only the end id. Rows with null or duplicate ids are
    still packed, and empty input yields no pieces. Ties are broken in favor of later cuts.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    detector = SentenceBoundaryDetector(
        Tokenizer.from_str(definition.value), settings.end_id
    )
    texts = docs.select(F.col(doc_id).cast("long"), text)
    return texts.mapInArrow(
        partial(_pack_partition, definition, detector, settings), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings(), pad_id: int = 0
) -> DataFrame:
    """Build training rows with ``sequence_id``, ``n_tokens``, ``ids``, and the pieces' ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``max_tokens`` with ``pad_id``, unless ``n_tokens`` is a power of two. A sequence has at most
    ``max_tokens`` pieces, which bounds the group size. Other columns are ignored, and empty input yields no sequences.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(settings.max_tokens)
        .cast("int")
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_bytes, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_tokens: int
) -> list[int]:
    """Select minimum-cost cuts from ascending ``positions``, at most ``max_tokens`` apart and including both endpoints.

    A sequence costs its padding up to ``max_tokens`` plus the penalty at its end position. The total token count is
    constant, so charging the full ``max_tokens`` per sequence gives an equivalent objective.
    """
    backpointers = [0]
    queue = deque([(0, positions[0], 0)])
    for index, (position, penalty) in enumerate(zip(positions[1:], penalties[1:]), 1):
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        cost, _, predecessor = queue[0]
        cost += max_tokens + penalty
        backpointers.append(predecessor)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return [positions[index] for index in reversed(path)]


class SentenceBoundaryDetector:
    """Detects sentence boundaries from token ids alone, using lookup tables built from the decoded vocabulary."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        vocab = [
            tokenizer.decode([token_id])
            for token_id in range(max(tokenizer.get_vocab_size(), end_id + 1))
        ]
        self._stops = np.array(
            [token.rstrip(_CLOSERS).endswith(_STOPS) for token in vocab]
        )
        self._breaks = np.array([token.endswith(_BREAKS) for token in vocab])
        self._spaced = np.array([token.startswith(" ") for token in vocab])

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return the token offsets where one sentence or line ends and another begins."""
        candidates = np.flatnonzero((self._stops | self._breaks)[ids[:-1]])
        return (
            candidates[
                self._breaks[ids[candidates]] | self._spaced[ids[candidates + 1]]
            ]
            + 1
        )


class _TokenBuffer:
    """Buffers a partition's tokens until they are packed. The first document may already be partially emitted."""

    def __init__(
        self,
        sentences: SentenceBoundaryDetector,
        settings: PackingSettings,
        first_sequence_id: int,
    ) -> None:
        self._sentences = sentences
        self._settings = settings
        self._next_sequence = first_sequence_id
        self._ids: list[np.ndarray] = []
        self._doc_ids: list[pa.Array] = []
        self._doc_tokens: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents to the buffer, terminating each with the end id."""
        self._ids.append(np.insert(ids, np.cumsum(lengths), self._settings.end_id))
        self._doc_ids.append(doc_ids)
        self._doc_tokens.append(lengths + 1)
        self.waiting += len(self._ids[-1])

    def take_pieces(self, *, is_last: bool) -> pa.RecordBatch:
        """Pack the buffered tokens and return their pieces. The final sequence stays buffered unless ``is_last``."""
        ids = np.concatenate(self._ids, dtype="<u4")
        doc_tokens = np.concatenate(self._doc_tokens)
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_ends = np.cumsum(doc_tokens) - (doc_tokens.sum() - len(ids))
        cuts = np.array(self._plan(ids, doc_ends)[: None if is_last else -1])
        boundaries = np.union1d(cuts, doc_ends[doc_ends < cuts[-1]])
        starts = boundaries[:-1]
        doc_idx = np.searchsorted(doc_ends, starts, "right")
        seq_idx = np.searchsorted(cuts, starts, "right") - 1
        buffers = [
            None,
            pa.py_buffer((4 * boundaries).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        pieces = {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - (doc_ends - doc_tokens)[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": self._next_sequence + seq_idx,
            "offset": starts - cuts[seq_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
        n_packed = np.searchsorted(doc_ends, cuts[-1], "right")
        self._ids, self._doc_ids, self._doc_tokens = (
            [ids[cuts[-1] :]],
            [doc_ids[n_packed:]],
            [doc_tokens[n_packed:]],
        )
        self._next_sequence += len(cuts) - 1
        self.waiting -= cuts[-1]
        return pa.record_batch(pieces)

    def _plan(self, ids: np.ndarray, doc_ends: np.ndarray) -> list[int]:
        settings = self._settings
        penalties = np.full(len(ids) + 1, -1, np.int32)
        penalties[self._sentences.positions(ids)] = settings.sentence_penalty
        penalties[0] = penalties[doc_ends] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        step = min(settings.forced_cut_every, settings.max_tokens)
        n_forced = (np.diff(boundaries) - 1) // step
        penalties[
            np.repeat(boundaries[:-1], n_forced) + step * concat_ranges(1, n_forced)
        ] = settings.forced_penalty
        positions = np.flatnonzero(penalties >= 0)
        return find_optimal_cuts(
            positions.tolist(), penalties[positions].tolist(), settings.max_tokens
        )


def _pack_partition(
    definition: Broadcast,
    sentences: SentenceBoundaryDetector,
    settings: PackingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    buffer = _TokenBuffer(sentences, settings, TaskContext.get().partitionId() << 32)
    for batch in batches:
        doc_ids, texts = batch.columns
        for rows, ids, lengths in encoder.encode(texts):
            buffer.add(doc_ids[rows], ids, lengths)
            if buffer.waiting >= settings.horizon_tokens:
                yield buffer.take_pieces(is_last=False)
    if buffer.waiting:
        yield buffer.take_pieces(is_last=True)
