"""Language identification with a byte-level convolutional network.

Filters of several widths are applied to a window of lowercased UTF-8 bytes, followed by max pooling and a softmax
layer. Each text is split into overlapping windows, whose predictions are averaged, weighted by window length.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    softmax,
)
from shelfrank.llm.fitting import Adam, sample_excerpts
from shelfrank.llm.words import apply_text_kernel, to_struct_array, to_utf8_bytes

UNDETERMINED = "und"

_SPACE = 0x20
# Windows per inference batch, sized so that the activations fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    Training uses at most ``max_examples`` labeled texts, split evenly across languages, and ``excerpt_chars``
    characters of each. These limits apply only to training: prediction reads every byte of every text.
    """

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    window_bytes: int = 128
    max_examples: int = 8000
    excerpt_chars: int = 512
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification network.

    ``filters[tap, byte, filter]`` is a convolution kernel over one-hot bytes. Taps beyond a filter's width are 0.
    """

    languages: tuple[str, ...]
    window_bytes: int
    filters: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely language ``lang`` of the whole text and its probability ``score``.

        Null texts and texts without letters get ``und`` and 0, as does every text if the training set was empty.
        Ties go to the first language in code point order. Each row is scored independently.
        """
        return apply_text_kernel(
            self._identify, text, "struct<lang: string, score: double>"
        )

    def accepts(
        self,
        text: Column | str,
        min_score: float = 0.5,
        languages: tuple[str, ...] | None = None,
    ) -> Column:
        """Return whether a text is in one of ``languages`` (default: any trained one) with at least ``min_score``."""
        prediction = self.identify(text)
        allowed = [
            name
            for name in (self.languages if languages is None else languages)
            if name != UNDETERMINED
        ]
        return prediction["lang"].isin(allowed) & (prediction["score"] >= min_score)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        extractor = _WindowExtractor(texts, self.window_bytes)
        stride = self.window_bytes - len(self.filters) + 1
        window_counts = extractor.lengths // stride + 1
        text_indices = lengths_to_segment_ids(window_counts)
        starts = concat_ranges(0, window_counts) * stride - 1
        valid_lengths = np.minimum(
            extractor.lengths[text_indices] - starts, self.window_bytes
        )
        weighted_probs = np.empty((len(text_indices), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            pooled = self._pool(
                extractor.cut(text_indices[batch], starts[batch], valid_lengths[batch])
            )
            weighted_probs[batch] = self.classify(pooled) * valid_lengths[batch, None]
        totals = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return to_struct_array(
            lang=pc.if_else(
                has_letter,
                pa.array(self.languages).take(totals.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(
                has_letter, (totals.max(axis=1) / totals.sum(axis=1)).round(9), 0.0
            ),
        )

    def convolve(self, windows: np.ndarray) -> np.ndarray:
        """Compute the activations ``[position, window, filter]`` for the bytes ``windows[position, window]``."""
        n_positions = len(windows) - len(self.filters) + 1
        return sum(
            table.take(windows[tap : tap + n_positions], axis=0)
            for tap, table in enumerate(self.filters)
        )

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Compute language probabilities from each window's max-pooled activations."""
        return softmax(np.maximum(pooled, 0) @ self.weights + self.biases)

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Summed activations of each pair of taps, precomputed for every byte pair to halve the lookups."""
        tap_pairs = zip(self.filters[::2], self.filters[1::2], strict=True)
        return [
            (left[:, None] + right).reshape(1 << 16, -1) for left, right in tap_pairs
        ]

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Max-pool :meth:`convolve` over positions without materializing all the activations."""
        byte_pairs = windows[:-1].astype(np.intp) << 8 | windows[1:]
        first_table, *other_tables = self._pair_tables
        pooled = np.zeros((windows.shape[1], first_table.shape[1]), first_table.dtype)
        for position in range(len(windows) - len(self.filters) + 1):
            activations = first_table.take(byte_pairs[position], axis=0)
            for i, table in enumerate(other_tables, 1):
                activations += table.take(byte_pairs[position + 2 * i], axis=0)
            np.maximum(pooled, activations, out=pooled)
        return pooled


class _WindowExtractor:
    """Extracts fixed-length windows from lowercased texts, treating each text as space-padded on both sides."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        data, self._bounds = to_utf8_bytes(pc.utf8_lower(texts))
        self._views = sliding_window_view(np.pad(data, (1, size)), size)
        self.lengths = np.diff(self._bounds)

    def cut(
        self, text_indices: np.ndarray, starts: np.ndarray, valid_lengths: np.ndarray
    ) -> np.ndarray:
        """Extract ``valid_lengths`` bytes from each start (>= -1) into a space-padded ``[position, window]`` array."""
        windows = self._views[self._bounds[text_indices] + starts + 1]
        windows[np.arange(windows.shape[1]) >= valid_lengths[:, None]] = _SPACE
        windows[starts < 0, 0] = _SPACE
        return np.ascontiguousarray(windows.T)


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    *,
    text: str = "text",
    label: str = "lang"
) -> LanguageModel:
    """Train on a bounded, deduplicated sample of the rows that have both a label and a text."""
    sample = sample_excerpts(
        docs, text, settings.max_examples, settings.excerpt_chars, label
    )
    languages, labels = np.unique(np.asarray(sample["label"]), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    n_taps = widths.max() + widths.max() % 2
    tap_mask = (np.arange(n_taps)[:, None] < widths)[:, None, :]
    model = LanguageModel(
        tuple(languages),
        settings.window_bytes,
        filters=(rng.normal(0, 0.1, (n_taps, 256, len(widths))) * tap_mask).astype(
            np.float32
        ),
        weights=rng.normal(0, 0.1, (len(widths), len(languages))),
        biases=np.zeros(len(languages)),
    )
    extractor = _WindowExtractor(
        sample["excerpt"].combine_chunks(), settings.window_bytes
    )
    optimizer = Adam(
        [model.filters, model.weights, model.biases],
        settings.learning_rate,
        settings.steps,
    )
    for _ in range(settings.steps if len(labels) else 0):
        # Train on windows of all lengths so the model also handles short texts and the ends of long ones.
        rows = rng.integers(len(labels), size=settings.batch_size)
        target_lengths = np.minimum(
            settings.window_bytes ** rng.uniform(0.4, 1.3, len(rows)),
            settings.window_bytes,
        )
        valid_lengths = np.minimum(
            target_lengths.astype(int), extractor.lengths[rows] + 1
        )
        windows = extractor.cut(
            rows,
            rng.integers(-1, extractor.lengths[rows] - valid_lengths + 1),
            valid_lengths,
        )
        grad_filters, *other_grads = _compute_gradients(model, windows, labels[rows])
        optimizer.step([grad_filters * tap_mask, *other_grads])
    return model


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss with respect to the filters, weights and biases."""
    activations = model.convolve(windows)
    rows = np.arange(len(labels))
    max_positions = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    grad_logits = model.classify(pooled)
    grad_logits[rows, labels] -= 1
    grad_logits /= len(labels)
    grad_pooled = grad_logits @ model.weights.T * (pooled > 0)
    grad_filters = np.zeros(model.filters.shape)
    for tap, grad_tap in enumerate(grad_filters):
        np.add.at(
            grad_tap,
            (windows[max_positions + tap, rows[:, None]], np.arange(pooled.shape[1])),
            grad_pooled,
        )
    return [
        grad_filters,
        np.maximum(pooled, 0).T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
