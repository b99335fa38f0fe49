"""Quality filters for repetition within a text, computed with a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array and form a longest-common-prefix (LCP) interval. The
deepest interval containing a suffix gives the longest repeat starting there, and repeats that cannot be extended to
the left are maximal. Every repeated passage, of any length, lies within a maximal repeat, so one suffix array replaces
a family of rules for fixed n-gram sizes.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_segment_ids,
)
from shelfrank.llm.words import Words, bytes_isin, apply_text_kernel, to_struct_array
from shelfrank.model.arrays import owners, to_lists

SYMBOLS = b"#*$%&|<>"
REPORT_TYPE = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, base_failed: boolean,
    kept: boolean, covered_fraction: double, longest_repeat: long, spans: array<struct<start: long, end: long>>
>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the repetition filter.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` of them in repeats of
    ``phrase_words`` or more. Repeats of ``passage_words`` or more, which are unlikely to occur by chance, may cover at
    most ``max_covered_fraction`` of the word characters. No repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def repetition_report(
    text: Column | str, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return each text's repetition metrics and filter result as a :data:`REPORT_TYPE` struct.

    Words are split on ASCII whitespace and compared exactly. All occurrences of a repeat count, including the first,
    and they may overlap. ``spans`` is the union of the repeated passages, as end-exclusive code point offsets.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. A null or empty text scores 0 on every metric
    and is rejected. Texts are evaluated independently, so duplicate rows get identical results. Memory usage is linear
    in the length of the longest text.
    """
    return apply_text_kernel(partial(_build_report, rules), text, REPORT_TYPE)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied.
    """
    count = len(symbols)
    suffix_array = np.arange(count)
    rank = np.empty(count, np.int64)
    slots = np.arange(count)
    keys, prefix_length = symbols, 1
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffix_array[slots[key_order]]
        is_group_start = is_run_start(keys[key_order])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * count + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix array entry and its predecessor.

    If dropping the first symbol of an adjacent pair gives another adjacent pair, its LCP is one less. Only the other,
    irreducible pairs are compared, which takes O(n log n) steps on any text (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    has_match = symbols == symbols[predecessors]
    has_match[suffix_array[0]] = False
    is_reducible = np.append(False, has_match[:-1] & (np.diff(predecessors) == 1))
    irreducible = np.flatnonzero(has_match & ~is_reducible)
    match_ends = np.arange(len(suffix_array))
    match_ends[irreducible] += _compute_match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _compute_match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffix pairs that share a first symbol. The stride grows as pairs are resolved."""
    lengths = np.ones(len(left), np.int64)
    active = np.arange(len(left))
    stride = 1
    while len(active):
        offsets = lengths[active] + np.arange(stride)[:, None]
        equal = symbols.take(left[active] + offsets, mode="clip") == symbols.take(
            right[active] + offsets, mode="clip"
        )
        match_counts = np.logical_and.accumulate(equal).sum(axis=0)
        lengths[active] += match_counts
        active = active[match_counts == stride]
        stride = min(2 * stride, len(symbols) // max(len(active), 1))
    return lengths


class _Repeats(NamedTuple):
    """Occurrences of maximal repeats as word ranges. Ranges never nest, so starts and ends are both sorted."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Repeats":
        # Give each text a disjoint alphabet and its own sentinel so that all texts can share one suffix array.
        alphabet_size = len(words.distinct) + 1
        symbols = lengths_to_segment_ids(words.counts + 1) * alphabet_size
        word_positions = np.arange(len(words.codes)) + words.owners()
        symbols[word_positions] += words.codes + 1
        suffix_array = build_suffix_array(symbols)
        lcp = build_lcp_array(symbols, suffix_array)
        interval_depth = np.empty_like(lcp)
        interval_depth[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
        lengths = interval_depth[word_positions]
        starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
        return cls(starts, starts + lengths[starts])

    def union(self, min_words: int) -> "_Repeats":
        """Return the ranges covered by repeats of at least ``min_words`` words, merging overlaps."""
        starts, ends = (bounds[self.ends - self.starts >= min_words] for bounds in self)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = starts[1:] >= ends[:-1]
        return _Repeats(starts[is_span_start], ends[np.roll(is_span_start, -1)])


def _build_report(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    text_ids = words.owners()
    repeats = _Repeats.of(words)
    phrases = repeats.union(rules.phrase_words)
    passages = repeats.union(rules.passage_words)

    def sum_by_text(spans: _Repeats, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_ids[spans.starts], weights, len(texts)).astype(np.int64)

    char_offsets = lengths_to_offsets(
        np.asarray(pc.utf8_length(words.distinct))[words.codes]
    )
    word_chars = np.diff(char_offsets[words.first])
    covered_chars = sum_by_text(
        passages, char_offsets[passages.ends] - char_offsets[passages.starts]
    )
    coverage = covered_chars / np.maximum(word_chars, 1)
    repeat_words = sum_by_text(phrases, phrases.ends - phrases.starts)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, text_ids[repeats.starts], repeats.ends - repeats.starts
    )
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_phrase_percent * words.counts
    )
    text_starts = words.bounds[text_ids[passages.starts]]
    starts, ends = words.code_points(
        text_starts,
        np.stack([words.starts[passages.starts], words.ends[passages.ends - 1]]),
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(bytes_isin(words.data, SYMBOLS)), words.bounds
            )
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (coverage <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat_words),
        covered_fraction=coverage,
        longest_repeat=longest_repeat,
        spans=to_lists(sum_by_text(passages), to_struct_array(start=starts, end=ends)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = np.asarray(pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines)))
    keys = np.sort(
        (
            owners(lines_by_text) * len(lines)
            + np.asarray(lines.dictionary_encode().indices)
        )[has_word]
    )
    return np.bincount(keys[~is_run_start(keys)] // len(lines), minlength=len(texts))
