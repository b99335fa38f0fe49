"""PII detection and redaction using regex patterns and a skip-chain conditional random field (CRF).

Patterns detect email addresses, IP addresses, card numbers and international phone numbers. The CRF adds entities that
depend on context: names, account numbers, secrets, and numbers the patterns miss. Skip edges propagate evidence between
mentions of the same word, so a standalone surname is detected if it follows "Dr." elsewhere in the text.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import hash_rows, is_run_start, concat_ranges, argsort_hashes
from shelfrank.llm.fitting import sample_excerpts
from shelfrank.llm.pii_examples import NAME_PARTICLES, generate_synthetic_examples
from shelfrank.llm.pii_patterns import (
    PATTERN_KINDS,
    PATTERN_TRIGGERS,
    Span,
    find_pattern_spans,
)
from shelfrank.llm.skip_chain import Graph, SkipChainField
from shelfrank.llm.words import (
    Words,
    hash_strings,
    bytes_isin,
    look_up_bytes,
    apply_text_kernel,
    to_utf8_bytes,
)

LABELS = (None, *PATTERN_KINDS, "name", "account", "secret")
SPANS_TYPE = "array<struct<start: long, end: long, kind: string, by_pattern: boolean>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "by_pattern": pa.bool_(),
        }
    )
)
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
# These characters are part of a token when they appear between letters or digits.
_CONNECTORS = b".-_+@/"
# The gap between two tokens is encoded as a bitmask with one bit per group. The first three groups end a span.
_GAP_GROUPS = (b"\n", b".!?", b",;", b"=:", b"\"'", b"()")
_NEW_LINE, _ENDS_SPAN = 0b1, 0b111
# Orthographic token classes.
_LOWER, _MIXED, _TITLE, _CASELESS, _PARTICLE, _COMMON, _DIGITS = range(7)
# Number of leading feature templates that do not encode the identity of a neighbouring word.
_NUM_TOKEN_TEMPLATES = 8
# Punctuation used by caseless scripts, keyed by the ASCII character it is normalized to.
_UNICODE_PUNCTUATION = {
    ".": "。！？؟۔।॥",
    ",": "，、；،؛",
    ":": "：",
    '"': "「」『』《》",
    "(": "（）【】",
    " ": "\u3000",
}
# The CRF needs a few hundred bytes per token, so it uses smaller chunks than other text kernels.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class PiiSettings:
    """Training and inference settings for the PII tagger.

    Training uses ``max_examples`` excerpts of ``excerpt_chars`` characters and keeps features seen in at least
    ``min_texts`` of them. Inference covers every token of every text, with no limit on how many mentions of a word
    share evidence. A token is tagged if the probability of a PII kind is at least ``min_probability``.
    """

    max_examples: int = 1500
    excerpt_chars: int = 400
    min_texts: int = 4
    steps: int = 120
    min_probability: float = 0.85
    seed: int = 0


@dataclass(frozen=True)
class PiiTagger:
    """A trained PII tagger. Each text is tagged in full and independently, so duplicate rows get identical results.

    ``common`` holds the hashes of common words, which help locate the end of a name in text without capitalization.
    """

    field: SkipChainField
    common: np.ndarray
    min_probability: float

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans of a text as :data:`SPANS_TYPE`, sorted by start, then by kind in :data:`LABELS` order.

        Offsets are in code points and ends are exclusive. All pattern matches are included, so spans may overlap.
        Null or empty text has no spans.
        """
        return apply_text_kernel(
            lambda texts: pa.array(self.find(texts), _SPANS_ARROW_TYPE),
            text,
            SPANS_TYPE,
            _CHUNK_BYTES,
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""
        return F.concat(
            apply_text_kernel(self._redact, text, "string", _CHUNK_BYTES),
            F.substring(text, 1, 0),
        )

    def find(self, texts: pa.Array) -> list[list[tuple[int, int, str, bool]]]:
        """Return the PII spans of each text. ``texts`` must not contain nulls."""
        tokens = _Tokens(texts)
        marginals = self.field.marginals(tokens.graph(self.common))
        labels = marginals.argmax(axis=0) * (
            marginals.max(axis=0) >= self.min_probability
        )
        spans_by_text = [[] for _ in range(len(texts))]
        for spans, by_pattern in (
            (tokens.matches, True),
            (tokens.spans(labels), False),
        ):
            for text_idx, span in spans:
                spans_by_text[text_idx].append((*span, by_pattern))
        return [
            sorted(spans, key=lambda span: (span[0], LABELS.index(span[2]), span[1]))
            for spans in spans_by_text
        ]

    def _redact(self, texts: pa.Array) -> pa.Array:
        spans_by_text, replacements = self.find(texts), []
        for text, spans in (
            (text.as_py(), spans) for text, spans in zip(texts, spans_by_text) if spans
        ):
            parts, cursor = [], 0
            for start, end, kind, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            replacements.append("".join(parts) + text[cursor:])
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, spans_by_text)),
            pa.array(replacements, texts.type),
        )


def fit_pii_tagger(
    docs: DataFrame, settings: PiiSettings = PiiSettings(), *, text: str = "text"
) -> PiiTagger:
    """Train a tagger on a bounded corpus sample injected with synthetic PII. The corpus may be empty."""
    excerpts = sample_excerpts(
        docs, text, settings.max_examples, settings.excerpt_chars
    )["excerpt"]
    return train_pii_tagger(
        generate_synthetic_examples(
            excerpts.to_pylist(), settings.max_examples, settings.seed
        ),
        settings,
    )


def train_pii_tagger(
    examples: Iterable[tuple[str, Sequence[Span]]],
    settings: PiiSettings = PiiSettings(),
) -> PiiTagger:
    """Train a tagger on annotated texts. Every span's kind must be in :data:`LABELS`."""
    texts, annotations = zip(*examples)
    tokens = _Tokens(pa.array(texts))
    labels = tokens.labels(
        [
            (text_idx, span)
            for text_idx, spans in enumerate(annotations)
            for span in spans
        ]
    )
    common_hashes = _filter_by_doc_frequency(
        tokens.hashes[None, labels == 0], tokens.owner[labels == 0], settings.min_texts
    )
    graph = tokens.graph(common_hashes)
    # Keep only the context features that occur mostly on PII tokens. The rest would cause overfitting.
    token_features = _filter_by_doc_frequency(
        graph.features[:_NUM_TOKEN_TEMPLATES], tokens.owner, settings.min_texts
    )
    context_features = _filter_by_doc_frequency(
        graph.features[_NUM_TOKEN_TEMPLATES:, labels > 0],
        tokens.owner[labels > 0],
        settings.min_texts,
    )
    feature_idx = np.asarray(
        pc.index_in(graph.features.ravel(), pa.array(context_features)).fill_null(
            len(context_features)
        )
    )
    votes = np.bincount(
        feature_idx,
        np.tile(np.where(labels > 0, 1, -1), len(graph.features)),
        len(context_features) + 1,
    )
    selected_features = np.union1d(token_features, context_features[votes[:-1] > 0])
    crf = SkipChainField.fit(
        graph, labels, len(LABELS), selected_features, steps=settings.steps
    )
    return PiiTagger(crf, common_hashes, settings.min_probability)


def _filter_by_doc_frequency(
    hashes: np.ndarray, text_idx: np.ndarray, min_texts: int
) -> np.ndarray:
    """Return the sorted distinct values of ``hashes[row, token]`` that occur in at least ``min_texts`` texts."""
    occurrences = pa.table(
        {"hash": hashes.ravel(), "text": np.tile(text_idx, len(hashes))}
    )
    doc_frequencies = occurrences.group_by("hash").aggregate(
        [("text", "count_distinct")]
    )
    return np.sort(
        doc_frequencies.filter(pc.field("text_count_distinct") >= min_texts)["hash"]
    )


def _find_unicode_punctuation(data: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the byte positions and ASCII replacement byte for each mark in :data:`_UNICODE_PUNCTUATION`."""
    lead_positions = np.flatnonzero(data >= 0xD8)
    for ascii_char, marks in (
        _UNICODE_PUNCTUATION.items() if len(lead_positions) else ()
    ):
        for mark in map(str.encode, marks):
            starts = lead_positions
            for offset, byte in enumerate(mark):
                starts = starts[data[starts + offset] == byte]
            yield starts[:, None] + np.arange(len(mark)), ord(ascii_char)


def _is_separator(data: np.ndarray) -> np.ndarray:
    in_token = bytes_isin(data, _ALPHANUMERIC)
    # UTF-8 sequences with these lead bytes encode punctuation and symbols.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = (
            False
        )
    for positions, _ in _find_unicode_punctuation(data):
        in_token[positions] = False
    in_token[1:-1] |= bytes_isin(data[1:-1], _CONNECTORS) & in_token[:-2] & in_token[2:]
    return ~in_token


def _compute_group_bitmasks(
    data: np.ndarray, groups: Sequence[bytes], starts: np.ndarray
) -> np.ndarray:
    """Return a bitmask of the byte groups present in each segment of ``data`` delimited by ``starts``."""
    lookup_table = bytes(
        sum(1 << bit for bit, group in enumerate(groups) if byte in group)
        for byte in range(256)
    )
    return np.bitwise_or.reduceat(look_up_bytes(data, lookup_table), starts)


class _Tokens:
    """A tokenized batch with one CRF node per token, plus each token's text index and the pattern ``matches``."""

    def __init__(self, texts: pa.Array) -> None:
        newline = pa.scalar("\n", texts.type)
        empty_string = pa.scalar("", texts.type)
        self._words = words = Words.of(
            pc.binary_join_element_wise(texts, newline, empty_string), _is_separator
        )
        self.owner = words.owners()
        gap_bytes = words.data * ~words.inside
        for positions, ascii_byte in _find_unicode_punctuation(words.data):
            gap_bytes[positions] = ascii_byte
        self._gaps = np.append(
            np.uint8(0), _compute_group_bitmasks(gap_bytes, _GAP_GROUPS, words.ends)
        )
        self._gaps[words.first] = _NEW_LINE
        candidates = np.flatnonzero(
            _compute_group_bitmasks(words.data, [PATTERN_TRIGGERS], words.bounds[:-1])
        ).tolist()
        self.matches = [
            (text_idx, span)
            for text_idx in candidates
            for span in find_pattern_spans(texts[text_idx].as_py())
        ]

        lowercased, (data, bounds) = pc.utf8_lower(words.distinct), to_utf8_bytes(
            words.distinct
        )
        char_flags = _compute_group_bitmasks(
            data, [string.digits.encode(), b".", b"-", b"_+@/"], bounds[:-1]
        )
        has_digit = char_flags & 1 > 0
        has_capital = np.asarray(pc.not_equal(lowercased, words.distinct))
        is_caseless = (
            ~has_capital & ~has_digit & ~np.asarray(pc.utf8_is_lower(words.distinct))
        )
        is_title = has_capital & np.asarray(pc.utf8_is_title(words.distinct))
        is_particle = np.asarray(
            pc.is_in(
                words.distinct,
                pa.array(" ".join(NAME_PARTICLES).split(), words.distinct.type),
            )
        )
        casing = np.select(
            [is_title, has_capital, is_caseless, is_particle],
            [_TITLE, _MIXED, _CASELESS, _PARTICLE],
        )
        hashes = hash_strings(lowercased)
        punctuated_idx = np.flatnonzero(char_flags > 1)
        hashes[punctuated_idx] = hash_strings(
            pc.replace_substring_regex(
                lowercased.take(punctuated_idx), "[[:punct:]]", ""
            )
        )
        self.hashes = hashes[words.codes]
        self._classes = np.where(has_digit, _DIGITS, casing).astype(np.uint64)
        self._shapes = (
            char_flags + 16 * casing + 128 * has_digit * np.minimum(np.diff(bounds), 20)
        ).astype(np.uint64)
        # Also match each token in isolation, because an adjacent number can break the match in the full text.
        token_kinds = np.zeros(len(lowercased), np.uint8)
        for code in np.flatnonzero(has_digit):
            for span in find_pattern_spans(words.distinct[code].as_py()):
                token_kinds[code] = LABELS.index(span.kind)
        self._kinds = np.maximum(self.labels(self.matches), token_kinds[words.codes])

    def labels(
        self, spans: Sequence[tuple[int, Span]], *, wholly: bool = False
    ) -> np.ndarray:
        """Label each token from a span that overlaps it (or fully contains it, if ``wholly``), defaulting to 0."""
        words = self._words
        rows = [
            (text_idx, start, end, LABELS.index(kind))
            for text_idx, (start, end, kind) in spans
        ]
        text_idx, starts, ends, kinds = np.array(rows, np.int64).reshape(-1, 4).T
        starts, ends = words.byte_offsets(text_idx, np.stack([starts, ends]))
        first = (
            np.searchsorted(words.starts, starts)
            if wholly
            else np.searchsorted(words.ends, starts, "right")
        )
        last = (
            np.searchsorted(words.ends, ends, "right")
            if wholly
            else np.searchsorted(words.starts, ends)
        )
        labels = np.zeros(len(words.codes), np.uint8)
        counts = np.maximum(last - first, 0)
        labels[concat_ranges(first, counts)] = np.repeat(kinds, counts)
        return labels

    def graph(self, common_hashes: np.ndarray) -> Graph:
        """Build the CRF graph: chain edges link adjacent tokens, and skip edges link a text's matching tokens to a hub.

        Tokens match if they are equal ignoring case and punctuation, such as ``555-0199`` and ``555.0199``. Consecutive
        repeats of a word get no chain edge, because a long run could reinforce an arbitrary label. Chain edges are
        typed, because a name is more likely to continue into a capitalized word or through a particle than into
        ordinary text. A particle such as ``de`` takes its label from the adjacent name rather than from a hub, since
        its other mentions are ordinary words.
        """
        words, num_tokens = self._words, len(self.owner)
        position = concat_ranges(0, words.counts)
        text_length = words.counts[self.owner]

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            return np.roll(values, -offset) * (
                position >= -offset if offset < 0 else position + offset < text_length
            )

        word = self.hashes
        shape = self._shapes[words.codes]
        token_class = self._classes[words.codes]
        token_class[
            np.asarray(pc.is_in(word, pa.array(common_hashes)))
            & ((token_class == _LOWER) | (token_class == _CASELESS))
        ] = _COMMON
        prev_word, prev2_word, next_word = (
            shift(word, offset) for offset in (-1, -2, 1)
        )
        gap_before = self._gaps[:-1]
        gap_after = self._gaps[1:]
        prev_class = shift(token_class, -1)
        is_continuation = (
            (token_class == prev_class)
            | (token_class == _PARTICLE)
            | (prev_class == _PARTICLE)
        ) & (token_class != _COMMON)
        templates = [
            [self._kinds],
            [word],
            [shape],
            [token_class, (word == prev_word) | (word == next_word)],
            [shape, gap_before, shift(shape, -1)],
            [shape, gap_after, shift(shape, 1)],
            [token_class, prev_class, gap_before & _ENDS_SPAN > 0],
            [token_class, shift(token_class, 1), gap_after & _ENDS_SPAN > 0],
            [token_class, prev_word],
            [token_class, prev_word, gap_before],
            [token_class, prev_word, prev2_word],
            [token_class, prev_class, prev2_word, gap_before],
            [prev_word, gap_before],
            [prev_word, prev2_word, gap_before],
            [
                prev2_word,
                shift(word, -3),
                is_continuation & (gap_before & _ENDS_SPAN == 0),
            ],
            [prev2_word, shift(word, -3), gap_before, is_continuation],
            [prev2_word, gap_before, is_continuation],
        ]
        features = np.stack(
            [
                hash_rows([*parts, np.uint64(i)], num_tokens)
                for i, parts in enumerate(templates)
            ]
        )

        adjacent = np.flatnonzero(
            (gap_after[:-1] & _ENDS_SPAN == 0) & is_run_start(word)[1:]
        )
        left = token_class[adjacent]
        right = token_class[adjacent + 1]
        is_same_class = left == right
        is_uncapitalized = (left == _LOWER) | (left == _CASELESS)
        edge_conditions = [
            left == _PARTICLE,
            (left == _TITLE) & (right == _PARTICLE),
            is_same_class & is_uncapitalized,
            is_same_class,
        ]
        edge_types = np.select(edge_conditions, range(1, len(edge_conditions) + 1)) * (
            (left != _COMMON) & (right != _COMMON)
        )
        chain_edges = [
            adjacent[edge_types == edge_type] + np.arange(2)[:, None]
            for edge_type in range(len(edge_conditions) + 1)
        ]
        mention_keys = hash_rows([word, self.owner.view(np.uint64)], num_tokens)
        order = argsort_hashes(mention_keys)
        order = order[token_class[order] != _PARTICLE]
        is_hub = is_run_start(mention_keys[order])
        hubs = order[is_hub][np.cumsum(is_hub) - 1]
        return Graph(
            features, (*chain_edges, np.stack([hubs[~is_hub], order[~is_hub]]))
        )

    def spans(self, node_labels: np.ndarray) -> list[tuple[int, Span]]:
        """Merge runs of same-label tokens into ``(text index, span)`` pairs, skipping tokens inside pattern matches."""
        tokens = np.flatnonzero(
            (node_labels > 0) & (self.labels(self.matches, wholly=True) == 0)
        )
        words, labels = self._words, node_labels[tokens]
        is_span_start = (
            is_run_start(labels)
            | is_run_start(tokens - np.arange(len(tokens)))
            | (self._gaps[tokens] & _ENDS_SPAN > 0)
        )
        text_idx = self.owner[tokens[is_span_start]]
        byte_offsets = [
            words.starts[tokens[is_span_start]],
            words.ends[tokens[np.roll(is_span_start, -1)]],
        ]
        starts, ends = words.code_points(
            words.bounds[text_idx], np.stack(byte_offsets)
        ).tolist()
        return list(
            zip(
                text_idx.tolist(),
                map(
                    Span,
                    starts,
                    ends,
                    (LABELS[label] for label in labels[is_span_start]),
                ),
            )
        )
