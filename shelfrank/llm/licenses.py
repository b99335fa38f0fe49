"""License notice detection using a paragraph classifier and template matching.

Multinomial logistic regression on binary unigram and bigram features labels each paragraph as a license family, an
unknown license or ordinary prose. Probabilities are calibrated on held-out examples. A family is reported only if both
its probability and its template similarity meet their thresholds; otherwise the license is ``unknown``.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfrank.llm.arrays import is_run_start, softmax
from shelfrank.llm.fitting import Adam, sample_excerpts
from shelfrank.llm.license_texts import FAMILIES, UNLISTED_FAMILY
from shelfrank.llm.words import Words, bytes_isin, apply_text_kernel, to_struct_array
from shelfrank.model.arrays import to_lists

CLASSES = ("none", "unknown", *FAMILIES)
NOTICES_TYPE = "array<struct<family: string, start: long, end: long, probability: double, similarity: double>>"

_NONE, _UNKNOWN = 0, 1
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
# Sampled lines matching this pattern may be license notices, so they are excluded from the negative examples.
_LEGAL_TERMS_PATTERN = "(?i)licen[cs]e|copyright|rights reserved|public domain|permission|redistribut|proprietary"


@dataclass(frozen=True)
class LicenseSettings:
    """Training parameters and detection thresholds for the license classifier.

    Negative examples come from at most ``max_examples`` excerpts of ``excerpt_chars``; inference reads the full text.
    Reporting a family requires ``min_probability``, and ``min_similarity`` to one of its templates.
    """

    max_examples: int = 1000
    excerpt_chars: int = 1000
    examples_per_class: int = 150
    steps: int = 150
    min_probability: float = 0.5
    min_similarity: float = 0.6
    seed: int = 0


class _Paragraphs(NamedTuple):
    """Tokenized paragraphs and their features.

    Paragraph ``p`` spans words ``first[p]:first[p + 1]``. ``rows`` and ``features`` form a sparse binary COO matrix.
    """

    words: Words
    first: np.ndarray
    rows: np.ndarray
    features: np.ndarray

    def times(
        self, matrix: np.ndarray, row_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature. Rows excluded by ``row_mask`` are left as 0."""
        entries = slice(None) if row_mask is None else row_mask[self.rows]
        rows = self.rows[entries]
        product = np.zeros((len(self.first) - 1, matrix.shape[1]), matrix.dtype)
        starts = np.flatnonzero(is_run_start(rows))
        product[rows[starts]] = np.add.reduceat(
            matrix.T.take(self.features[entries], axis=1), starts, axis=1
        ).T
        return product


class _NgramVectorizer:
    """Binary vectorizer over the templates' unigrams, followed by their bigrams. Other n-grams would have no weight."""

    def __init__(self, templates: Sequence[str]) -> None:
        words = self._split(pa.array(templates))
        self._vocabulary = pc.unique(self._folded(words))
        self.word_count = len(self._vocabulary)
        ids = self._word_ids(words)
        same_template = np.diff(words.owners()) == 0
        bigrams = np.unique(np.stack([ids[:-1], ids[1:]])[:, same_template], axis=1)
        self._pair_ids = np.full((self.word_count, self.word_count), -1, np.int32)
        self._pair_ids[bigrams[0], bigrams[1]] = self.word_count + np.arange(
            bigrams.shape[1]
        )
        self.count = self.word_count + bigrams.shape[1]

    def paragraphs(self, texts: pa.Array) -> _Paragraphs:
        """Split texts into paragraphs and extract their features.

        Each line starts a new paragraph unless it directly follows another line and begins with a lowercase letter.
        """
        words = self._split(texts)
        is_start = np.zeros(len(words.codes) + 1, bool)
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        line_starts = line_starts[line_starts < len(words.codes)]
        is_wrapped = bytes_isin(
            words.data[words.starts[line_starts]], string.ascii_lowercase.encode()
        )
        is_start[line_starts[~(is_wrapped & is_run_start(line_starts))]] = is_start[
            words.first
        ] = True
        ids = self._word_ids(words)
        in_vocab = np.flatnonzero(ids >= 0)
        row = (np.cumsum(is_start) - 1)[in_vocab]
        ids = ids[in_vocab]
        bigrams = np.where(
            (np.diff(in_vocab) == 1) & (np.diff(row) == 0),
            self._pair_ids[ids[:-1], ids[1:]],
            -1,
        )
        flat_idx = np.sort(
            np.append(
                row * self.count + ids, (row[1:] * self.count + bigrams)[bigrams >= 0]
            )
        )
        return _Paragraphs(
            words,
            np.flatnonzero(is_start),
            *np.divmod(flat_idx[is_run_start(flat_idx)], self.count),
        )

    def matrix(self, lines: Sequence[str]) -> np.ndarray:
        """Build a dense feature matrix for a small batch of single-line texts."""
        paragraphs = self.paragraphs(pa.array(lines))
        matrix = np.zeros((len(lines), self.count), np.float32)
        matrix[
            paragraphs.words.owners()[paragraphs.first[paragraphs.rows]],
            paragraphs.features,
        ] = 1
        return matrix

    @staticmethod
    def _split(texts: pa.Array) -> Words:
        return Words.of(texts, lambda data: ~bytes_isin(data, _WORD_BYTES))

    @staticmethod
    def _folded(words: Words) -> pa.Array:
        return pc.replace_substring(
            pc.ascii_lower(words.distinct), "licence", "license"
        )

    def _word_ids(self, words: Words) -> np.ndarray:
        return np.asarray(
            pc.index_in(self._folded(words), self._vocabulary).fill_null(-1)
        )[words.codes]


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted license classifier.

    ``weights`` is indexed by ``[feature, class]``. ``templates`` maps each family's class to a ``[feature, template]``
    matrix of bigram weights, normalized per template.
    """

    ngrams: _NgramVectorizer
    weights: np.ndarray
    biases: np.ndarray
    temperature: float
    templates: dict[int, np.ndarray]
    settings: LicenseSettings

    def notices(self, text: Column | str) -> Column:
        """Return the paragraphs of the full text that contain a license notice, in order, as :data:`NOTICES_TYPE`.

        Offsets are in code points and span the paragraph's first through last word. ``probability`` comes from the
        classifier, and ``similarity`` is the fraction of the closest template found in the paragraph. Null or empty
        text has no notices. Ties are broken by the order of :data:`CLASSES`. Each row is scored independently.
        """
        return apply_text_kernel(self._scan, text, NOTICES_TYPE)

    def _scan(self, texts: pa.Array) -> pa.Array:
        paragraphs = self.ngrams.paragraphs(texts)
        logits = paragraphs.times(self.weights) + self.biases
        classes = logits.argmax(axis=1)
        similarity = np.zeros(len(logits))
        for family in self.templates.keys() & set(np.unique(classes)):
            similarity += paragraphs.times(
                self.templates[family], classes == family
            ).max(axis=1)
        hits = np.flatnonzero(classes != _NONE)
        probability = softmax(logits[hits].astype(float) / self.temperature).max(axis=1)
        confirmed = (probability >= self.settings.min_probability) & (
            similarity[hits] >= self.settings.min_similarity
        )
        words = paragraphs.words
        first = paragraphs.first[hits]
        last = paragraphs.first[hits + 1] - 1
        doc_idx = np.searchsorted(words.first, first, "right") - 1
        starts, ends = words.code_points(
            words.bounds[doc_idx], np.stack([words.starts[first], words.ends[last]])
        )
        notices = to_struct_array(
            family=pa.array(CLASSES).take(np.where(confirmed, classes[hits], _UNKNOWN)),
            start=starts,
            end=ends,
            probability=probability,
            similarity=similarity[hits].round(6),
        )
        return to_lists(np.bincount(doc_idx, minlength=len(texts)), notices)


def fit_license_classifier(
    docs: DataFrame,
    settings: LicenseSettings = LicenseSettings(),
    *,
    text: str = "text",
) -> LicenseClassifier:
    """Fit the classifier on the templates combined with a bounded sample of corpus lines. The corpus may be empty."""
    excerpts = sample_excerpts(
        docs, text, settings.max_examples, settings.excerpt_chars
    )["excerpt"]
    lines = pc.list_flatten(pc.split_pattern(excerpts, "\n"))
    prose = [
        "",
        *lines.filter(
            pc.invert(pc.match_substring_regex(lines, _LEGAL_TERMS_PATTERN))
        ).to_pylist(),
    ]
    templates = {
        CLASSES.index(name): family.templates() for name, family in FAMILIES.items()
    }
    ngrams = _NgramVectorizer(
        [
            template
            for class_templates in templates.values()
            for template in class_templates
        ]
    )

    examples, labels = zip(
        *_generate_examples(
            templates | {_UNKNOWN: UNLISTED_FAMILY.templates()}, prose, settings
        )
    )
    features = ngrams.matrix(examples)
    targets = np.eye(len(CLASSES), dtype=bool)[list(labels)]
    held_out = np.arange(len(labels)) % 5 == 0
    weights, biases = _fit_logistic_regression(
        features[~held_out], targets[~held_out], settings.steps
    )
    temperature = _fit_temperature(
        (features[held_out] @ weights + biases).astype(float), targets[held_out]
    )
    return LicenseClassifier(
        ngrams,
        weights,
        biases,
        temperature,
        _compute_template_weights(ngrams, templates),
        settings,
    )


def _generate_examples(
    templates: dict[int, list[str]], prose: list[str], settings: LicenseSettings
) -> list[tuple[str, int]]:
    """Generate negatives (prose), hard negatives (prose with template fragments) and positives (noised templates).

    Some positives are surrounded by prose.
    """
    rng = Random(settings.seed)
    tokenized = [
        template.split()
        for class_templates in templates.values()
        for template in class_templates
    ]
    ngrams = {
        " ".join(words[i : i + n])
        for words in tokenized
        for n in (1, 2, 3)
        for i in range(len(words))
    }
    fragments = sorted(
        ngram
        for ngram in ngrams
        if not re.search(f"{_LEGAL_TERMS_PATTERN}|[0-9-]", ngram)
    )
    examples = [(line, _NONE) for line in prose]
    for _ in range(settings.examples_per_class):
        for label, class_templates in templates.items():
            words = rng.choice(class_templates).split()
            notice = " ".join(
                word for word in words if len(words) < 12 or rng.random() > 0.05
            )
            prefix, suffix = (
                rng.choice(prose) if rng.random() < 0.3 else "" for _ in range(2)
            )
            examples.append((f"{prefix} {notice} {suffix}", label))
        for count in (1, 1, 2, 2, 4, 8, 16):
            examples.append(
                (" ".join([rng.choice(prose), *rng.sample(fragments, count)]), _NONE)
            )
    rng.shuffle(examples)
    return examples


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by minimizing cross-entropy with weak L2 regularization."""
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    bias = np.zeros(targets.shape[1], np.float32)
    optimizer = Adam([weights, bias], 0.3, steps)
    for _ in range(steps):
        errors = softmax(features @ weights + bias) - targets
        optimizer.step([features.T @ errors + 0.1 * weights, errors.sum(axis=0)])
    return weights, bias


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the softmax temperature that maximizes the held-out log-likelihood."""
    return float(
        max(
            np.geomspace(0.25, 4, 33),
            key=lambda t: np.log(softmax(logits / t)[targets]).sum(),
        )
    )


def _compute_template_weights(
    ngrams: _NgramVectorizer, templates: dict[int, list[str]]
) -> dict[int, np.ndarray]:
    """Weight bigrams by inverse family frequency, so generic ones like "licensed under" cannot confirm a match."""
    features = {
        label: ngrams.matrix(class_templates).T
        for label, class_templates in templates.items()
    }
    family_counts = sum(
        matrix.any(axis=1, keepdims=True) for matrix in features.values()
    )
    weight = (np.arange(ngrams.count) >= ngrams.word_count)[:, None] / family_counts
    return {
        label: matrix * weight / (matrix * weight).sum(axis=0)
        for label, matrix in features.items()
    }
