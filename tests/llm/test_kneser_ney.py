"""Tests for the Kneser-Ney language model against a recursive, dictionary-based reference implementation."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from shelfrank.llm.columns import WORD_PATTERN
from shelfrank.llm.hash_arrays import HashTable, TableReader
from shelfrank.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    fit_kneser_ney,
    load_kneser_ney,
    score_documents,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_corpus

START, END = object(), object()


def tokens(text):
    return [
        *re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        END,
    ]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[size] = [0, *estimates]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        counts = self.after.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def score(self, text):
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in Counter(self.ngrams(text)).items()
        )


def make_zipf_texts(rng, count):
    return [
        " ".join(f"W{int(rng.paretovariate(0.35))}" for _ in range(rng.randint(0, 60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "max_mapped_bytes"), [(1, 1 << 30), (3, 1 << 30), (3, 0), (4, 1 << 30)]
)
def test_scores_match_reference_model(spark, tmp_path, order, max_mapped_bytes):
    rng = Random(order)
    train_texts = [*make_zipf_texts(rng, 300), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4]]
    texts = [*train_texts[-25:], *make_zipf_texts(rng, 20), "never seen"]
    path = str(tmp_path / "model")
    model = fit_kneser_ney(
        make_corpus(spark, train_texts), order, path, shard_bytes=8000
    )
    reference = ReferenceKneserNey(train_texts, order)
    assert model.vocabulary.shard_bits > 0 and load_kneser_ney(spark, path) == model
    assert model.discounts(order) != FALLBACK_DISCOUNTS

    counts = Counter(token for text in train_texts for token in tokens(text))
    docs = make_corpus(spark, texts)
    scored = score_documents(
        model, docs, output="count", max_mapped_bytes=max_mapped_bytes
    )
    assert model.train_tokens == counts.total() and sorted(scored.columns) == sorted(
        docs.columns
    )
    add_one_total = counts.total() + len(counts) + 1
    for text, row in zip(texts, by_id(scored), strict=True):
        doc_tokens, score = tokens(text), reference.score(text)
        expected = {
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "base_score": sum(
                math.log10((counts[token] + 1) / add_one_total) for token in doc_tokens
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(doc_tokens)),
        }
        assert row["count"] == pytest.approx(expected)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(make_zipf_texts(Random(0), 200), 3)
    vocabulary = [*reference.after[()], "unknown"]
    for context in ((START, START), ("w1", "w1"), ("unknown", "w2")):
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_empty_and_tiny_corpora_produce_finite_scores(spark):
    docs = make_corpus(spark, ["a b", None])
    empty_model = fit_kneser_ney(make_corpus(spark, []))
    tiny_model = fit_kneser_ney(docs)
    assert [
        row["lm"]["score"] for row in by_id(score_documents(empty_model, docs))
    ] == [0, 0]
    assert tiny_model.discounts(3) == FALLBACK_DISCOUNTS
    assert all(
        -2 < row["lm"]["score"] < 0 for row in by_id(score_documents(tiny_model, docs))
    )
    assert score_documents(tiny_model, make_corpus(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        fit_kneser_ney(docs, path=tiny_model.path)


def test_hash_table_is_memory_mapped_and_matches_only_stored_keys(tmp_path):
    table = HashTable(str(tmp_path), shard_bits=2, width=2)
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(0, 2**64, 20_000, np.uint64))
    stored_keys = keys[::2]
    records = rng.integers(1, 2**40, (2, 10_000), np.uint64)
    for shard in range(4):
        table.write(
            shard,
            stored_keys[table.shard_of(stored_keys) == shard],
            records[:, table.shard_of(stored_keys) == shard],
        )
    actual = TableReader(table).look_up(keys)
    assert np.array_equal(actual[::2], records.T) and not actual[1::2].any()
    assert not table.read(0).rests.flags.writeable
