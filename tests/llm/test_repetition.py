"""Tests for the suffix array and repetition rules against brute-force references."""

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.columns import WORD_PATTERN
from shelfrank.llm.repetition import (
    RepetitionRules,
    build_lcp_array,
    repetition_report,
    build_suffix_array,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_corpus, generate_text


def collect_reports(spark, texts, rules=RepetitionRules()):
    df = make_corpus(spark, texts).select(
        "doc_id", repetition_report("text", rules).alias("report")
    )
    return [row["report"] for row in by_id(df)]


def find_repeated_word_positions(words, size):
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.sampled_from([0, 9]))
def test_suffix_and_lcp_arrays_match_naive_sort(values, sentinel):
    symbols = [*values, sentinel]
    suffix_array = build_suffix_array(np.array(symbols))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert list(build_lcp_array(np.array(symbols), suffix_array)) == [0, *expected]


def test_repetition_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "é#\n", "a\n", "<c> ", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(150)),
    ] * 2
    for text, report in zip(
        texts,
        collect_reports(spark, texts, RepetitionRules(passage_words=5)),
        strict=True,
    ):
        text = text or ""
        words, lines = re.findall(WORD_PATTERN, text), [
            line for line in text.split("\n") if line.encode().split()
        ]
        passage_positions, phrase_positions = sorted(
            find_repeated_word_positions(words, 5)
        ), find_repeated_word_positions(words, 3)
        assert (report["n_words"], report["word_chars"]) == (
            len(words),
            len("".join(words)),
        )
        assert report["n_symbols"] == len(re.findall("[#*$%&|<>]", text))
        assert (report["n_dup_lines"], report["n_repeat_words"]) == (
            len(lines) - len(set(lines)),
            len(phrase_positions),
        )
        assert report["base_failed"] == (
            len(words) < 50 or 2 * len(phrase_positions) > len(words)
        )
        span_words = [
            word
            for span in report["spans"]
            for word in text[span["start"] : span["end"]].split()
        ]
        assert span_words == [words[position] for position in passage_positions]
        assert report["covered_fraction"] == pytest.approx(
            len("".join(span_words)) / max(report["word_chars"], 1)
        )
        if len(words) < 100:
            assert report["longest_repeat"] == sum(
                bool(find_repeated_word_positions(words, size))
                for size in range(1, 100)
            )


def test_each_rule_rejects_documents_independently(spark):
    rng = Random(2)
    short_passage = generate_text(rng, 20)
    long_passage = generate_text(rng, 250)
    texts = [
        generate_text(rng, 300),
        generate_text(rng, 30),
        f"{short_passage} {generate_text(rng, 60)} {short_passage}",
        f"{long_passage} {generate_text(rng, 3000)} {long_passage}",
        "la " * 300_000,
    ]
    reports = collect_reports(spark, texts)
    assert [report["base_failed"] for report in reports] == [
        False,
        True,
        False,
        False,
        True,
    ]
    assert [report["kept"] for report in reports] == [True, False, False, False, False]
    assert [report["longest_repeat"] for report in reports[2:]] == [20, 250, 299_999]


def test_empty_corpus_has_no_reports(spark):
    assert collect_reports(spark, []) == []
