"""Tests for encoding, length histograms and sequence packing against the tokenizer and brute-force references."""

import os
from collections import defaultdict
from itertools import combinations, pairwise
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm.encoding import DEFAULT_TOKENIZER, Encoder
from shelfrank.llm.lengths import LengthHistogram
from shelfrank.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_corpus,
    generate_text,
    to_string_array,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t.,'<é日🙂  　\x85\x1c",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\r\n",
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(os.environ["TOKENIZER_DIR"], request.param).read_text())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
def test_encoder_ids_match_tokenizer(encoder, texts):
    batches = encoder.encode(to_string_array(texts))
    actual = [
        token_ids.tolist()
        for _, ids, lengths in batches
        for token_ids in np.split(ids, lengths.cumsum()[:-1])
    ]
    assert actual == [encode_token_ids(encoder.tokenizer, text) for text in texts]


def test_histogram_statistics_match_raw_lengths(spark, tokenizer):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.choice([5, 5, 40, 900])) for _ in range(41)),
    ] * 2
    lengths = sorted(len(encode_token_ids(tokenizer, text)) for text in texts)
    histogram = LengthHistogram.of_texts(make_corpus(spark, texts))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    assert_rows(histogram.totals(), [(100, sum(lengths))])
    percentiles = [0, 7, 29, 50, 99, 100]
    limits = [0, 1, lengths[30], 1023, 1024, 2048, 10**9]
    assert_rows(
        histogram.quantiles([p / 100 for p in percentiles]),
        [(p / 100, lengths[max(p - 1, 0)]) for p in percentiles],
    )
    assert_rows(
        histogram.truncated(limits),
        [
            (n, sum(length > n for length in lengths), count_retained_tokens(n))
            for n in limits
        ],
    )
    profile = histogram.profile().select("length", "n_docs", "truncated_tokens")
    assert_rows(
        profile,
        [
            (length, lengths.count(length), count_retained_tokens(length))
            for length in set(lengths)
        ],
    )


def test_empty_corpus_has_no_tokens_or_chunks(spark):
    histogram = LengthHistogram.of_texts(make_corpus(spark, []))
    assert_rows(histogram.totals(), [(0, 0)])
    assert (
        histogram.quantiles([0.5]).isEmpty()
        and pack_documents(make_corpus(spark, [])).isEmpty()
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_find_optimal_cuts_minimizes_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            8 - (end - start) + penalties[end] if end - start <= 8 else 10**6
            for start, end in pairwise(cuts)
        )

    candidates = (
        [0, *inner, positions[-1]]
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 8)
    ) == min(map(compute_cost, candidates))


@pytest.mark.parametrize(
    "options", [PackingSettings(), PackingSettings(max_tokens=50, horizon_tokens=1)]
)
def test_packing_preserves_all_tokens_in_order(spark, tokenizer, options):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "ri " * 400_000,
        *(generate_text(rng, rng.randint(1, 1500)) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "no id")]
    chunks = pack_documents(
        documents(spark, rows).coalesce(2), settings=options
    ).toArrow()
    restored, sequence_lengths = [], defaultdict(int)
    for chunk in chunks.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        if chunk["start"] == 0:
            restored.append((chunk["doc_id"], chunk["doc_tokens"], []))
        assert (chunk["offset"], chunk["start"]) == (
            sequence_lengths[chunk["sequence_id"]],
            len(restored[-1][2]),
        )
        assert (
            chunk["doc_id"] == restored[-1][0]
            and len(chunk["ids"]) == 4 * chunk["length"] > 0
        )
        restored[-1][2].extend(np.frombuffer(chunk["ids"], "<u4").tolist())
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    expected = (
        (doc_id, [*encode_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    )
    assert restored == [(doc_id, len(ids), ids) for doc_id, ids in expected]
    assert max(sequence_lengths.values()) <= options.max_tokens


def test_packing_splits_at_sentence_boundaries_with_little_padding(spark, tokenizer):
    rng = Random(3)
    docs = make_corpus(
        spark, [generate_text(rng, rng.randint(20, 1200)) for _ in range(100)]
    ).coalesce(1)
    chunks = pack_documents(docs).toArrow().to_pylist()
    last_ids = {int(np.frombuffer(chunk["ids"], "<u4")[-1]) for chunk in chunks}
    assert last_ids == {1, *encode_token_ids(tokenizer, ".\n")}
    min_sequences = ceil(sum(chunk["length"] for chunk in chunks) / 2048)
    assert len({chunk["sequence_id"] for chunk in chunks}) <= 1.02 * min_sequences


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer):
    texts = ["a b c", None, "a b c d e f", "a b c"]
    options = PackingSettings(max_tokens=7)
    chunks = pack_documents(
        make_corpus(spark, texts).coalesce(1), settings=options
    ).repartition(3)
    rows = (
        assemble_sequences(chunks, options, pad_id=70_000)
        .orderBy("sequence_id")
        .collect()
    )
    short_ids = encode_token_ids(tokenizer, texts[0])
    long_ids = encode_token_ids(tokenizer, texts[2])
    assert [
        (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in rows
    ] == [
        (5, [*short_ids, 1, 1, 70_000, 70_000], [0, 1], [0, 4]),
        (7, [*long_ids, 1], [2], [0]),
        (4, [*short_ids, 1], [3], [0]),
    ]
