"""Tests for PII patterns, the skip-chain CRF and redaction. All names, addresses, numbers and secrets are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.pii import PiiSettings, fit_pii_tagger, train_pii_tagger
from shelfrank.llm.pii_examples import generate_synthetic_examples
from shelfrank.llm.pii_patterns import Span, passes_luhn, find_pattern_spans
from shelfrank.llm.skip_chain import Graph, SkipChainField
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    generate_text,
    to_string_array,
)

REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"a_@.-+ (é0",
    "@b.c",
    "1.2",
    ".255",
    ".256",
    "0007",
    "4111111111111111",
    "+1 555 010 99",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    return fit_pii_tagger(
        make_corpus(
            spark, [*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(300))]
        )
    )


def redact_texts(spark, tagger, texts):
    return [
        row["text"]
        for row in by_id(
            make_corpus(spark, texts).withColumn("text", tagger.redact("text"))
        )
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


def test_validates_luhn_checksum_and_ignores_long_character_runs():
    assert passes_luhn("79927398713") and not passes_luhn("79927398714")
    assert not list(
        find_pattern_spans(f"{'a' * 500_000} @ {'7' * 500_000}. {'7' * 5000}.1.1.1")
    )


def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(5, 3))
    potentials = 0.5 * rng.normal(size=(2, 3, 3))
    crf = SkipChainField(np.arange(4, dtype=np.uint64), weights, potentials)
    for chain, tolerance in (([[0, 2], [1, 3]], 1e-5), ([[0, 1, 2], [1, 2, 3]], 0.02)):
        edges, exact = (np.array(chain), np.array([[0], [3]])), np.zeros((3, 4))
        for labels in map(np.array, product(range(3), repeat=4)):
            pairwise_score = sum(
                table[labels[ends[0]], labels[ends[1]]].sum()
                for table, ends in zip(potentials, edges)
            )
            exact[labels, range(4)] += np.exp(
                weights[range(4), labels].sum() + pairwise_score
            )
        assert np.allclose(
            crf.marginals(Graph(crf.known[None], edges)),
            exact / exact.sum(axis=0),
            atol=tolerance,
        )


def test_redacts_name_far_from_its_context_cue(spark, tagger):
    body = f"{generate_text(Random(2), 3000)} then Okafor left for Lagos and Lagos was quiet"
    with_title, without_title = redact_texts(
        spark, tagger, [f"we met Dr. Okafor there. {body}", body]
    )
    assert with_title == f"we met Dr. [NAME] there. {body.replace('Okafor', '[NAME]')}"
    assert without_title == body


@pytest.mark.parametrize(
    ("name", "repeats"), [("Okafor", 50), ("Okafor", 5000), ("Li", 50)]
)
def test_redacts_all_mentions_with_one_cue_and_none_without(
    spark, tagger, name, repeats
):
    rng = Random(4)
    body = " ".join(
        f"{generate_text(rng, 9)} then {name} left for Lagos." for _ in range(repeats)
    )
    texts = [f"we met Dr. {name} there. {body}", f"{body} we met Dr. {name} there."]
    *with_cue, without_cue = redact_texts(spark, tagger, [*texts, body])
    assert [text.count(name) for text in with_cue] == [0, 0]
    assert (
        with_cue == [text.replace(name, "[NAME]") for text in texts]
        and without_cue == body
    )


def test_belief_propagation_converges_on_long_chain():
    weights = np.array([[0.0, 8.0], [0.0, 0.0]])
    potentials = np.stack([6.0 * np.eye(2)] * 2)
    crf = SkipChainField(np.zeros(1, np.uint64), weights, potentials)
    nodes = np.arange(60)
    graph = Graph(
        nodes.astype(np.uint64)[None],
        (np.stack([nodes[:-1], nodes[1:]]), np.zeros((2, 0), int)),
    )
    assert np.allclose(
        crf.marginals(graph)[1], (1 + np.tanh(4) * np.tanh(3) ** nodes) / 2, atol=0.005
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "we met Dr. Okafor there. then okafor left",
            "we met Dr. [NAME] there. then [NAME] left",
        ),
        ("my name is john smith", "my name is [NAME]"),
        (
            "we met Mr. van Dijk there. the van left",
            "we met Mr. [NAME] there. the van left",
        ),
        (
            "we met Dr. 王伟 there. then 王伟 left",
            "we met Dr. [NAME] there. then [NAME] left",
        ),
        ("My name is 王伟。今天天气很好", "My name is [NAME]。今天天气很好"),
        ("My name is محمد علي.", "My name is [NAME]."),
        ("My name is דוד כהן.", "My name is [NAME]."),
        ("we met Dr. शर्मा there", "we met Dr. [NAME] there"),
        ("今天 天气 很好。مرحبا بالعالم", "今天 天气 很好。مرحبا بالعالم"),
    ],
)
def test_name_detection_requires_cue_but_not_capitalization(
    spark, tagger, text, expected
):
    assert redact_texts(spark, tagger, [text]) == [expected]


def test_tagger_learns_from_lowercase_annotations():
    rng = Random(5)
    words = ["".join(rng.choices("bcdfghk", k=6)) for _ in range(100)]
    tagger = train_pii_tagger(
        [
            (f"ask for {word} about {word[::-1]}s", [Span(8, 14, "name")])
            for word in words
        ]
    )
    assert tagger.find(to_string_array(["ask for okafor about parcels"])) == [
        [(8, 14, "name", False)]
    ]


def test_redacts_each_pii_kind_and_preserves_other_text(spark, tagger):
    cases = {
        "🙂 é ann.lee@mail.example.org, 10.0.0.255 or +1 (555) 010-9999!": "🙂 é [EMAIL], [IP] or [PHONE]!",
        "to 4111 1111 1111 1111 to 4111111111111112 in 1999": "to [CARD] to 4111111111111112 in 1999",
        "to 1234567812345678 4111111111111111 to": "to 1234567812345678 [CARD] to",
        'to token = "0f3a9c1d77e04b2a8c5d6e7f80912a3b" to': 'to token = "[SECRET]" to',
        "me@10.1.2.3": "[EMAIL]",
    } | {text: text for text in EDGE_CASE_TEXTS}
    assert redact_texts(spark, tagger, list(cases) * 2) == list(cases.values()) * 2


def test_pattern_spans_are_ordered_and_may_overlap(spark, tagger):
    rows = by_id(
        make_corpus(spark, ["é 1.2.3.4@b.c", None]).withColumn(
            "found", tagger.spans("text")
        )
    )
    assert [[tuple(span.values()) for span in row["found"]] for row in rows] == [
        [(2, 13, "email", True), (2, 9, "ip", True)],
        [],
    ]


def test_precision_and_recall_on_held_out_examples(tagger):
    rng = Random(3)
    texts, annotations = zip(
        *generate_synthetic_examples(
            [generate_text(rng, 80) for _ in range(300)], 300, seed=99
        )
    )
    predicted = {
        (i, end, kind)
        for i, spans in enumerate(tagger.find(to_string_array(texts)))
        for _, end, kind, _ in spans
    }
    expected = {
        (i, end, kind) for i, spans in enumerate(annotations) for _, end, kind in spans
    }
    assert len(predicted & expected) > 0.97 * len(predicted) and len(
        predicted & expected
    ) > 0.9 * len(expected)


def test_tagger_can_be_fitted_on_empty_corpus(spark):
    tagger = fit_pii_tagger(
        make_corpus(spark, []), PiiSettings(max_examples=100, steps=10)
    )
    assert (
        redact_texts(spark, tagger, ["to a@b.c"]) == ["to [EMAIL]"]
        and redact_texts(spark, tagger, []) == []
    )
