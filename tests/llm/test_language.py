"""Tests for the language identification model: gradients, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pytest

from shelfrank.llm.language import (
    LanguageModel,
    LanguageSettings,
    _compute_gradients,
    fit_language_model,
)
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_corpus,
    generate_text,
)

FAST_SETTINGS = LanguageSettings(
    widths=(1, 2, 5), filters_per_width=8, steps=120, max_examples=90
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    rows = [
        (i, generate_text(rng, 60, language), language)
        for i, language in enumerate([*LANGUAGES * 20, *["east"] * 300])
    ]
    return documents(
        spark, [*rows, (None, None, "west"), (None, "no label", None), rows[0], rows[0]]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_SETTINGS)


def identify(spark, model, texts):
    return [
        row["found"]
        for row in by_id(
            make_corpus(spark, texts).withColumn("found", model.identify("text"))
        )
    ]


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    rng, labels = Random(2), LANGUAGES * 30
    predictions = identify(
        spark,
        model,
        [generate_text(rng, rng.randint(3, 200), language) for language in labels],
    )
    assert [row["lang"] for row in predictions] == list(labels)
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_prediction_uses_entire_text(spark, model):
    rng = Random(3)
    (prediction,) = identify(
        spark,
        model,
        [f"{generate_text(rng, 5000, 'north')} {generate_text(rng, 15000, 'east')}"],
    )
    assert prediction["lang"] == "east" and 0.7 < prediction["score"] < 0.9


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    predictions = identify(spark, model, list(EDGE_CASE_TEXTS) * 2)
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    for text, row in zip(EDGE_CASE_TEXTS, predictions):
        assert (
            row["lang"] in LANGUAGES
            if any(map(str.isalpha, text or ""))
            else row == {"lang": "und", "score": 0}
        )
    docs = make_corpus(
        spark,
        [
            None,
            "42",
            generate_text(Random(4), 50, "north"),
            generate_text(Random(4), 50, "east"),
        ],
    )
    assert [row["doc_id"] for row in by_id(docs.where(model.accepts("text")))] == [2, 3]
    assert [
        row["doc_id"]
        for row in by_id(docs.where(model.accepts("text", languages=("east",))))
    ] == [3]


def test_training_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_language_model(labelled.repartition(5), FAST_SETTINGS).filters,
        model.filters,
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = fit_language_model(make_corpus(spark, []), FAST_SETTINGS)
    assert identify(spark, model, ["some text"]) == [{"lang": "und", "score": 0}]
    assert identify(spark, model, []) == []


def test_gradients_match_finite_differences_and_fast_pooling_matches_convolution():
    rng = np.random.default_rng(0)
    model = LanguageModel(
        ("a", "b"),
        12,
        rng.normal(size=(4, 256, 3)),
        rng.normal(size=(3, 2)),
        np.zeros(2),
    )
    windows = rng.integers(0, 4, (12, 5), np.uint8)
    labels = np.array([0, 1, 1, 0, 1])
    assert np.allclose(
        model._pool(windows), model.convolve(windows).max(axis=0).clip(0)
    )

    def compute_loss():
        return -np.log(
            model.classify(model.convolve(windows).max(axis=0))[np.arange(5), labels]
        ).mean()

    for params, gradient in zip(
        (model.filters, model.weights, model.biases),
        _compute_gradients(model, windows, labels),
    ):
        perturbation = 1e-7 * rng.normal(size=params.shape)
        initial_loss = compute_loss()
        params += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
