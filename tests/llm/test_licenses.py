"""Tests for the license classifier, using notices that are not among its templates."""

from random import Random

import pytest

from shelfrank.llm.licenses import fit_license_classifier
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_corpus, generate_text

NOTICES = {
    "This project is provided under the MIT licence, see the file COPYING": "mit",
    "Code made available under the APACHE LICENSE 2.0": "apache",
    "You may share it under the GNU General\n# public License": "gpl",
    "Covered by the GNU Lesser General Public License, version 3": "lgpl",
    "Photos are licensed under CC BY-SA 3.0": "cc-by-sa",
    "Shared under CC BY-NC 4.0 terms": "cc-by-nc",
    "Copyright 2020 Example Ltd. All rights reserved": "proprietary",
    "Released under the Moonlight License": "unknown",
    "This work is licensed under the Harbour Public License": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(1)
    texts = [
        f"{generate_text(rng, 60)}\nReleased under the MIT License." for _ in range(200)
    ]
    return fit_license_classifier(make_corpus(spark, [*texts, *EDGE_CASE_TEXTS]))


def detect_license_notices(spark, classifier, texts):
    return [
        row["found"]
        for row in by_id(
            make_corpus(spark, texts).withColumn("found", classifier.notices("text"))
        )
    ]


def test_detects_notices_anywhere_in_long_text(spark, classifier):
    rng = Random(2)
    text = "\n".join(f"{generate_text(rng, 3000)}\n{notice}" for notice in NOTICES)
    first, second = detect_license_notices(spark, classifier, [text, text])
    assert {
        text[notice["start"] : notice["end"]]: notice["family"] for notice in first
    } == NOTICES
    assert first == second and all(0 < notice["probability"] <= 1 for notice in first)
    assert all(
        notice["similarity"] >= 0.6 for notice in first if notice["family"] != "unknown"
    )


def test_detects_no_notices_in_non_license_text(spark, classifier):
    hard_negatives = [
        "Er geht mit dem Hund.",
        "The general public has a right to know.",
        "All of this work is free of cost.",
    ]
    assert not any(
        detect_license_notices(
            spark,
            classifier,
            [
                *EDGE_CASE_TEXTS,
                *hard_negatives,
                generate_text(Random(3), 5000, "north"),
            ],
        )
    )
    assert detect_license_notices(spark, classifier, [None]) == [[]]


def test_classifier_can_be_fitted_on_empty_corpus(spark):
    classifier = fit_license_classifier(make_corpus(spark, []))
    assert detect_license_notices(spark, classifier, []) == []
    assert (
        detect_license_notices(spark, classifier, ["Released under the MIT License."])[
            0
        ][0]["family"]
        == "mit"
    )
