"""Tests for the Jaccard similarity join and connected components against a brute-force all-pairs reference."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from shelfrank.llm.columns import WORD_PATTERN
from shelfrank.llm.components import connected_components
from shelfrank.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_corpus, generate_text


def shingles(text, size):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    )


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_chains(rng):
    """Generate clusters of texts by editing earlier ones, so matches form chains near the similarity threshold."""
    shared_prefix, texts = generate_text(rng, 12), []
    for length in (8, 20, 60, 60, 200, 3000):
        cluster = [f"{shared_prefix} {generate_text(rng, length)}".split()]
        for _ in range(30):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + length // 50)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = generate_text(
                    rng, rng.randint(0, 2)
                ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "one\ttwo",
        "É",
        "é",
    ]


@pytest.mark.parametrize(
    ("size", "percent", "broadcast_bytes"),
    [(3, 90, 1 << 20), (5, 80, 1 << 20), (2, 60, 1)],
)
def test_pairs_and_components_match_brute_force(
    spark, limit_broadcasts, size, percent, broadcast_bytes
):
    limit_broadcasts(broadcast_bytes)
    texts = make_near_duplicate_chains(Random(percent))
    sets = [shingles(text, size) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    edges = [
        (a, b, common, union)
        for a, b, common, union in overlaps
        if common and 100 * common >= percent * union
    ]
    labels = reference_connected_components(edge[:2] for edge in edges)

    join = JaccardJoin(
        make_corpus(spark, texts), size, percent, tile_rows=4, bucket_bytes=1 << 16
    )
    assert_rows(
        join.components(),
        [
            (doc, len(shingle_set), labels.get(doc, doc))
            for doc, shingle_set in enumerate(sets)
        ],
    )
    assert_rows(
        join.pairs(),
        [
            edge
            for edge in edges
            if all(sets.index(sets[doc]) == doc for doc in edge[:2])
        ],
    )
    first_occurrences = (
        (doc, sets.index(shingle_set))
        for doc, shingle_set in enumerate(sets)
        if shingle_set
    )
    assert_rows(
        join.copies(),
        [(doc, first_doc) for doc, first_doc in first_occurrences if first_doc < doc],
    )
    assert_rows(
        join.link_counts(), Counter(doc for edge in edges for doc in edge[:2]).items()
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text(Random(1), 300).split()
    candidate_counts = []
    original_verify = JaccardJoin._verify
    texts = [
        " ".join([*words[: doc % 300], f"edit{doc}", *words[doc % 300 :]])
        for doc in range(1500)
    ]

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    assert_rows(
        JaccardJoin(make_corpus(spark, texts))
        .components()
        .groupBy("component_id")
        .count(),
        [(0, 1500)],
    )
    assert sum(candidate_counts) < 5 * len(texts)


def test_deduplication_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    first, second, third = (generate_text(Random(seed), 200) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (6, f"{first} more"),
        (7, second),
        (7, third),
        (8, third),
        (None, first),
        (9, None),
    ]
    docs = documents(spark, [*rows, (10, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (5, first),
        (7, min(second, third)),
        (None, first),
        (9, None),
        (10, None),
    ]
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_corpus_has_no_components(spark):
    assert JaccardJoin(make_corpus(spark, [])).components().isEmpty()


def test_connected_components_handles_path_and_star_graphs_too_large_for_one_task(
    table,
):
    nodes = Random(1).sample(range(-500, 500), 900)
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *((nodes[400], leaf) for leaf in nodes[400:800]),
    ]
    edges += [
        *zip(nodes[800::2], nodes[801::2]),
        *((node, node + 1) for node in range(1000, 1200)),
    ]
    Random(2).shuffle(edges)
    assert_rows(
        connected_components(table("a long, b long", *edges), 200),
        reference_connected_components(edges).items(),
    )
