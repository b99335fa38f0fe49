"""Tests for source mixing: per-source targets, sampling and shard assignment."""

from collections import Counter, defaultdict
from itertools import accumulate
from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.mixing import (
    MixSettings,
    Mixture,
    cyclic_weights,
    fixed_weights,
    hypergeometric,
    split_quotas,
)
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_corpus

SMALL_BLOCKS = MixSettings(block_words=100, shard_words=5000)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    sources = ["hot"] * 1200 + ["a"] * 300 + ["B"] * 200 + ["é"] * 60 + [None] * 10
    rows = [
        (doc_id, "word " * rng.randint(0, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        rows[0],
        (None, "no id", None, "a"),
        (-1, None, None, "silent"),
        (-2, "", None, "a"),
    ]
    return documents(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def mixture(docs):
    return Mixture(docs, cyclic_weights([1, 2, 3]), SMALL_BLOCKS)


def reference_capped_targets(sizes):
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(sorted(sizes, key=lambda name: (not name, name)))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and scale * weights[name] > 3 * size
        }
        if not newly_capped:
            return {name: scale * weight for name, weight in weights.items()} | capped
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(docs, mixture):
    ledger = mixture.ledger().collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in ledger:
        sizes[row.source] += row["size"]
        sampled_words[row.source] += row.taken
    targets = reference_capped_targets(sizes)
    assert (
        len(ledger) == docs.count()
        and targets[None] == 3 * sizes[None] == sampled_words[None]
    )
    for row in ledger:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 20
            and row.taken <= 3 * row["size"]
        )
        assert (
            not row["size"]
            or abs(len(row.placements) - row.target / row.source_size) < 1
        )


def test_shards_are_balanced_mixed_and_shuffled(docs, mixture):
    mixed = mixture.documents()
    assert mixed.columns == docs.columns and not any(
        name in get_physical_plan(mixed) for name in ("Python", "Arrow", "Pandas")
    )
    rows = mixed.select(
        "doc_id", "source", F.spark_partition_id().alias("shard")
    ).collect()
    shards = defaultdict(list)
    planned = mixture.ledger().select("doc_id", F.explode("placements.shard")).collect()
    assert Counter((row.doc_id, row.shard) for row in rows) == Counter(
        map(tuple, planned)
    )
    for row in rows:
        shards[row.shard].append(row.source)
    assert len(shards) == mixture.shards > 5
    for sources in shards.values():
        assert (
            0.7 < len(sources) * len(shards) / len(rows) < 1.3
            and len(set(sources)) >= 4
        )
        assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 2


def test_mixture_depends_on_seed_but_not_on_query_plan(docs, mixture, limit_broadcasts):
    reseeded = Mixture(
        docs,
        cyclic_weights([1, 2, 3]),
        MixSettings(block_words=100, shard_words=5000, seed=1),
    )
    assert collect_sorted_rows(reseeded.ledger()) != collect_sorted_rows(
        mixture.ledger()
    )
    limit_broadcasts(1)
    repartitioned = Mixture(
        docs.repartition(3), cyclic_weights([1, 2, 3]), SMALL_BLOCKS
    )
    assert collect_sorted_rows(repartitioned.ledger()) == collect_sorted_rows(
        mixture.ledger()
    )


def test_weighted_sources_reach_max_epochs_when_budget_exceeds_capacity(docs):
    ledger = (
        Mixture(docs, fixed_weights({"é": 1, None: 5}), MixSettings(max_epochs=2))
        .ledger()
        .collect()
    )
    assert all(
        row.taken == (2 * row["size"] if row.source in ("é", None) else 0)
        for row in ledger
    )


def test_short_documents_fill_remaining_budget_when_long_document_does_not_fit(spark):
    texts = ["word " * size for size in (3000, 2000, *range(1, 51))]
    docs = make_corpus(spark, [*texts, *[None, ""] * 500])
    ledger = (
        Mixture(docs, cyclic_weights([1]), MixSettings(budget_share=0.4))
        .ledger()
        .collect()
    )
    assert sum(row.taken for row in ledger) == ledger[0].target == 2510


def test_empty_corpus_produces_empty_mixture(spark):
    mixture = Mixture(make_corpus(spark, []), cyclic_weights([1, 2, 3]))
    assert mixture.documents().isEmpty() and mixture.ledger().isEmpty()


def test_split_quotas_assigns_each_block_exactly_once(table):
    quotas = {1: 50_000, 2: 1234, 3: 1}
    runs = split_quotas(
        table("source_key long, count long", *quotas.items()), shards=100
    ).collect()
    per_shard = Counter()
    for run in runs:
        per_shard[run.shard] += run["count"]
    assert sorted(per_shard) == list(range(100)) and set(per_shard.values()) == {
        512,
        513,
    }
    for source, quota in quotas.items():
        starts, counts = zip(
            *sorted(
                (run.first, run["count"]) for run in runs if run.source_key == source
            )
        )
        assert [*starts, quota] == list(accumulate(counts, initial=0))


def test_split_quotas_balances_many_small_sources_across_shards(spark):
    quotas = spark.range(20_000).selectExpr("id AS source_key", "1 + id % 2 AS count")
    runs = split_quotas(quotas, shards=250).collect()
    per_source = Counter()
    per_shard = Counter()
    for run in runs:
        per_source[run.source_key] += run["count"]
        per_shard[run.shard] += run["count"]
    assert per_source == dict(quotas.collect())
    assert len(per_shard) == 250 and all(
        abs(count - 120) <= 24 for count in per_shard.values()
    )


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 7, 16), (5000, 2000, 2500), (5, 5, 2), (9, 4, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sample = hypergeometric(F.lit(population), F.lit(marked), F.lit(draws), F.col("id"))
    observed = dict(
        spark.range(4000)
        .select(sample.alias("drawn"))
        .groupBy("drawn")
        .count()
        .collect()
    )
    pmf = {
        k: comb(marked, k)
        * comb(population - marked, draws - k)
        / comb(population, draws)
        for k in sorted(observed)
    }
    assert min(pmf.values()) > 0
    assert (
        max(
            map(
                abs,
                accumulate(
                    observed[k] / 4000 - probability for k, probability in pmf.items()
                ),
            )
        )
        < 0.03
    )
