"""Tests for the built-in corpus queries and the pipeline, using the provided tables and edge-case rows."""

import hashlib
import zlib
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfrank.llm import queries, queries_sql
from shelfrank.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from shelfrank.runtime import spill
from shelfrank.sources.tables import table_path
from tests.comparison import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_corpus,
    generate_text,
)


@pytest.fixture(scope="module")
def corpus(medium_dir):
    return (
        pq.read_table(table_path(medium_dir, "documents")).sort_by("doc_id").to_pylist()
    )


@pytest.mark.parametrize("name", ["jaccard_components", "nearest_vectors"])
def test_result_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(medium_dir, table)).create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    result = getattr(queries, name)(spark, medium_dir)
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, collect_sorted_rows(expected))


def test_repetition_rules_keep_high_quality_documents_that_pass_base_rules(
    spark, medium_dir
):
    labels = pq.read_table(table_path(medium_dir, "labels")).to_pylist()
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    result = queries.repetition_quality(spark, medium_dir)
    assert all(
        row["kept"] != row["base_failed"]
        for row in by_id(result)
        if row["doc_id"] in high_quality_ids
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_physical_plan(result)


def test_packed_token_count_is_consistent_with_histogram(spark, medium_dir, corpus):
    totals = queries.token_length_histogram(spark, medium_dir).first()
    chunks = queries.packed_sequences(spark, medium_dir)
    n_tokens, n_sequences = chunks.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert (
        totals.total_docs == len(corpus)
        and n_tokens == totals.total_tokens + len(corpus) > 0.98 * 2048 * n_sequences
    )


def test_pii_scan_reports_spans_and_hashes_with_few_false_positives(
    spark, medium_dir, corpus
):
    false_positives = 0
    for doc, row in zip(
        corpus, by_id(queries.personal_data(spark, medium_dir)), strict=True
    ):
        spans = sorted(find_pattern_spans(doc["text"]), key=lambda span: span.start)
        serialized, kind_counts = [
            f"{kind}:{start}:{end}" for start, end, kind in spans
        ], Counter(span.kind for span in spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(row[f"n_{kind}"] == kind_counts[kind] for kind in PATTERN_KINDS)
        assert set(serialized) <= set(row["spans"].split(","))
        assert ("secret" in row["spans"]) == ('token = "' in doc["text"].lower())
        false_positives += bool(row["spans"]) and not any(map(str.isdigit, doc["text"]))
    assert false_positives <= 0.002 * len(corpus)


def test_license_scan_identifies_license_families(spark, medium_dir, corpus):
    markers = {
        "apache": "Apache L",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU G",
        "mit": "MIT L",
        "proprietary": "All rights",
    }
    expected = [
        ",".join(family for family, marker in markers.items() if marker in doc["text"])
        for doc in corpus
    ]
    assert [
        row["families"] for row in by_id(queries.license_scan(spark, medium_dir))
    ] == expected


def test_mixture_word_count_matches_corpus(spark, medium_dir, corpus):
    ledger = by_id(queries.source_mixture(spark, medium_dir))
    assert [row["size"] for row in ledger] == [
        len(doc["text"].encode().split()) for doc in corpus
    ]
    assert sum(row["taken"] for row in ledger) == pytest.approx(
        sum(row["size"] for row in ledger), rel=0.02
    )


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    rows = by_id(queries.language_model_scores(spark, medium_dir))
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2]
    assert held_out == [row for row in rows if row["held_out"]]
    assert rows[0]["train_tokens"] == sum(
        row["n_known"] for row in rows if not row["held_out"]
    )
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir, corpus):
    rows = zip(corpus, by_id(queries.language_id(spark, medium_dir)), strict=True)
    is_correct = [
        doc["lang"] == row["lang_pred"] for doc, row in rows if row["held_out"]
    ]
    assert len(is_correct) > 0.25 * len(corpus) and sum(is_correct) > 0.98 * len(
        is_correct
    )


def test_pipeline_applies_every_stage_to_edge_case_rows(spark):
    rng = Random(1)
    clean_rows = [
        (i, generate_text(rng, 150, lang), lang, ["a", "b", None][i // 20])
        for i, lang in enumerate(LANGUAGES * 20)
    ]
    # The email address is synthetic.
    pii_row = (70, f"{generate_text(rng, 100)} ann@mail.example.org", None, "b")
    duplicate_rows = [
        clean_rows[0],
        (80, clean_rows[1][1], None, "a"),
        (81, f"{clean_rows[2][1]} more", None, "a"),
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, generate_text(rng, 100), "south", "a"),
    ]
    docs = documents(spark, [*clean_rows, pii_row, *duplicate_rows, *edge_case_rows])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(spill(stage(spark, results[-1] if results else docs, "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    language_filtered, deduplicated, redacted, mixed, chunks = map(by_id, results)
    assert not {100, 101, 102, 104} & {row["doc_id"] for row in language_filtered}
    assert [row["doc_id"] for row in deduplicated if (row["doc_id"] or 0) < 100] == [
        *range(60),
        70,
        None,
    ]
    changed = [row for row in redacted if row not in deduplicated]
    assert [row["text"] for row in changed] == [
        pii_row[1].replace("ann@mail.example.org", "[EMAIL]")
    ]
    assert changed[0]["n_chars"] == len(changed[0]["text"]) and all(
        row in redacted for row in mixed
    )
    doc_counts = Counter(row["doc_id"] for row in mixed)
    assert 1 < max(doc_counts.values()) <= 3 and doc_counts == Counter(
        row["doc_id"] for row in chunks if row["start"] == 0
    )


def test_cli_rejects_output_path_in_use(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--data-dir", small_dir, "--output", str(tmp_path)], spark
        )
    assert "is in use" in capsys.readouterr().err


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
