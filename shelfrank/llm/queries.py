"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reads the ``documents`` or ``embeddings`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.columns import in_fold
from shelfrank.llm.jaccard import JaccardJoin
from shelfrank.llm.kneser_ney import fit_kneser_ney, score_documents
from shelfrank.llm.language import fit_language_model
from shelfrank.llm.lengths import LengthHistogram
from shelfrank.llm.licenses import fit_license_classifier
from shelfrank.llm.mixing import Mixture, cyclic_weights
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.pii import fit_pii_tagger
from shelfrank.llm.pii_patterns import PATTERN_KINDS
from shelfrank.llm.repetition import repetition_report
from shelfrank.llm.vector_search import ApproximationFiles, to_fixed_point
from shelfrank.runtime import repartition_small_scan
from shelfrank.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    reports = repartition_small_scan(read_documents(spark, data_dir)).select(
        "doc_id", repetition_report("text").alias("report")
    )
    return (
        reports.select("doc_id", "report.*")
        .withColumn("n_passages", F.size("spans").cast("long"))
        .drop("spans")
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tokenized length, return the document count, quantile and tokens retained at that context length."""
    return LengthHistogram.of_texts(
        repartition_small_scan(read_documents(spark, data_dir))
    ).profile()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest of the pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    pattern_spans = F.filter("found", lambda span: span.by_pattern)
    tagged_docs = repartition_small_scan(docs).select(
        "doc_id", fit_pii_tagger(docs).spans("text").alias("found")
    )
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return tagged_docs.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans("found").alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and connected component at a Jaccard similarity of at least 90%."""
    return JaccardJoin(
        read_documents(spark, data_dir), shingle_words=3, min_percent=90
    ).components()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``families`` (empty if none) and its minimum notice probability and similarity."""
    docs = read_documents(spark, data_dir)
    doc_notices = repartition_small_scan(docs).select(
        "doc_id", fit_license_classifier(docs).notices("text").alias("notices")
    )
    return doc_notices.select(
        "doc_id",
        F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias(
            "families"
        ),
        F.size("notices").cast("long").alias("n_notices"),
        F.array_min("notices.probability").alias("probability"),
        F.array_min("notices.similarity").alias("template_similarity"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation and shard assignments in a mixture with source weights 1, 2, 3, 1, ..."""
    allocations = Mixture(
        read_documents(spark, data_dir), cyclic_weights([1, 2, 3])
    ).ledger()
    shards = F.array_join(F.col("placements.shard").cast("array<string>"), ",")
    return allocations.withColumn("shards", shards).drop("placements")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five other vectors by fixed-point inner product."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vector = to_fixed_point("embedding")
    index = ApproximationFiles.build(embeddings, "vec_id", vector)
    return index.search(
        embeddings.where(F.col("vec_id") % 50 == 0), "vec_id", vector, k=5
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model. One seventh of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold("doc_id", 7, 2).alias("held_out")
    )
    model = fit_kneser_ney(docs.where("NOT held_out"), order=3)
    count_columns = [
        "lm.n_tokens",
        "lm.n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
    ]
    score_columns = ["lm.base_score", "lm.score", "lm.perplexity"]
    return score_documents(model, repartition_small_scan(docs)).select(
        "doc_id", "held_out", *count_columns, *score_columns
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each segment with a checksum of its token ids."""
    segments = pack_documents(read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 3, 1)
    model = fit_language_model(docs.where(~held_out))
    predictions = repartition_small_scan(docs).select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
