"""Five-stage pipeline that turns a raw text corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any models or statistics on its input ``docs`` only. All stages but
the last preserve their input columns, including extra ones. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.jaccard import drop_near_duplicates
from shelfrank.llm.language import fit_language_model
from shelfrank.llm.mixing import Mixture, cyclic_weights
from shelfrank.llm.packing import assemble_sequences, pack_documents
from shelfrank.llm.pii import fit_pii_tagger
from shelfrank.llm.queries import read_documents
from shelfrank.runtime import build_session, spill, repartition_small_scan
from shelfrank.sources import filesystem

# The stages share executors whose heap has grown to its limit. Small Arrow batches keep off-heap memory usage low.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose probability of being in one of the labelled languages exceeds 0.5.

    Rows with a null ``lang`` are excluded from training but still scored. Texts that are null or contain no letters
    are dropped, as are all rows if none is labelled. Duplicate rows are kept or dropped together.
    """
    _set_default_batch_size(spark)
    return repartition_small_scan(docs).where(
        fit_language_model(docs).accepts("text", min_score=0.5)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on 5-word shingles and keep one row per cluster, by lowest id.

    Rows with a null id or no words never match and are always kept.
    """
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, and null text stays null."""
    _set_default_batch_size(spark)
    redacted_df = docs.withColumn("text", fit_pii_tagger(docs).redact("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (nulls last) with weights 1, 2, 3, 1, ... into shuffled shards, targeting the input word count.

    A document appears at most three times and keeps its id. Sources with no words contribute no rows.
    """
    return Mixture(docs, cyclic_weights([1, 2, 3])).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into segments of 2048-token sequences. Null text yields only EOS."""
    _set_default_batch_size(spark)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Turn a documents table into a Parquet table of padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="an unused path for the sequences"
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session("corpus pipeline")
    if filesystem.exists(spark, options.output):
        parser.error(f"{options.output} is in use")
    assemble_sequences(run(spark, options.data_dir)).write.parquet(options.output)


if __name__ == "__main__":
    main()
