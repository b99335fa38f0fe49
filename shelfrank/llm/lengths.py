"""Exact histogram of document lengths, measured in tokens.

The corpus is tokenized once and aggregated to one row per distinct length, which is at most about ``sqrt(2 N)`` rows
for N tokens. All statistics are derived from suffix sums over the histogram, without rescanning the texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.encoding import Encoder, broadcast_tokenizer
from shelfrank.runtime import materialize

_LENGTHS_PER_BAND = 1024


def token_count(
    spark: SparkSession, text: Column | str, tokenizer_path: str | None = None
) -> Column:
    """Count the tokens in the full text, excluding special tokens. Returns 0 for null or empty text."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_broadcast.value)
        return (
            pa.array(encoded.lengths)
            for texts in batches
            for encoded in encoder.encode(texts)
        )

    return count(text)


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths. ``rows`` has one row per distinct ``length``, with its count in ``n_docs``.

    ``longer_docs`` and ``longer_tokens`` sum over all greater lengths; ``total_docs`` and ``total_tokens`` are constant
    across rows. Duplicate input rows are counted. Empty input yields no rows, zero totals and no quantiles.
    """

    rows: DataFrame

    @classmethod
    def of_texts(
        cls, docs: DataFrame, tokenizer_path: str | None = None, *, text: str = "text"
    ) -> "LengthHistogram":
        """Build the histogram from the :func:`token_count` of each document."""
        return cls.of_lengths(
            docs, token_count(docs.sparkSession, text, tokenizer_path)
        )

    @classmethod
    def of_lengths(cls, docs: DataFrame, length: Column) -> "LengthHistogram":
        """Build the histogram from a length column, treating nulls as 0.

        Suffix sums are computed within length bands and then across bands, to avoid a window over the whole histogram.
        """
        length = F.coalesce(length.cast("long"), F.lit(0)).alias("length")
        counts = materialize(
            docs.select(length).groupBy("length").agg(F.count("*").alias("docs"))
        ).withColumns(
            {
                "tokens": F.col("length") * F.col("docs"),
                "band": F.floor(F.col("length") / _LENGTHS_PER_BAND),
            }
        )
        band_totals = counts.groupBy("band").agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")
        )
        across_bands = Window.orderBy(F.desc("band"))
        within_band = Window.partitionBy("band").orderBy(F.desc("length"))
        all_bands = across_bands.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        metrics = ("docs", "tokens")
        band_offsets = band_totals.select(
            "band",
            *(
                (F.sum(c).over(across_bands) - F.col(c)).alias(f"{c}_above")
                for c in metrics
            ),
            *(F.sum(c).over(all_bands).alias(f"total_{c}") for c in metrics),
        )
        suffix_sums = [
            (F.sum(c).over(within_band) - F.col(c) + F.col(f"{c}_above")).alias(
                f"longer_{c}"
            )
            for c in metrics
        ]
        columns = [
            "length",
            F.col("docs").alias("n_docs"),
            *suffix_sums,
            "total_docs",
            "total_tokens",
        ]
        return cls(counts.join(band_offsets, "band").select(*columns))

    def profile(self) -> DataFrame:
        """Add ``quantile`` (the empirical CDF) and ``truncated_tokens`` (tokens retained when truncating to a length).

        Between consecutive rows, ``truncated_tokens`` grows by ``longer_docs`` per extra token of context, so the
        retained total can be derived for any limit.
        """
        retained_tokens = (
            F.col("total_tokens")
            - F.col("longer_tokens")
            + F.col("longer_docs") * F.col("length")
        )
        cdf = (F.col("total_docs") - F.col("longer_docs")) / F.col("total_docs")
        return self.rows.withColumns(
            {"quantile": cdf, "truncated_tokens": retained_tokens}
        )

    def totals(self) -> DataFrame:
        """Return a single row with ``total_docs`` and ``total_tokens``."""
        return self.rows.agg(
            *(F.max(name).alias(name) for name in ("total_docs", "total_tokens"))
        ).fillna(0)

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each ``share`` in [0, 1], return the smallest ``length`` covering at least that fraction of documents."""
        cum_docs = F.col("total_docs") - F.col("longer_docs")
        rank = F.greatest(
            F.ceil(F.col("share").cast("decimal(16, 15)") * F.col("total_docs")),
            F.lit(1),
        )
        exploded = self.rows.withColumn(
            "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
        )
        return exploded.where(
            rank.between(cum_docs - F.col("n_docs") + 1, cum_docs)
        ).select("share", "length")

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Count documents over each context ``limit`` (``truncated_docs``) and tokens retained (``truncated_tokens``).

        Both come from the row with the smallest length above the limit. If there is none, nothing is truncated.
        """
        exploded = self.rows.withColumn(
            "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        doc_count = F.col("longer_docs") + F.col("n_docs")
        dropped = (
            F.col("longer_tokens")
            + F.col("n_docs") * F.col("length")
            - doc_count * F.col("limit")
        )
        over_limit = F.when(F.col("length") > F.col("limit"), F.col("length"))
        return exploded.groupBy("limit").agg(
            F.coalesce(F.min_by(doc_count, over_limit), F.lit(0)).alias(
                "truncated_docs"
            ),
            (
                F.max("total_tokens")
                - F.coalesce(F.min_by(dropped, over_limit), F.lit(0))
            ).alias("truncated_tokens"),
        )
