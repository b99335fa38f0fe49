"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained and applied on Spark.

No pruning is applied. The highest-order n-grams are counted from the texts. Continuation counts and context totals
for each lower order are derived from the order above, with one shuffle per order. Entries are always partitioned by
their full key to avoid skew from common words. Tasks write their shards as sorted hash arrays.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    lengths_to_offsets,
    concat_ranges,
)
from shelfrank.llm.hash_arrays import HashTable, TableReader, look_up_key_lists
from shelfrank.llm.tallies import (
    PACKED_TALLY_SCHEMA,
    Tally,
    merge_packed_tallies,
    partition_tallies,
)
from shelfrank.llm.words import (
    Words,
    iter_chunks,
    hash_strings,
    apply_text_kernel,
    to_struct_array,
)
from shelfrank.model.arrays import to_lists
from shelfrank.operators.joins import lookup_join
from shelfrank.runtime import scratch_path, spill
from shelfrank.sources import filesystem

SCORE_TYPE = "struct<n_tokens: long, n_known: long, base_score: double, score: double, perplexity: double>"
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MAX_MAPPED_BYTES = 32 << 30

_CHUNK_BYTES = 2 << 20
# Id 0 is reserved for out-of-vocabulary words and id 1 for the start-of-text padding token.
_START, _FIRST_ID = 1, 2
# The end-of-text token is whitespace, so it cannot collide with a word.
_END_TOKEN = " "


@dataclass(frozen=True)
class _ModelLayout:
    """Storage layout of a model's tables.

    The vocabulary maps each word to its id and count. An n-gram record holds the raw count at the highest order and
    the continuation count (the number of distinct preceding words) at lower orders. Lower-order records also hold
    context statistics: the total count of the n-gram's extensions, and how many have a count of 1, 2 and 3+.
    """

    path: str
    order: int
    shard_bits: int

    @property
    def vocabulary(self) -> HashTable:
        return HashTable(
            f"{self.path}/words", max(self.shard_bits - 4, 0), width=2, rest_bytes=8
        )

    def ngrams(self, size: int) -> HashTable:
        shard_bits = (
            self.shard_bits
            if size > 1 or self.order == 1
            else self.vocabulary.shard_bits
        )
        return HashTable(
            f"{self.path}/{size}-grams",
            shard_bits,
            width=1 if size == self.order else 5,
        )

    @property
    def sizes(self) -> range:
        return range(1, self.order + 1)

    def padded(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text with start tokens. Return the padded ids and the positions of the original tokens."""
        positions = concat_ranges(
            lengths_to_offsets(lengths + self.order - 1)[:-1] + self.order - 1, lengths
        )
        sequence = np.full(
            positions[-1] + 1, _START, np.min_scalar_type(token_ids.max())
        )
        sequence[positions] = token_ids
        return sequence, positions


@dataclass(frozen=True)
class KneserNeyModel(_ModelLayout):
    """A persisted model. ``statistics`` holds, per order: distinct n-grams, total count, and counts of counts 1 to 4.

    ASCII letters are lowercased. Each text is split on ASCII whitespace and gets an end token, so a null or empty text
    has one token. Duplicate rows are counted every time they occur. The lowest order is interpolated with a uniform
    distribution over the vocabulary plus one unknown word, so a model trained on empty input scores every text 0.
    """

    train_tokens: int
    stored_bytes: int
    statistics: list[list[int]]

    def discounts(self, size: int) -> Sequence[float]:
        """Return the discounts for counts of 1, 2 and 3+ for n-grams of order ``size``."""
        count_freqs = self.statistics[size - 1][2:]
        if not all(count_freqs):
            return FALLBACK_DISCOUNTS
        scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
            for count in (1, 2, 3)
        ]
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def scores(
        self,
        vocab_records: np.ndarray,
        ngrams: Iterable[np.ndarray],
        lengths: np.ndarray,
    ) -> pa.StructArray:
        """Score texts from per-token vocabulary records and each order's records ending at every padded position."""
        _, positions = self.padded(vocab_records[:, 0], lengths)
        vocab_size, total, n1, n2, *_ = self.statistics[0]
        context = total, n1, n2, vocab_size - n1 - n2
        probabilities = np.full(len(positions), 1 / (vocab_size + 1))
        for size, records in enumerate(ngrams, 1):
            (total, *extension_counts), discounts, counts = (
                context,
                self.discounts(size),
                records[:, 0][positions],
            )
            backoff = sum(map(np.multiply, extension_counts, discounts))
            mass = (
                counts
                - np.take([0, *discounts], np.minimum(counts, 3).astype(np.uint8))
                + backoff * probabilities
            )
            np.divide(mass, total, out=probabilities, where=total > 0)
            context = records.take(positions - 1, axis=0).T[1:]
        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1]
        )
        score = sum_per_text(np.log10(probabilities))
        return to_struct_array(
            n_tokens=lengths,
            n_known=sum_per_text(vocab_records[:, 1] > 0, dtype=np.int64),
            base_score=sum_per_text(
                np.log10(
                    (vocab_records[:, 1] + 1.0) / (self.train_tokens + vocab_size + 1)
                )
            ),
            score=score,
            perplexity=10 ** (-score / lengths),
        )


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    path: str | None = None,
    *,
    text: str = "text",
    shard_bytes: int = 8 << 20,
) -> KneserNeyModel:
    """Train on all texts and persist the model, with roughly one shard per ``shard_bytes`` of text.

    ``path`` must not exist yet and must be accessible to PyArrow on all executors. It should be locally mounted if the
    vocabulary is large. If omitted, the model is kept in the shared scratch directory until the application exits.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    is_scratch = path is None
    path = path or scratch_path(spark, "language-model")
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} is in use")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    layout = _ModelLayout(path, order, (text_bytes // shard_bytes).bit_length())

    word_counts = texts.mapInArrow(partial(_count_words, layout), PACKED_TALLY_SCHEMA)
    shard_totals = _map_shards(
        word_counts, layout.vocabulary, partial(_store_words, layout), "tokens long"
    )
    train_tokens = shard_totals.agg(F.sum("tokens")).first()[0]
    tallies = texts.mapInArrow(partial(_count_ngrams, layout), PACKED_TALLY_SCHEMA)
    for size in reversed(layout.sizes):
        tallies = _map_shards(
            tallies,
            layout.ngrams(size),
            partial(_store_ngrams, layout, size),
            PACKED_TALLY_SCHEMA,
        )
    tallies.write.format("noop").mode("append").save()

    stat_names = ("bytes", "ngrams", "total", "n1", "n2", "n3", "n4")
    schema = ", ".join(f"{name} long" for name in ("size", *stat_names))
    shard_stats = spark.range(1 << layout.shard_bits).mapInArrow(
        partial(_summarize_shards, layout, stat_names), schema
    )
    order_stats = sorted(shard_stats.groupBy("size").sum(*stat_names).collect())
    stored_bytes = sum(row[1] for row in order_stats)
    statistics = [list(row[2:]) for row in order_stats]
    model = KneserNeyModel(
        path, order, layout.shard_bits, train_tokens, stored_bytes, statistics
    )
    filesystem.create_text(spark, f"{path}/model.json", json.dumps(asdict(model)))
    if is_scratch:
        filesystem.remove_at_exit(spark, path)
    return model


def load_kneser_ney(spark: SparkSession, path: str) -> KneserNeyModel:
    """Load the model written to ``path`` by a completed :func:`fit_kneser_ney` run."""
    return KneserNeyModel(
        **json.loads(filesystem.read_text(spark, f"{path}/model.json")) | {"path": path}
    )


def score_documents(
    model: KneserNeyModel,
    docs: DataFrame,
    *,
    text: str = "text",
    output: str = "lm",
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add a :data:`SCORE_TYPE` struct to ``docs`` as column ``output``, replacing any existing column of that name.

    ``score`` is the log10 probability of the whole text, ``base_score`` is the same under an add-one unigram model,
    and ``n_known`` counts the tokens seen in training. Workers memory-map the model to avoid a shuffle. If it is too
    large or not locally mounted, the n-grams are shuffled by shard instead. Both paths produce the same scores.
    """
    if model.stored_bytes <= max_mapped_bytes and model.vocabulary.can_be_mapped:
        readers = [
            TableReader(table)
            for table in (model.vocabulary, *map(model.ngrams, model.sizes))
        ]
        scores = apply_text_kernel(
            partial(_score_locally, model, readers), text, SCORE_TYPE, _CHUNK_BYTES
        )
        return docs.withColumn(output, scores)
    text_hash = F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("owner")
    scores = _score_with_shuffle(
        model,
        docs.select(text_hash, F.col(text).alias("text")).dropDuplicates(["owner"]),
    )
    keyed_docs = docs.select(
        text_hash, F.struct("*").alias("row"), F.spark_partition_id().alias("origin")
    )
    scored = lookup_join(keyed_docs, spill(scores), "owner", "inner", salt="origin")
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop(output).columns
    ]
    return scored.select(*passthrough_cols, F.col("scores").alias(output))


def _score_locally(
    model: KneserNeyModel, readers: list[TableReader], texts: pa.Array
) -> pa.StructArray:
    hashes, codes, lengths = _tokenize(texts)
    vocab_records = readers[0].look_up(_keys(hashes, 1)).take(codes, axis=0)
    sequence, _ = model.padded(vocab_records[:, 0], lengths)
    return model.scores(
        vocab_records,
        (readers[size].look_up(_keys(sequence, size)) for size in model.sizes),
        lengths,
    )


def _score_with_shuffle(model: KneserNeyModel, texts: DataFrame) -> DataFrame:
    def unpack(records: pa.Array, table: HashTable) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.asarray(pc.list_value_length(records), np.int64) // table.width
        return np.asarray(records.flatten()).reshape(-1, table.width), lengths

    def build_word_keys(texts: pa.Array) -> pa.Array:
        hashes, codes, lengths = _tokenize(texts)
        return to_lists(lengths, pa.array(_keys(hashes, 1)[codes].view(np.int64)))

    @F.arrow_udf("array<long>")
    def build_ngram_keys(records: pa.Array, sizes: pa.Array) -> pa.Array:
        vocab_records, lengths = unpack(records, model.vocabulary)
        keys = _keys(model.padded(vocab_records[:, 0], lengths)[0], sizes[0].as_py())
        return to_lists(lengths + model.order - 1, pa.array(keys.view(np.int64)))

    @F.arrow_udf(SCORE_TYPE)
    def compute_scores(*records: pa.Array) -> pa.Array:
        vocab_records, lengths = unpack(records[0], model.vocabulary)
        return model.scores(
            vocab_records,
            (unpack(records[size], model.ngrams(size))[0] for size in model.sizes),
            lengths,
        )

    key_lists = spill(
        texts.select(
            "owner",
            apply_text_kernel(build_word_keys, "text", "array<long>").alias("keys"),
        )
    )
    joined = vocab_lookups = spill(look_up_key_lists(model.vocabulary, key_lists))
    for size in model.sizes:
        key_lists = vocab_lookups.select(
            "owner", build_ngram_keys("records", F.lit(size)).alias("keys")
        )
        joined = joined.join(
            look_up_key_lists(model.ngrams(size), key_lists).toDF(
                "owner", f"records_{size}"
            ),
            "owner",
        )
    return joined.select("owner", compute_scores(*joined.columns[1:]).alias("scores"))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = np.append(
        hash_strings(words.distinct), hash_strings(pa.array([_END_TOKEN]))
    )
    return (
        hashes,
        np.insert(words.codes, words.first[1:], len(words.distinct)),
        words.counts + 1,
    )


def _keys(sequence: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram ending at each position."""
    return hash_rows(
        [np.roll(sequence, lag) for lag in reversed(range(size))], len(sequence)
    )


def _map_shards(
    tallies: DataFrame, table: HashTable, write_shard: Callable, schema: str
) -> DataFrame:
    """Call ``write_shard(shard, batches)`` for every shard of a table, including empty ones, one task per shard."""

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return write_shard(key[0].as_py(), batches)

    n_shards = 1 << table.shard_bits
    tallies = tallies.union(
        tallies.sparkSession.range(n_shards).selectExpr("int(id)", "binary(NULL)")
    )
    return (
        tallies.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def _count_words(
    layout: _ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens = (
        _tokenize(texts)
        for batch in batches
        for _, texts in iter_chunks(batch["text"], _CHUNK_BYTES)
    )
    tallies = (
        [hashes, downcast_unsigned(np.bincount(codes))] for hashes, codes, _ in tokens
    )
    return partition_tallies(tallies, 1, layout.vocabulary)


def _store_words(
    layout: _ModelLayout, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a vocabulary shard.

    Frequent words get small ids, which compress well. Ids are interleaved across shards, so no coordination is needed.
    """
    keys, (_, counts) = merge_packed_tallies(batches, 1, 2)
    ids = np.empty_like(keys)
    ids[np.argsort(~counts, kind="stable")] = (
        (np.arange(len(ids)) << layout.vocabulary.shard_bits) + shard + _FIRST_ID
    )
    layout.vocabulary.write(shard, keys, [ids, counts])
    yield pa.record_batch({"tokens": [int(counts.sum())]})


def _count_ngrams(
    layout: _ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = TableReader(layout.vocabulary)

    def extract_ngrams(texts: pa.Array) -> Tally:
        hashes, codes, lengths = _tokenize(texts)
        sequence, positions = layout.padded(
            vocabulary.look_up(_keys(hashes, 1))[:, 0][codes], lengths
        )
        word_ids = [sequence[positions - lag] for lag in reversed(range(layout.order))]
        return [*word_ids, np.ones(len(positions), np.uint8)]

    tallies = (
        extract_ngrams(texts)
        for batch in batches
        for _, texts in iter_chunks(batch["text"], _CHUNK_BYTES)
    )
    return partition_tallies(tallies, layout.order, layout.ngrams(layout.order))


def _store_ngrams(
    layout: _ModelLayout, size: int, shard: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write an n-gram shard and emit suffix and context counts for the next lower order."""
    table = layout.ngrams(size)
    keys, tally = merge_packed_tallies(batches, size, size + table.width)
    table.write(shard, keys, tally[size:])
    if size > 1:
        nonzero_rows = np.flatnonzero(tally[size])
        *word_ids, counts = (column[nonzero_rows] for column in tally[: size + 1])
        zeros = np.zeros(len(counts), np.uint8)
        suffixes = [*word_ids[1:], zeros + 1, zeros, zeros, zeros, zeros]
        contexts = [*word_ids[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
        for lower_order_tally in (suffixes, contexts):
            yield from partition_tallies(
                [lower_order_tally], size - 1, layout.ngrams(size - 1)
            )


def _summarize_shards(
    layout: _ModelLayout, figures: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for size in (
            size
            for size in layout.sizes
            if shard_id < 1 << layout.ngrams(size).shard_bits
        ):
            shard = layout.ngrams(size).read(shard_id)
            counts = shard.records[shard.codes, 0].astype(np.int64)
            count_freqs = np.bincount(np.minimum(counts, 5), minlength=6)
            values = [
                shard.nbytes,
                count_freqs[1:].sum(),
                counts.sum(),
                *count_freqs[1:5],
            ]
            yield pa.record_batch(
                {"size": [size]}
                | {name: [int(value)] for name, value in zip(figures, values)}
            )
