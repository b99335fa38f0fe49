"""Joins that handle data skew, where one key holds a large share of the rows.

A table is broadcast only after its size has been measured. Above the broadcast limit, hot keys are salted.
The ``lane`` column holds a row's salt bucket, and ``lanes`` holds the number of salt buckets for its key.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import partial, reduce
from typing import NamedTuple, Self
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from shelfrank.functions.numbers import sum_columns, total
from shelfrank.runtime import materialize, run_concurrently, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.shelfrank.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Fixed overhead per value, and per row once it is stored in a hash table.
_SLOT_BYTES, _ROW_BYTES = 8, 32
# A hot key is split into salt buckets of about a quarter of an average partition each.
_SALT_BUCKETS_PER_PARTITION = 4
_MAX_SALT_BUCKETS = 100_000
# This many sketch counters per salt bucket limits the error in a key's count to a small fraction of a bucket.
_COUNTERS_PER_LANE, _MIN_COUNTERS = 10, 4096
# Each key sets four bits in one 64-bit Bloom filter word. Each bit position uses six bits of the key's hash.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_BIT_ADDRESS = 6


class TableSize(NamedTuple):
    """A table's row count and in-memory size in bytes."""

    rows: int
    bytes: int


_known_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that may be broadcast or held in full by a single task."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def measure_size(rows: DataFrame) -> TableSize:
    """Measure a table in one pass, unless its size is cached. Spark's plan estimates rely on compressed sizes."""
    return _known_sizes.get(rows) or TableSize(
        *rows.agg(*_size_aggregates(rows)).first()
    )


def materialize_with_size(
    rows: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize ``rows`` and measure their size in the same pass. Intended for lookup tables."""
    observation = Observation()
    materialized = materialize_fn(rows.observe(observation, *_size_aggregates(rows)))
    return with_known_size(materialized, TableSize(**observation.get))


def with_known_size(materialized: DataFrame, size: TableSize) -> DataFrame:
    """Cache the size of a materialized table so it is not measured again, and return the table."""
    _known_sizes[materialized] = size
    return materialized


def _size_aggregates(rows: DataFrame) -> list[Column]:
    row_bytes = _ROW_BYTES + sum_columns(
        _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    return [F.count("*").alias("rows"), total(row_bytes).alias("bytes")]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = F.array_size(value) * _SLOT_BYTES
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum_columns(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + _SLOT_BYTES


def is_small(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows`` is within the broadcast limit."""
    return measure_size(rows).bytes <= get_broadcast_limit(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` fit the limit, otherwise sort-merge. For join keys that cannot be skewed."""
    return F.broadcast(rows) if is_small(rows) else rows.hint("merge")


def get_salt_bucket_budget(spark: SparkSession) -> int:
    """Return the number of salt buckets that an entire table would fill."""
    return min(
        _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SALT_BUCKETS
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys too large for one task, returning ``key_hash``, ``key_rows`` and the salt bucket count ``lanes``.

    Counts are estimated with a frequent-items sketch, so each task's shuffle output stays small at any cardinality.
    Each hot key fills over one bucket, so there are fewer than :func:`get_salt_bucket_budget`, few enough to broadcast.
    """
    budget = get_salt_bucket_budget(rows.sparkSession)
    top_keys = F.expr(
        f"approx_top_k(key_hash, {budget}, {max(_COUNTERS_PER_LANE * budget, _MIN_COUNTERS)})"
    )
    key_counts = (
        rows.select(F.xxhash64(*keys).alias("key_hash"))
        .agg(top_keys.alias("frequent"), F.count("*").alias("all_rows"))
        .select(F.inline("frequent").alias("key_hash", "key_rows"), "all_rows")
    )
    bucket_count = F.ceil(F.col("key_rows") / F.col("all_rows") * budget)
    return materialize(
        key_counts.select("key_hash", "key_rows", bucket_count.alias("lanes")).where(
            F.col("lanes") > 1
        )
    )


def with_bloom_filter_flag(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for all ``facts`` whose keys are in ``lookup``, plus some false positives.

    A Bloom filter avoids shuffling the facts. Its size is capped at the broadcast limit, so the false positive rate
    rises if the lookup outgrows it. Pass a materialized lookup, such as one from :func:`materialize_with_size`.
    """
    key_count = measure_size(lookup).rows
    if not key_count:
        # A literal lets Spark prune a scan that would only look for candidate matches.
        return facts.withColumn(output_col, F.lit(False))
    max_words = get_broadcast_limit(facts.sparkSession) // (
        _ROW_BYTES + 2 * _SLOT_BYTES
    )
    word_count = max(min(key_count // _KEYS_PER_WORD, max_words), 1)
    key_hash = F.xxhash64(
        *(F.col(key).cast(facts.schema[key].dataType) for key in keys)
    ).alias("key_hash")
    word_index = F.pmod(
        F.shiftright("key_hash", _BITS_PER_KEY * _BIT_ADDRESS), F.lit(word_count)
    )
    shifts = range(0, _BITS_PER_KEY * _BIT_ADDRESS, _BIT_ADDRESS)
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))")
        for shift in shifts
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    filter_words = (
        lookup.select(key_hash)
        .groupBy(word_index.alias("filter_no"))
        .agg(F.bit_or(key_mask).alias("filter_word"))
    )
    joined = facts.select("*", key_hash).join(
        F.broadcast(materialize(filter_words)), word_index == F.col("filter_no"), "left"
    )
    might_contain = F.zeroifnull("filter_word").bitwiseAND(key_mask) == key_mask
    return joined.withColumn(output_col, might_contain).drop(
        "key_hash", *filter_words.columns
    )


def explode_salt_buckets() -> Column:
    """Replicate each row once per salt bucket, numbered from 0 to ``lanes - 1``."""
    return F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))


class _SaltBuckets(NamedTuple):
    """Salt buckets for the ``hot`` values of ``keys``, written to ``column``. All other values use bucket 0."""

    keys: Sequence[str]
    hot: DataFrame
    column: str

    def deal(self, rows: DataFrame, salt: str) -> DataFrame:
        """Assign each row to one salt bucket. The assignment is deterministic, so task retries are safe."""
        return self._assign(rows, F.pmod(F.xxhash64(salt), "lanes"))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._assign(rows, explode_salt_buckets())

    def _assign(self, rows: DataFrame, bucket: Column) -> DataFrame:
        joined = rows.join(
            F.broadcast(self.hot), F.xxhash64(*self.keys) == F.col("key_hash"), "left"
        )
        return (
            joined.fillna({"lanes": 1})
            .withColumn(self.column, bucket)
            .drop(*self.hot.columns)
        )


class SaltedFacts:
    """A fact table whose hot keys are salted for joins. The ``salt`` column must vary within a key."""

    def __init__(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        salt: str,
        hot_keys: DataFrame | None = None,
    ) -> None:
        self._keys = list(keys)
        self._lanes = _SaltBuckets(
            keys, find_hot_keys(facts, keys) if hot_keys is None else hot_keys, "lane"
        )
        self._dealt = self._lanes.deal(facts, salt)

    def join(
        self, lookup: DataFrame, how: str, lookup_salt: str | None = None
    ) -> DataFrame:
        """Join to ``lookup``, replicating only its hot-key rows, once per salt bucket.

        With ``lookup_salt``, keys that are hot in the lookup are also salted, and the matching facts are replicated.
        """
        facts = self._dealt
        lookup = lookup.dropna(subset=self._keys)
        bucket_cols = ["lane"]
        if lookup_salt:
            lookup_buckets = _SaltBuckets(
                self._keys, find_hot_keys(lookup, self._keys), "lookup_lane"
            )
            facts = lookup_buckets.copy(facts)
            lookup = lookup_buckets.deal(lookup, lookup_salt)
            bucket_cols.append(lookup_buckets.column)
        return facts.join(
            self._lanes.copy(lookup).hint("merge"), [*self._keys, *bucket_cols], how
        ).drop(*bucket_cols)

    def persist(self) -> None:
        """Cache the facts partitioned and sorted by join key, so that repeated joins shuffle only the lookup side."""
        join_keys = [*self._keys, "lane"]
        num_partitions = get_shuffle_partitions(self._dealt.sparkSession)
        self._dealt = (
            self._dealt.repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        self._dealt.count()

    def unpersist(self) -> None:
        """Release the cache."""
        self._dealt.unpersist()


class SaltedKeySums:
    """Sums of ``terms`` per ``key`` that can be added to the source rows with a single shuffle.

    Regular keys are summed with a window. Hot keys are salted by ``salt``, and their sums are broadcast.
    Hot-key sums are also grouped by the ``by`` columns, which should have low cardinality, for use with :meth:`where`.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        terms: Mapping[str, Column],
        salt: str,
        by: Sequence[str] = (),
    ) -> None:
        self._key = key
        self._terms = terms
        self._salt = salt
        self._by = by
        self._lanes = _SaltBuckets([key], find_hot_keys(rows, [key]), "lane")
        hot_rows = rows.join(
            F.broadcast(self._lanes.hot), F.xxhash64(key) == F.col("key_hash"), "semi"
        )
        sums = F.struct(*(F.sum(term).alias(name) for name, term in terms.items()))
        self._hot_sums = materialize(
            hot_rows.groupBy(key, *by).agg(sums.alias("hot_sums"))
        )

    def where(self, condition: Column) -> Self:
        """Return the sums for rows matching ``condition`` on the ``by`` columns, without rescanning the data."""
        filtered = copy(self)
        filtered._hot_sums = self._hot_sums.where(condition)
        return filtered

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add one sum column per term to the source rows, which may have extra columns. Null keys get null sums."""
        key, hot_sums = F.col(self._key), self._hot_sums
        if self._by:
            combined_sums = F.struct(
                *(F.sum(F.col("hot_sums")[name]).alias(name) for name in self._terms)
            )
            hot_sums = hot_sums.groupBy(key).agg(combined_sums.alias("hot_sums"))
        bucket_window = Window.partitionBy(key, "lane").orderBy(self._salt)
        unbounded_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            name: F.when(key.isNotNull(), F.coalesce(F.col("hot_sums")[name], name))
            for name in self._terms
        }
        return (
            self._lanes.deal(rows, self._salt)
            .repartition(key, "lane")
            .withColumns(
                {
                    name: F.sum(term).over(unbounded_window)
                    for name, term in self._terms.items()
                }
            )
            .join(F.broadcast(hot_sums), self._key, "left")
            .withColumns(sums)
            .drop("lane", "hot_sums")
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    salt: str,
    lookup_salt: str | None = None,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` table; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    A small lookup is broadcast; a large one uses :class:`SaltedFacts`. Measuring it takes an extra pass, so materialize
    it first (see :func:`materialize_with_size`). Set ``lookup_salt`` for inner joins to a lookup with duplicate keys.
    If the facts are expensive to recompute, pass ``fact_keys``, a table with the same keys, for hot key detection.
    """
    _check_join_type(how, lookup_salt)
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(facts if fact_keys is None else fact_keys, keys)
    return SaltedFacts(facts, keys, salt, hot_keys).join(lookup, how, lookup_salt)


def join_users_and_products(
    facts: DataFrame,
    users: DataFrame,
    products: DataFrame,
    how: str,
    *,
    salt: str | None = None,
    products_salt: str | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join on ``user_id``, then ``product_id``, as in :func:`lookup_join`. Facts with duplicate pairs need a ``salt``.

    Hot keys are detected on the original ``facts`` to avoid computing the first join twice. Disable ``may_broadcast``
    when the facts are no larger than the lookups, as shuffling the facts is then cheaper than collecting the lookups.
    """
    _check_join_type(how, products_salt)
    join_specs = [
        (users, "user_id", salt or "product_id", None),
        (products, "product_id", salt or "user_id", products_salt),
    ]
    broadcast_flags = [False, False]
    if may_broadcast:
        broadcast_flags = run_concurrently(
            facts.sparkSession, partial(is_small, users), partial(is_small, products)
        )
    joined = facts
    for should_broadcast, (lookup, key, fact_salt, lookup_salt) in zip(
        broadcast_flags, join_specs
    ):
        if should_broadcast:
            joined = joined.join(F.broadcast(lookup), key, how)
        else:
            joined = SaltedFacts(
                joined, [key], fact_salt, find_hot_keys(facts, [key])
            ).join(lookup, how, lookup_salt)
    return joined.select(*facts.columns, *joined.drop(*facts.columns).columns)


def _check_join_type(how: str, lookup_salt: str | None) -> None:
    # The join must not preserve unmatched rows from a replicated side, or they would appear once per salt bucket.
    if how not in (("inner",) if lookup_salt else ("inner", "left", "semi", "anti")):
        raise ValueError(f"This lookup join cannot be of type {how!r}")
