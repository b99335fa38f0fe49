"""Exact top-k product search for many query vectors, without scoring all pairs.

The factor space is partitioned into bounding boxes, whose corners give a lower bound on the cost of their contents. A
query expands boxes in bound order and stops when none can improve its results (branch and bound; Ram and Gray, 2012).

The index has two levels. The top-level boxes are catalogue shards, each small enough for one task: Spark routes
queries to the shards that cannot be pruned and merges the results. Within a shard, a task does the same with smaller
boxes. A catalogue that fits in a single shard is broadcast instead. All boxes are built once.
"""

import math
import pickle
from collections.abc import Iterator
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.model.arrays import to_matrix
from shelfrank.model.box_search import BoxSearch, Cost
from shelfrank.operators.joins import (
    get_broadcast_limit,
    explode_salt_buckets,
    lookup_join,
    measure_size,
    materialize_with_size,
)
from shelfrank.operators.ordering import with_row_index
from shelfrank.runtime import (
    broadcast_with_code,
    materialize,
    get_shuffle_partitions,
    spill,
)

_HITS_TYPE = "array<struct<cost: double, product_id: string>>"
_RESULT_SCHEMA = f"query_id string, hits {_HITS_TYPE}"
# Approximate size of one query, hit or excluded id when sent to or from a task.
_ENTRY_BYTES = 32
# Growth factor per pass for the number of shards a query may probe.
_REACH_GROWTH = 4


class ProductIndex(Protocol):
    """An index over product factors, built once and reused across searches."""

    def search(
        self, queries: DataFrame, excluded: DataFrame, all_indexed: bool = False
    ) -> DataFrame:
        """Return each query's ``hits``: the ``k`` lowest-``cost`` products, or all if fewer, with ties broken by id.

        ``queries`` has a unique ``query_id``, ``factors`` and ``k``. ``excluded`` has the distinct pairs of
        ``query_id`` and ``product_id`` to omit from the results. Set ``all_indexed`` if every excluded product is in
        the index, to skip the check that broadcasts the product ids through the driver.
        """


def index_products(
    products: DataFrame, rank: int, cost: Cost, shards: DataFrame | None = None
) -> ProductIndex:
    """Index a stored or materialized table of ``product_id`` and ``factors``, reusing saved ``shards`` if given."""
    shards = shard_products(products, rank) if shards is None else shards
    return (
        _BroadcastIndex(products, rank, cost)
        if shards is None
        else _ShardedIndex(shards, rank, cost)
    )


def shard_products(products: DataFrame, rank: int) -> DataFrame | None:
    """Add a ``shard`` column, or return None if one shard suffices. Sorts once per component, so save the result."""
    size = measure_size(products)
    limit = get_broadcast_limit(products.sparkSession)
    if size.bytes <= limit:
        return None
    return _assign_shards(
        products, rank, size.rows, shard_rows=max(size.rows * limit // size.bytes, 1)
    )


class _BroadcastIndex:
    def __init__(self, products: DataFrame, rank: int, cost: Cost) -> None:
        self._ids = products.select("product_id")
        self._shared = broadcast_with_code(
            products.sparkSession, BoxSearch(products.toArrow(), rank, cost)
        )

    def search(
        self, queries: DataFrame, excluded: DataFrame, all_indexed: bool = False
    ) -> DataFrame:
        broadcast_index = self._shared

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                result
                for batch in batches
                for result in broadcast_index.value.answer(batch)
            )

        # Dropping unknown products caps even the most active user's exclusion list at the measured catalogue size.
        known_excluded = (
            excluded
            if all_indexed
            else excluded.join(F.broadcast(self._ids), "product_id", "semi")
        )
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        by_query = known_excluded.repartition(num_partitions, "query_id").groupBy(
            "query_id"
        )
        exclusions = by_query.agg(F.collect_list("product_id").alias("excluded"))
        search_input = queries.repartition(num_partitions, "query_id").join(
            exclusions.hint("merge"), "query_id", "left"
        )
        return search_input.mapInArrow(search_batches, _RESULT_SCHEMA)


class _ShardedIndex:
    """A sharded index. Each shard's id is its smallest product id, so it sorts against hits just like a product."""

    def __init__(self, shards: DataFrame, rank: int, cost: Cost) -> None:
        def build_shard_index(shard: pa.Table) -> pa.Table:
            ids = shard["product_id"].to_pylist()
            vectors = to_matrix(shard["factors"], rank)
            serialized_index = cloudpickle.dumps(BoxSearch(shard, rank, cost))
            row = {
                "shard": min(ids),
                "low": vectors.min(axis=0),
                "high": vectors.max(axis=0),
            }
            return pa.Table.from_pylist([row | {"ids": ids, "boxes": serialized_index}])

        schema = "shard string, low array<double>, high array<double>, ids array<string>, boxes binary"
        shard_indexes = materialize(
            shards.groupBy("shard").applyInArrow(build_shard_index, schema)
        )
        self._shards = shard_indexes.select("shard", "boxes")
        self._places = materialize_with_size(
            shard_indexes.select(F.explode("ids").alias("product_id"), "shard")
        )
        # Collects only one row per shard, and each shard holds about one broadcast limit of catalogue data.
        shard_bounds = shard_indexes.selectExpr(
            "shard AS product_id", "low AS factors", "high"
        ).toArrow()
        self._router = broadcast_with_code(
            shards.sparkSession, BoxSearch(shard_bounds, rank, cost)
        )

    def search(
        self, queries: DataFrame, excluded: DataFrame, all_indexed: bool = False
    ) -> DataFrame:
        routed = lookup_join(
            spill(excluded), self._places, "product_id", "inner", salt="query_id"
        )
        exclusions = materialize(
            routed.groupBy("query_id", "shard").agg(
                F.collect_list("product_id").alias("excluded")
            )
        )

        state = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "query_id"
        )
        state = state.withColumn("hits", F.array().cast(_HITS_TYPE))
        finished, probed = [], 0
        while True:
            probe_limit = _REACH_GROWTH * probed + 1
            state = materialize(
                state.withColumn("shards", self._promising_shards(probed, probe_limit))
            )
            finished.append(
                state.where(F.size("shards") == 0).select("query_id", "hits")
            )
            state = state.where(F.size("shards") > 0)
            if state.isEmpty():
                return reduce(DataFrame.union, finished)
            probes = state.select(
                "query_id", "factors", "k", F.explode("shards").alias("shard")
            )
            shard_results = self._visit(
                materialize(probes.join(exclusions, ["query_id", "shard"], "left"))
            )
            new_hits = shard_results.groupBy("query_id").agg(
                F.flatten(F.collect_list("hits")).alias("found")
            )
            top_k = F.slice(F.sort_array(F.concat("hits", "found")), 1, F.col("k"))
            state = state.join(new_hits, "query_id").select(
                *queries.columns, top_k.alias("hits")
            )
            probed = probe_limit

    def _promising_shards(self, start: int, stop: int) -> Column:
        """Return the shards ranked ``start`` to ``stop`` for each query that could still improve its hits."""
        router = self._router

        @F.arrow_udf(_HITS_TYPE)
        def rank_shards(factors: pa.Array) -> pa.Array:
            count = len(factors)
            cols = {
                "query_id": np.arange(count),
                "factors": factors,
                "k": np.full(count, stop),
            }
            results = router.value.answer(
                pa.record_batch(
                    cols | {"excluded": pa.nulls(count, pa.list_(pa.string()))}
                )
            )
            return (
                pa.Table.from_batches(results)
                .sort_by("query_id")["hits"]
                .combine_chunks()
            )

        def can_improve_hits(shard: Column) -> Column:
            return (F.col("k") > 0) & F.coalesce(
                shard < F.get("hits", F.col("k") - 1), F.lit(True)
            )

        return F.filter(
            F.slice(rank_shards("factors"), start + 1, stop - start), can_improve_hits
        )["product_id"]

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Search each query-shard pair. To handle skew, hot shards are replicated across salt buckets by load."""
        spark = probes.sparkSession

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            index = pickle.loads(shard["boxes"][0].as_buffer())
            results = [
                result
                for batch in queries.to_batches()
                for result in index.answer(batch)
            ]
            return pa.Table.from_batches(results) if results else pa.table({})

        load_bytes = _ENTRY_BYTES * F.sum(
            F.col("k").cast("bigint") + 1 + F.zeroifnull(F.array_size("excluded"))
        )
        bucket_count = F.least(
            F.ceil(load_bytes / get_broadcast_limit(spark)), F.count("*")
        )
        buckets = F.broadcast(
            materialize(probes.groupBy("shard").agg(bucket_count.alias("lanes")))
        )
        salted_probes = probes.join(buckets, "shard").withColumn(
            "lane", F.pmod(F.xxhash64("query_id"), "lanes")
        )
        # The queries may be the products themselves; fresh column ids avoid an ambiguous self-join.
        replicas = (
            self._shards.toDF(*self._shards.columns)
            .join(buckets, "shard")
            .withColumn("lane", explode_salt_buckets())
        )
        grouped_probes, grouped_shards = (
            df.drop("lanes")
            .repartition(get_shuffle_partitions(spark), "shard", "lane")
            .groupBy("shard", "lane")
            for df in (salted_probes, replicas)
        )
        return grouped_probes.cogroup(grouped_shards).applyInArrow(
            search_shard, _RESULT_SCHEMA
        )


def _assign_shards(
    products: DataFrame, rank: int, row_count: int, shard_rows: int
) -> DataFrame:
    """Add a ``shard`` of at most ``shard_rows`` neighbouring vectors (Sort-Tile-Recursive; Leutenegger et al., 1997).

    Products are partitioned into slabs along the first component, each slab along the second, and so on. Splits use
    row position rather than value, so duplicate vectors cannot produce an oversized shard.
    """
    shards_per_slab = math.ceil(row_count / shard_rows)
    tiled = products.withColumn("shard", F.lit(0).cast("bigint"))
    for component in range(rank):
        if shards_per_slab > 1:
            shards_per_slab = math.ceil(
                shards_per_slab / math.ceil(shards_per_slab ** (1 / (rank - component)))
            )
            indexed = with_row_index(
                tiled, ["shard", F.col("factors")[component], "product_id"], "position"
            )
            slab = F.floor(F.col("position") / (shards_per_slab * shard_rows))
            tiled = indexed.withColumn("shard", slab).drop("position")
    return tiled
