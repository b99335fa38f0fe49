"""Exact top-k inner product search using vector-approximation files (VA-files; Weber, Schek and Blott, 1998).

Each block of vectors quantises every dimension into equal-frequency cells and stores one byte per component. Scanning
the cells gives a lower and an upper bound on every score. Distance is the negated score. Exact vectors are read in
ascending order of their distance lower bound, until no remaining candidate can reach the top k.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.arrays import concat_ranges
from shelfrank.model.arrays import from_matrix, owners
from shelfrank.operators.joins import measure_size
from shelfrank.runtime import spill

_FILE_SCHEMA = "ids array<long>, vectors array<long>, cells binary, lows array<long>, highs array<long>"
_QUERY_SCHEMA = "query_ids array<long>, queries array<long>"
_RESULT_SCHEMA = "query_id long, vec_id long, score long"
# Squared norms below this limit guarantee that no inner product overflows a long.
_MAX_SQUARED_NORM = float(1 << 62)
_BOUNDS_BATCH_SIZE = 1 << 20


def to_fixed_point(vector: Column | str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision. Non-finite or overflowing values become null."""

    def convert(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, convert)


@dataclass(frozen=True)
class ApproximationFiles:
    """A VA-file index of integer vectors. ``files`` has one row per block, spread over ``lanes`` partitions.

    Vector and query rows are dropped if the id, the vector or any component is null, or if the norm is so large that a
    score could overflow a long. Vectors with fewer dimensions are zero-padded. Other columns are ignored.
    """

    files: DataFrame
    lanes: int
    block_rows: int
    lane_bytes: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_col: str,
        vector_col: Column | str,
        cell_bits: int = 5,
        block_rows: int = 8192,
        lane_bytes: int = 32 << 20,
    ) -> "ApproximationFiles":
        """Index every row. Partitioning is round-robin, so duplicate vectors cannot cause skew.

        Each task holds one partition of vectors and one of queries, each at most about ``lane_bytes`` in size.
        """
        if not 1 <= cell_bits <= 8:
            raise ValueError("A cell number takes 1 to 8 bits")
        size = measure_size(rows.select(vector_col).toDF("vector"))
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            size.bytes // lane_bytes + 1, min(size.rows // block_rows + 1, cores)
        )
        partitioned = _filter_valid_vectors(rows, id_col, vector_col).repartition(
            num_partitions
        )
        files = partitioned.mapInArrow(
            partial(_build_approximation_files, cell_bits, block_rows), _FILE_SCHEMA
        )
        return cls(
            spill(files.withColumn("lane", F.spark_partition_id())),
            num_partitions,
            block_rows,
            lane_bytes,
        )

    def search(
        self, queries: DataFrame, id_col: str, vector_col: Column | str, k: int = 5
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Ties are broken by the smaller id. Rows with the query's own id are excluded, and duplicate rows count as
        separate candidates. Queries are deduplicated by id, keeping the greatest vector. The result is empty if there
        are no queries or no vectors. Each pair of query and index partitions is searched separately, so neither side
        has to fit in memory.
        """
        if k < 1:
            raise ValueError("k must be 1 or more")
        deduplicated = (
            _filter_valid_vectors(queries, id_col, vector_col)
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        num_query_partitions = (
            measure_size(queries.select(vector_col).toDF("vector")).bytes
            // self.lane_bytes
            + 1
        )
        blocks = deduplicated.repartition(num_query_partitions).mapInArrow(
            partial(_pack_queries, self.block_rows), _QUERY_SCHEMA
        )
        blocks = spill(blocks.withColumn("query_lane", F.spark_partition_id()))
        blocks = blocks.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1)))
        )
        files = self.files.withColumn(
            "query_lane",
            F.explode(F.sequence(F.lit(0), F.lit(num_query_partitions - 1))),
        )
        tiles = files.groupBy("lane", "query_lane").cogroup(
            blocks.groupBy("lane", "query_lane")
        )
        candidates = tiles.applyInArrow(
            lambda files, blocks: _search_tile(files, blocks, k), _RESULT_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def _filter_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: Column | str
) -> DataFrame:
    rows = (
        rows.select(id_col, vector_col)
        .toDF("id", "vector")
        .selectExpr("bigint(id)", "CAST(vector AS array<long>)")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return rows.where(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _iter_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            ids, lists = batch.slice(start, block_rows).columns
            lengths = np.asarray(pc.list_value_length(lists))
            vectors = np.zeros((len(ids), lengths.max(initial=1)), np.int64)
            vectors[owners(lists), concat_ranges(0, lengths)] = lists.flatten()
            yield np.asarray(ids), vectors


def _to_single_row(**arrays: np.ndarray) -> dict[str, pa.Array]:
    return {name: from_matrix(array.reshape(1, -1)) for name, array in arrays.items()}


def _pack_queries(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(_to_single_row(query_ids=ids, queries=vectors))
        for ids, vectors in _iter_blocks(block_rows, batches)
    )


def _build_approximation_files(
    cell_bits: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _iter_blocks(block_rows, batches):
        file = ApproximationFile.of(ids, vectors, cell_bits)
        cells = {"cells": pa.array([file.cells.tobytes()])}
        yield pa.record_batch(
            _to_single_row(ids=ids, vectors=vectors)
            | cells
            | _to_single_row(lows=file.lows, highs=file.highs)
        )


def _search_tile(files: pa.Table, query_blocks: pa.Table, k: int) -> pa.Table:
    va_files = [_open(files, index) for index in range(len(files))]
    results = [np.zeros((3, 0), np.int64)]
    for ids, queries in zip(query_blocks["query_ids"], query_blocks["queries"]):
        results.append(
            search_files(
                va_files,
                ids.values.to_numpy(),
                queries.values.to_numpy().reshape(len(ids), -1),
                k,
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _open(files: pa.Table, index: int) -> "ApproximationFile":
    ids, vectors, lows, highs = (
        files[name][index].values.to_numpy()
        for name in ("ids", "vectors", "lows", "highs")
    )
    cells = np.frombuffer(files["cells"][index].as_buffer(), np.uint8)
    dim = len(vectors) // len(ids)
    return ApproximationFile(
        ids, *(array.reshape(-1, dim) for array in (vectors, cells, lows, highs))
    )


def search_files(
    files: Sequence["ApproximationFile"],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's top ``k`` matches across ``files``, as three rows: query ids, vector ids and scores.

    The running kth score is the pruning threshold for the next block, so progressively fewer exact vectors are read.
    """
    top_k, thresholds = _keep_top_k(np.zeros((3, 0), np.int64), len(queries), k)
    for file in files:
        top_k, thresholds = _keep_top_k(
            np.hstack([top_k, *file.search(query_ids, queries, k, thresholds)]),
            len(queries),
            k,
        )
    return np.stack([query_ids[top_k[0]], *top_k[1:]])


def _keep_top_k(
    candidates: np.ndarray, query_count: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidates and its kth score, or ``-inf`` if it has fewer than ``k``.

    ``candidates`` has three rows: query indices, vector ids and scores.
    """
    candidates = candidates[
        :, np.lexsort([candidates[1], -candidates[2], candidates[0]])
    ]
    rank = concat_ranges(1, np.bincount(candidates[0]))
    thresholds = np.full(query_count, -np.inf)
    thresholds[candidates[0, rank == k]] = candidates[2, rank == k]
    return candidates[:, rank <= k], thresholds


@dataclass
class ApproximationFile:
    """The VA-file for one block of vectors.

    ``lows[cell, dimension]`` and ``highs`` hold the cell bounds; ``reads`` counts the exact vectors read.
    """

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    reads: int = 0

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, cell_bits: int
    ) -> "ApproximationFile":
        """Build a VA-file by splitting each dimension's sorted values into equal-frequency cells."""
        order = np.argsort(vectors, axis=0)
        cell_size = -(-len(ids) >> cell_bits)
        cells = np.empty(vectors.shape, np.uint8)
        np.put_along_axis(
            cells, order, (np.arange(len(ids)) // cell_size)[:, None], axis=0
        )
        sorted_values = np.take_along_axis(vectors, order, axis=0)
        starts = np.arange(0, len(ids), cell_size)
        return cls(
            ids,
            vectors,
            cells,
            sorted_values[starts],
            sorted_values[np.minimum(starts + cell_size, len(ids)) - 1],
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | float = -np.inf,
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` matches in this block, as three rows: query indices, vector ids and scores.

        Vectors whose score upper bound is below the query's threshold are pruned without being read.
        """
        dim = self.vectors.shape[1]
        thresholds = np.broadcast_to(thresholds, len(queries))
        queries = np.pad(
            queries[:, :dim], ((0, 0), (0, max(dim - queries.shape[1], 0)))
        )
        lows, highs = (
            np.take_along_axis(bounds, self.cells, axis=0)
            for bounds in (self.lows, self.highs)
        )
        # Widen the radii to cover floating-point rounding error in the sums.
        centres = (highs + lows) / 2
        radii = (highs - lows) / 2 + (abs(highs) + abs(lows)) * dim * 2.0**-50
        batch_size = max(_BOUNDS_BATCH_SIZE // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            estimates = batch @ centres.T
            max_error = abs(batch) @ radii.T
            estimates[ids[:, None] == self.ids] = -np.inf
            kth = max(len(self.ids) - k, 0)
            kth_lower_bound = np.nan_to_num(
                np.partition(estimates - max_error, kth, axis=1)[:, kth]
            )
            estimates += max_error
            query_idx, row_idx = np.nonzero(
                estimates
                >= np.maximum(kth_lower_bound, thresholds[start : start + batch_size])[
                    :, None
                ]
            )
            query_idx, vec_ids, scores = self._refine(
                batch, query_idx, row_idx, np.floor(estimates[query_idx, row_idx]), k
            )
            yield np.stack([start + query_idx, vec_ids, scores])

    def _refine(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        bounds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Compute exact candidate scores for all queries together, highest bound first, in batches of doubling size."""
        order = np.lexsort([-bounds, query_idx])
        query_idx = query_idx[order]
        row_idx = row_idx[order]
        bounds = bounds[order]
        rank = concat_ranges(0, np.bincount(query_idx))
        rank_limit = k
        top_k = np.zeros((3, 0), np.int64)
        while len(query_idx):
            in_batch = rank < rank_limit
            scores = np.einsum(
                "ij,ij->i",
                queries[query_idx[in_batch]],
                self.vectors[row_idx[in_batch]],
            )
            self.reads += len(scores)
            top_k, thresholds = _keep_top_k(
                np.hstack(
                    [top_k, [query_idx[in_batch], self.ids[row_idx[in_batch]], scores]]
                ),
                len(queries),
                k,
            )
            pending = ~in_batch & (bounds >= thresholds[query_idx])
            query_idx = query_idx[pending]
            row_idx = row_idx[pending]
            bounds = bounds[pending]
            rank = rank[pending]
            rank_limit += min(rank_limit, max(_BOUNDS_BATCH_SIZE // queries.size, 1))
        return top_k
