"""Top-k search within a single catalogue shard, run by one task; see :mod:`shelfrank.model.search`.

Products are sorted by cost and then by id, ascending. The sort key is a complex number with the cost as its real part
and the id's sorted position as its imaginary part, because NumPy orders complex numbers lexicographically. A bounding
box's key combines its cost lower bound and its smallest id, so no product in the box can sort before it. This also
holds for ties, because bounds and costs sum their terms in the same order and rounding is monotonic.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.model.arrays import owners, to_lists, to_matrix

# Maximum number of elements in one working array.
WORKING_CELLS = 1 << 17

# Number of children (boxes or products) per bounding box. Must be a power of two.
_FANOUT = 4
# Initial beam width: the number of boxes a query expands per level. Doubles on each retry.
_INITIAL_WIDTH = 8


class Cost(NamedTuple):
    """An additive cost: ``term`` is the per-component cost and ``best`` returns the value minimizing it in a range."""

    term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

    def bounds(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the cost lower bound for each query and box. Axis 0 of ``low`` and ``high`` is the component."""
        components = zip(queries.T[:, :, None], low, high)
        return sum(
            self.term(query, self.best(query, lower, upper))
            for query, lower, upper in components
        )


# The negated dot product. Only valid for non-negative query vectors.
NEGATED_SCORE = Cost(
    term=lambda query, value: -query * value, best=lambda query, low, high: high
)
SQUARED_DISTANCE = Cost(
    term=lambda query, value: np.square(query - value), best=np.clip
)


class _Level(NamedTuple):
    """One tree level: the per-component bounds and the smallest product position of each box."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray

    def enclosing(self) -> "_Level":
        starts = np.arange(0, len(self.first), _FANOUT)
        low = np.minimum.reduceat(self.low, starts, axis=1)
        high = np.maximum.reduceat(self.high, starts, axis=1)
        return _Level(low, high, np.minimum.reduceat(self.first, starts))


class BoxSearch:
    """A bounding-box tree over a table of ``product_id`` and ``factors``.

    If the table has a ``high`` column, each row is a box from ``factors`` to ``high`` whose cost is its lower bound.
    """

    def __init__(self, products: pa.Table, rank: int, cost: Cost) -> None:
        products = products.sort_by("product_id")
        self._ids = products["product_id"].combine_chunks()
        self._rank = rank
        self._cost = cost

        components = np.ascontiguousarray(to_matrix(products["factors"], rank).T)
        positions = _argsort_spatially(components)
        points = components.take(positions, axis=1)
        rows_are_boxes = "high" in products.column_names
        upper_bounds = (
            to_matrix(products["high"], rank).T.take(positions, axis=1)
            if rows_are_boxes
            else points
        )
        self._levels = [_Level(points, upper_bounds, positions)]
        while len(self._levels[0].first) > _FANOUT * _INITIAL_WIDTH:
            self._levels.insert(0, self._levels[0].enclosing())

    def answer(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield ``query_id`` and ranked ``hits`` for a batch of ``query_id``, ``factors``, ``k`` and ``excluded``.

        Uses beam search, expanding only the best boxes on each level. A result is exact if its last hit sorts before
        the best pruned box. Other queries are retried with a wider beam, up to an exhaustive search.
        """
        vectors = to_matrix(queries["factors"], self._rank)
        excluded = self._excluded_pairs(queries["excluded"])
        limits = np.clip(np.asarray(queries["k"]), 0, len(self._ids))
        is_pending = np.ones(len(limits), dtype=bool)
        beam_width = _INITIAL_WIDTH
        while is_pending.any():
            eligible_rows = np.flatnonzero(is_pending & (limits <= beam_width))
            batch_size = max(WORKING_CELLS // (beam_width * _FANOUT), 1)
            for start in range(0, len(eligible_rows), batch_size):
                rows = eligible_rows[start : start + batch_size]
                keys, min_pruned_key = self._descend(vectors[rows], beam_width)
                confirmed_keys = self._allowed(
                    keys, keys < min_pruned_key[:, None], rows, excluded
                )
                hit_counts = np.minimum(
                    np.isfinite(confirmed_keys).sum(axis=1), limits[rows]
                )
                is_complete = (hit_counts == limits[rows]) | np.isinf(min_pruned_key)
                is_pending[rows[is_complete]] = False
                hits = self._hits(confirmed_keys[is_complete], hit_counts[is_complete])
                yield queries.select(["query_id"]).take(
                    rows[is_complete]
                ).append_column("hits", hits)
            beam_width *= 2

    def _descend(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per query, the product keys in its ``beam_width`` best boxes and the smallest pruned box key."""
        boxes = np.arange(len(self._levels[0].first))[None, :].repeat(
            len(queries), axis=0
        )
        min_pruned_key = np.full(len(queries), complex(np.inf))
        for level in self._levels[:-1]:
            if boxes.shape[1] > beam_width:
                keys = self._keys(queries, level, boxes)
                order = np.argpartition(keys, beam_width, axis=1)
                min_pruned_key = np.minimum(
                    min_pruned_key, keys[np.arange(len(keys)), order[:, beam_width]]
                )
                boxes = np.take_along_axis(boxes, order[:, :beam_width], axis=1)
            boxes = (boxes[:, :, None] * _FANOUT + np.arange(_FANOUT)).reshape(
                len(queries), -1
            )
        return self._keys(queries, self._levels[-1], boxes), min_pruned_key

    def _keys(
        self, queries: np.ndarray, level: _Level, boxes: np.ndarray
    ) -> np.ndarray:
        """Return the sort keys of each query's boxes. Empty slots in a level's last box get infinite cost."""
        low, high, first = (
            values.take(boxes, axis=-1, mode="clip") for values in level
        )
        return (
            np.where(
                boxes < len(level.first), self._cost.bounds(queries, low, high), np.inf
            )
            + 1j * first
        )

    def _excluded_pairs(self, excluded: pa.ListArray) -> np.ndarray:
        """Encode excluded (query index, product position) pairs as sorted integers, ending with a max sentinel."""
        positions = np.asarray(
            pc.index_in(pc.list_flatten(excluded), self._ids).fill_null(-1)
        )
        pairs = (owners(excluded) * len(self._ids) + positions)[positions >= 0]
        return np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def _allowed(
        self, keys: np.ndarray, mask: np.ndarray, rows: np.ndarray, excluded: np.ndarray
    ) -> np.ndarray:
        """Replace keys that are excluded or outside ``mask`` with infinity. ``rows`` holds the query indices."""
        pairs = (rows[:, None] * len(self._ids) + keys.imag.astype(np.int64))[mask]
        is_allowed = np.zeros_like(mask)
        is_allowed[mask] = excluded[np.searchsorted(excluded, pairs)] != pairs
        return np.where(is_allowed, keys, np.inf)

    def _hits(self, keys: np.ndarray, hit_counts: np.ndarray) -> pa.ListArray:
        top_keys = np.sort(keys, axis=1)[np.arange(keys.shape[1]) < hit_counts[:, None]]
        fields = {
            "cost": pa.array(top_keys.real),
            "product_id": self._ids.take(top_keys.imag.astype(np.int64)),
        }
        return to_lists(
            hit_counts, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )


def _argsort_spatially(components: np.ndarray) -> np.ndarray:
    """Return positions in k-d tree order, so that every aligned power-of-two block has a compact bounding box.

    Blocks are repeatedly split in half along the component with the largest range. Ties are broken by id.
    """
    count = components.shape[1]
    order = np.arange(count)
    for power in range(count.bit_length(), _FANOUT.bit_length() - 1, -1):
        block_size, half = 2**power, 2 ** (power - 1)
        aligned_end = count - count % block_size
        for blocks in (
            order[:aligned_end].reshape(-1, block_size),
            order[None, aligned_end:],
        ):
            if blocks.size > half:
                points = components.take(blocks, axis=1)
                coords = points[
                    np.ptp(points, axis=2).argmax(axis=0), np.arange(len(blocks))
                ]
                blocks[:] = np.take_along_axis(
                    blocks, np.argpartition(coords + 1j * blocks, half, axis=1), axis=1
                )
    return order
