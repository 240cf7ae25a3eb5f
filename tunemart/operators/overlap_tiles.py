"""Executor-side tile matching for `overlap`. Each set is an array row with `SET_FIELDS` columns."""

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SET_FIELDS = ("slot", "number", "size", "mask")
MATCH_SCHEMA = "number bigint, other_number bigint, both_sizes bigint, shared bigint"
PARTIAL_COUNTS_SCHEMA = (
    "first_block bigint, second_block bigint, left binary, right binary, counts binary"
)

_SLOT, _NUMBER, _SIZE, _MASK = range(len(SET_FIELDS))
_MEMBERS_PER_PRODUCT = 4096

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sets_from_arrow(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert Arrow data to a NumPy array with one row per set."""
    return np.column_stack([table[name].to_numpy() for name in SET_FIELDS])


@dataclass(frozen=True)
class TopKMatcher:
    """Selects each set's top ``count`` matches that share at least ``min_shared`` members."""

    count: int
    min_shared: int
    block_width: int

    def match_tile(self, baskets: pa.Table) -> pa.Table:
        """Return the top matches for an unsharded tile."""
        return self._both_ways(baskets, *_count_shared(baskets))

    def count_part(self, baskets: pa.Table) -> pa.Table:
        """Count shared members in one tile shard, as a single `PARTIAL_COUNTS_SCHEMA` row."""
        partial = baskets.select(["first_block", "second_block"]).slice(0, 1)
        for name, values in zip(
            ("left", "right", "counts"), _count_shared(baskets), strict=True
        ):
            partial = partial.append_column(name, pa.array([values.tobytes()]))
        return partial

    def match_parts(self, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        """Sum the partial counts from all shards of a tile and return its top matches."""
        blocks = np.zeros((2, self.block_width, len(SET_FIELDS)), np.int64)
        counts = np.zeros((self.block_width, self.block_width), np.int64)
        for batch in batches:
            for partial in batch.to_pylist():
                left, right = (
                    np.frombuffer(partial[name], np.int64).reshape(-1, len(SET_FIELDS))
                    for name in ("left", "right")
                )
                blocks[0, left[:, _SLOT]], blocks[1, right[:, _SLOT]] = left, right
                indices = np.ix_(left[:, _SLOT], right[:, _SLOT])
                counts[indices] += np.frombuffer(partial["counts"], np.int32).reshape(
                    len(left), -1
                )
        return self._both_ways(batch, *blocks, counts)

    def best_matches(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        light_counts: np.ndarray | int,
    ) -> pa.RecordBatch:
        """Return each query set's top matches as `MATCH_SCHEMA` rows.

        ``light_counts`` is the number of light members shared by each (query, candidate) pair.
        """
        heavy_counts = np.bitwise_count(
            queries[:, [_MASK]] & candidates[:, _MASK]
        ).astype(np.int64)
        shared = heavy_counts + light_counts
        is_match = (shared >= self.min_shared) & (
            queries[:, [_NUMBER]] != candidates[:, _NUMBER]
        )
        rows, cols = np.nonzero(is_match)
        shared = shared[is_match]
        size_sums = queries[rows, _SIZE] + candidates[cols, _SIZE]
        order = np.lexsort(
            (candidates[cols, _NUMBER], -shared / (size_sums - shared), rows)
        )
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        matches = {
            "number": queries[rows, _NUMBER],
            "other_number": candidates[cols, _NUMBER],
            "both_sizes": size_sums,
            "shared": shared,
        }
        return pa.record_batch(matches).take(order[ranks < self.count])

    def _both_ways(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        matches = [self.best_matches(left, right, counts)]
        if tile["first_block"][0] != tile["second_block"][0]:
            matches.append(self.best_matches(right, left, counts.T))
        return pa.Table.from_batches(matches)


def _count_shared(baskets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the baskets' sets for each block and a matrix of pairwise shared-member counts."""
    set_lists = baskets["sets"].combine_chunks()
    basket_ids = set_lists.value_parent_indices().to_numpy()
    entries = sets_from_arrow(pa.RecordBatch.from_struct_array(set_lists.flatten()))
    members = (
        baskets["member"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()[basket_ids]
    )
    blocks = baskets["block"].to_numpy()[basket_ids]

    sets, coords = [], []
    for side in ("first_block", "second_block"):
        idx = np.flatnonzero(blocks == baskets[side][0].as_py())
        _, first_idx, cols = np.unique(
            entries[idx, _SLOT], return_index=True, return_inverse=True
        )
        sets.append(entries[idx[first_idx]])
        coords.append((members[idx], cols))

    counts = np.zeros([len(side) for side in sets], np.int32)
    for start in range(0, members.max() + 1, _MEMBERS_PER_PRODUCT):
        chunk_size = min(_MEMBERS_PER_PRODUCT, members.max() + 1 - start)
        left, right = (np.zeros((chunk_size, len(side)), np.float32) for side in sets)
        for incidence_matrix, (rows, cols) in zip((left, right), coords, strict=True):
            in_chunk = (rows >= start) & (rows < start + chunk_size)
            incidence_matrix[rows[in_chunk] - start, cols[in_chunk]] = 1
        counts += (left.T @ right).astype(np.int32)
    return *sets, counts
