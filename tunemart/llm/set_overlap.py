"""Exact pairwise overlap between two collections of sets small enough to fit in one task."""

import numpy as np

from tunemart.llm.words import lengths_to_offsets, parent_indices

# Per-pair speedup of matrix multiplication over counting pairs individually.
_PRODUCT_ADVANTAGE = 256
_MAX_MATRIX_CELLS = 1 << 21


def jaccard_matrix(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the Jaccard similarity between every left set and every right set.

    Each set is an array of distinct values. Values shared by many pairs, as in near-duplicates, are
    counted by matrix multiplication. The rest are counted pair by pair.
    """
    left_sizes, right_sizes = (
        np.array([len(items) for items in side]) for side in (left, right)
    )
    distinct, value_ids = np.unique(np.concatenate(left + right), return_inverse=True)
    left_values, right_values = np.split(value_ids, [left_sizes.sum()])
    pair_counts = np.bincount(left_values, minlength=len(distinct))
    pair_counts *= np.bincount(right_values, minlength=len(distinct))
    is_dense = pair_counts * _PRODUCT_ADVANTAGE > len(left) * len(right)

    shared = np.zeros((len(left), len(right)))
    for mask, count_fn in (
        (is_dense, _count_shared_by_matmul),
        (~is_dense & (pair_counts > 0), _count_shared_by_pairs),
    ):
        if mask.any():
            sides = ((left_values, left_sizes), (right_values, right_sizes))
            count_fn(shared, *(_entries(*side, mask) for side in sides))
    return shared / (left_sizes[:, None] + right_sizes - shared)


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest node id in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _entries(values: np.ndarray, sizes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return a 2 x N array: the selected value ids, reindexed and sorted, and their set ids."""
    indices = np.flatnonzero(mask[values])
    entries = np.sort(
        (np.cumsum(mask) - 1)[values[indices]] << 32 | parent_indices(sizes)[indices]
    )
    return np.array([entries >> 32, entries & 0xFFFFFFFF], np.int32)


def _count_shared_by_matmul(
    shared: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    num_values = left[0, -1] + 1
    width = min(num_values, _MAX_MATRIX_CELLS // max(shared.shape))
    for start in range(0, num_values, width):
        matrices = []
        for entries, num_sets in zip((left, right), shared.shape):
            values, set_ids = entries[
                :, slice(*np.searchsorted(entries[0], [start, start + width]))
            ]
            matrices.append(np.zeros((width, num_sets), np.float32))
            matrices[-1][values - start, set_ids] = 1
        shared += matrices[0].T @ matrices[1]


def _count_shared_by_pairs(
    shared: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    offsets = lengths_to_offsets(np.bincount(right[0]))
    left_ids = left[1]
    right_pos = offsets[left[0]]
    end = offsets[left[0] + 1]
    while len(left_ids):
        np.add.at(shared.ravel(), left_ids * shared.shape[1] + right[1][right_pos], 1.0)
        has_more = right_pos + 1 < end
        left_ids = left_ids[has_more]
        right_pos = right_pos[has_more] + 1
        end = end[has_more]
