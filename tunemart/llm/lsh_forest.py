"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for finding near-duplicate candidates.

Each tree assigns a shingle set a label: a MinHash signature of `DEPTH` bytes, one per min-hash. Two
sets with Jaccard similarity s share the first d bytes with probability at least s ** d. Each trie
is represented by its sorted labels, so the leaves under a branch are contiguous and a leaf's
longest prefix match is with an adjacent leaf.

The required prefix length is reduced until the target recall is reached, by an amount that depends
on the data. A few trees are enough where the resulting branches stay small. Documents in oversized
branches, such as those quoting a popular passage, are searched again with more trees. This reaches
the same recall with longer prefixes, which produce far fewer false positives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, posexplode, xxhash64

from tunemart.llm.bloom import split_by_bloom_filter
from tunemart.llm.words import Words, lengths_to_offsets, parent_indices
from tunemart.operators.joins import lookup_join, union_all

DEPTH = 8

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Permute shingles in chunks small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class LSHForest:
    """LSH forest configuration, including its guaranteed recall.

    Attributes:
        tiers: number of trees searched per tier. The first tier covers all sets, and later tiers
            cover only those in oversized branches.
        crowd: leaf count above which a branch is oversized. The last tier has no size limit.
        recall: minimum probability that a pair at the similarity threshold becomes a candidate.
    """

    tiers: tuple[int, ...] = (32, 56)
    crowd: int = 64
    recall: float = 0.9999
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.tiers) < 1 or not 0 < self.recall < 1:
            raise ValueError("a forest needs a tree, and a recall between 0 and 1")

    def labels(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each non-empty set's signature per tree, packed with the first byte highest."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=max(self.tiers) * DEPTH, dtype=np.uint32) | 1
        )
        shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) | 1
        set_idx = parent_indices([len(shingle_set) for shingle_set in sets])
        min_hashes = np.full((len(multipliers), len(sets)), 2**32 - 1, np.uint32)
        for offset in range(0, len(shingles), _CHUNK_SIZE):
            chunk = slice(offset, offset + _CHUNK_SIZE)
            starts = np.flatnonzero(np.diff(set_idx[chunk], prepend=-1))
            chunk_mins = [
                np.minimum.reduceat(shingles[chunk] * m, starts) for m in multipliers
            ]
            running_mins = min_hashes[
                :, set_idx[offset] : set_idx[offset] + len(starts)
            ]
            np.minimum(running_mins, chunk_mins, out=running_mins)
        hash_bytes = (min_hashes.T * _HASH_MULTIPLIER >> np.uint64(56)).astype(
            np.uint8, order="C"
        )
        return hash_bytes.view(">i8").astype(np.int64)

    def depths(self, threshold: float, trees: int) -> list[int]:
        """Return the prefix length that must match in each tree of a tier.

        Prefixes start at full length and are shortened one byte at a time, round-robin across
        trees, until the tier's false negative rate is within its share of ``1 - recall``.
        """
        depths = [DEPTH] * trees
        max_miss_rate = (1 - self.recall) / len(self.tiers)
        for tree in cycle(range(trees)):
            if math.prod(1 - threshold**depth for depth in depths) <= max_miss_rate:
                return depths
            if depths[tree] == 1:
                raise ValueError(
                    f"{trees} trees are too few for a threshold of {threshold}"
                )
            depths[tree] -= 1


def find_candidate_branches(
    forest: LSHForest,
    signatures_df: DataFrame,
    threshold: float,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (``node``, ``branch``) rows in which nodes sharing a branch are candidate pairs.

    A pair that collides in a tier is either emitted there or, if its branch is oversized, passed
    to the next tier. It is therefore lost only if some tier misses it. ``signatures_df`` has the
    columns ``node`` and ``labels``, and ``checkpoint`` materializes an intermediate table.
    """
    tier_dfs = []
    for trees in forest.tiers[:-1]:
        leaves_df = checkpoint(
            _find_matching_leaves(signatures_df, forest.depths(threshold, trees))
        )
        oversized_df = checkpoint(
            leaves_df.groupBy("branch").count().filter(col("count") > forest.crowd)
        )
        if oversized_df.isEmpty():
            return union_all([*tier_dfs, leaves_df])
        joined_df = lookup_join(leaves_df, oversized_df, ["branch"], spread_by=["node"])
        tier_dfs.append(joined_df.filter(isnull("count")).drop("count"))
        deferred_df = joined_df.filter(isnotnull("count")).select(
            col("node").alias("key")
        )
        keys_df = checkpoint(deferred_df.distinct())
        filtered_df, _ = split_by_bloom_filter(
            signatures_df.withColumn("key", col("node")), keys_df
        )
        signatures_df = checkpoint(
            filtered_df.join(keys_df, "key", "left_semi").select("node", "labels")
        )
    last_tier_df = _find_matching_leaves(
        signatures_df, forest.depths(threshold, forest.tiers[-1])
    )
    return checkpoint(union_all([*tier_dfs, last_tier_df]))


def _find_matching_leaves(signatures_df: DataFrame, depths: list[int]) -> DataFrame:
    """Find leaves that share a prefix of the given depth in the first ``len(depths)`` trees.

    Leaves are range-partitioned and sorted, so an oversized branch can span several tasks. The
    first and last leaf of a batch are always kept, since one of their neighbours is unavailable.
    """
    ignored_bits = 8 * (DEPTH - np.array(depths))

    def filter_prefix_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree = batch["tree"].to_numpy()
            prefix = batch["label"].to_numpy() >> ignored_bits[tree]
            matches = np.ones(len(tree) + 1, bool)
            matches[1:-1] = (tree[1:] == tree[:-1]) & (prefix[1:] == prefix[:-1])
            leaves = pa.record_batch(
                {"node": batch["node"], "tree": tree, "prefix": prefix}
            )
            yield leaves.filter(matches[1:] | matches[:-1])

    leaf = posexplode(F.slice("labels", 1, len(depths))).alias("tree", "label")
    return (
        signatures_df.select("node", leaf)
        .repartitionByRange("tree", "label", "node")
        .sortWithinPartitions("tree", "label")
        .mapInArrow(filter_prefix_matches, "node long, tree int, prefix long")
        .select("node", xxhash64(lit(len(depths)), "tree", "prefix").alias("branch"))
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct lowercase word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    padding = np.maximum(shingle_size - words.lengths, 0)
    hashes = np.insert(
        words.hashes()[words.ids], np.repeat(words.offsets[1:], padding), 0
    )
    n_shingles = max(len(hashes) - shingle_size + 1, 0)
    shingles = np.ones(n_shingles, np.uint64)
    for i in range(shingle_size):
        shingles = (
            shingles ^ (shingles >> np.uint64(29)) ^ hashes[i : i + n_shingles]
        ) * _HASH_MULTIPLIER
    return [
        _distinct(shingles[start : end - shingle_size + 1])
        for start, end in pairwise(lengths_to_offsets(words.lengths + padding))
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]
