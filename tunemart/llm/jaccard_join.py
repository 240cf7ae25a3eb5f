"""Self-join of documents on the Jaccard similarity of their word n-grams.

1. Deduplicate rows with identical shingle sets, so that duplicates add no further cost.
2. Generate candidates with an LSH forest: two sets are candidates if they share a branch.
3. Partition sets that are close in the forest into blocks of bounded size. Two blocks that share a
   branch form a tile, containing the sets from each block that have a candidate in the other.
4. Compute exact similarities within each tile. Each pair belongs to exactly one tile.

Candidate pairs are never materialized or capped: a large group of near duplicates just produces
more tiles. Each tile emits one row per set, with its link count and a spanning edge.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tunemart.llm.bloom import split_by_bloom_filter
from tunemart.llm.columns import id_from_sort_key, id_sort_key
from tunemart.llm.lsh_forest import LSHForest, find_candidate_branches, shingle_sets
from tunemart.llm.set_overlap import jaccard_matrix, component_labels
from tunemart.llm.words import batch_texts
from tunemart.operators.graph import connected_components
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import first_per_key
from tunemart.sources.folders import materialize, temporary_table

_ROW_KEY_TYPE = "struct<id:long not null,text_hash:long not null>"
_ANCHOR_STEPS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` lowercased words. A shorter text is a single shingle,
    so null, empty and blank texts link only to each other. A block holds about ``block_sets`` sets
    or ``block_shingles`` shingles, whichever limit is reached first, which bounds memory per tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    forest: LSHForest = LSHForest()
    block_sets: int = 1024
    block_shingles: int = 500_000


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each row.

    A cluster is a connected component of linked documents. Its ``class_id`` is its lowest
    ``doc_id``, with nulls last. ``n_links`` is the number of other rows linked to this one,
    including exact duplicates and repeated rows.
    """
    return _assign_clusters(docs, similarity).select(
        id_from_sort_key(col("key.id")).alias("doc_id"),
        id_from_sort_key(col("head.id")).alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per `cluster_similar_documents` cluster, by lowest ID."""
    linked_rows = _assign_clusters(docs, similarity).filter(col("n_links") > 0)
    candidates, unique_rows = split_by_bloom_filter(
        docs.select(struct("*").alias("row"), _row_key()), linked_rows
    )
    keys_to_drop = (
        linked_rows.filter(col("key") != col("head")).select("key").hint("merge")
    )
    representatives = first_per_key(
        candidates.join(keys_to_drop, "key", "left_anti"), ["key"], ["key"]
    )
    return unique_rows.unionByName(representatives).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct shingle sets and a mapping from rows to those sets.

    The first DataFrame has one row per pair, with ``doc_id``, ``other_id`` and ``jaccard``. The
    second maps each row's ``doc_id`` to the ``representative_id`` used for its set in the first.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile, jaccard = _compute_tile_similarities(tile)
        left, right = np.nonzero(np.triu(jaccard >= similarity.threshold))
        keys = tile["key"]
        return pa.table(
            {
                "key": keys.take(left),
                "other": keys.take(right),
                "jaccard": jaccard[left, right],
            }
        )

    with _build_tiles(docs, similarity) as (rows, tiles):
        pairs = tiles.applyInArrow(
            find_tile_pairs,
            f"key {_ROW_KEY_TYPE}, other {_ROW_KEY_TYPE}, jaccard double",
        ).select(
            id_from_sort_key(col("key.id")).alias("doc_id"),
            id_from_sort_key(col("other.id")).alias("other_id"),
            "jaccard",
        )
        id_mapping = rows.select(
            id_from_sort_key(col("row_key.id")).alias("doc_id"),
            id_from_sort_key(col("key.id")).alias("representative_id"),
        )
        return materialize(pairs), materialize(id_mapping)


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, its cluster representative (``head``) and ``n_links``."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile, jaccard = _compute_tile_similarities(tile)
        adjacency = jaccard >= similarity.threshold
        n_links = adjacency @ tile["copies"].to_numpy()
        roots = tile["key"].take(component_labels(adjacency))
        return pa.table(
            {"source": tile["key"], "target": roots, "links": n_links}
        ).filter(n_links > 0)

    with _build_tiles(docs, similarity) as (rows, tiles):
        summaries = tiles.applyInArrow(
            summarise_tile,
            f"source {_ROW_KEY_TYPE}, target {_ROW_KEY_TYPE}, links long",
        )
        with temporary_table(summaries) as edges:
            degrees = edges.groupBy(col("source").alias("key")).agg(
                F.sum("links").alias("links")
            )
            clusters = degrees.join(
                connected_components(edges).toDF("key", "head"), "key", "left"
            )
            return materialize(
                lookup_join(rows, clusters, ["key"], spread_by=["row_key"]).select(
                    col("row_key").alias("key"),
                    coalesce("head", "key").alias("head"),
                    (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                )
            )


@contextmanager
def _build_tiles(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[tuple[DataFrame, GroupedData]]:
    """Yield a mapping from ``row_key`` to its set's ``key`` and ``copies``, and the tiles."""
    with ExitStack() as stack:

        def write_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        signature = _signature(similarity).alias("signature")
        signatures = write_temp(
            docs.select(_row_key(), signature).select("key", "signature.*")
        )
        distinct_sets = write_temp(
            signatures.groupBy("digest").agg(
                xxhash64("digest").alias("node"),
                F.min("key").alias("key"),
                count("*").alias("copies"),
                any_value("size").alias("size"),
                any_value("labels").alias("labels"),
            )
        )
        leaves = find_candidate_branches(
            similarity.forest, distinct_sets, similarity.threshold, write_temp
        )
        blocks = write_temp(
            _assign_blocks(leaves, distinct_sets, similarity, write_temp)
        )
        tile_members = write_temp(
            _find_candidate_blocks(write_temp(leaves.join(blocks, "node")))
            .join(distinct_sets, "node")
            .select("key", "copies", "block", "partners")
        )
        candidates, _ = split_by_bloom_filter(
            docs.select(_row_key(), "text"), tile_members
        )
        # A sort-merge join leaves rows sorted by key, which the deduplication below needs anyway.
        texts = candidates.join(tile_members.hint("merge"), "key")
        tiles = (
            first_per_key(texts, ["key"], ["key"])
            .select(
                "key",
                "copies",
                "block",
                "partners",
                _shingles(similarity).alias("shingles"),
            )
            .select(
                "key",
                "copies",
                "block",
                "shingles",
                explode("partners").alias("partner"),
            )
            .withColumn("low", least("block", "partner"))
            .withColumn("high", greatest("block", "partner"))
            .groupBy("low", "high")
        )
        rows = signatures.select(col("key").alias("row_key"), "digest")
        set_counts = distinct_sets.select("digest", "key", "copies")
        yield lookup_join(
            rows, set_counts, ["digest"], "inner", spread_by=["row_key"]
        ), tiles


def _assign_blocks(
    leaves: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    write_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign a ``block`` to each ``node`` that has a candidate.

    Nodes are grouped by anchor, the lowest node within a few hops over shared branches. Any
    assignment would be correct; this one co-locates most candidates in the same block, so few sets
    are replicated across tiles.
    """
    anchors = None
    for _ in range(_ANCHOR_STEPS):
        if anchors is None:
            leaf_anchors = leaves.withColumn("anchor", col("node"))
        else:
            leaf_anchors = leaves.join(anchors, "node")
        branch_anchors = (
            leaf_anchors.groupBy("branch")
            .agg(F.min("anchor").alias("anchor"), count("*").alias("leaves"))
            .filter(col("leaves") > 1)
        )
        propagated = lookup_join(
            leaves, branch_anchors, ["branch"], "inner", spread_by=["node"]
        )
        anchors = propagated.groupBy("node").agg(F.min("anchor").alias("anchor"))

    node_sizes = write_temp(anchors.join(distinct_sets.select("node", "size"), "node"))
    blocks_needed = greatest(
        count("*") / similarity.block_sets, F.sum("size") / similarity.block_shingles
    )
    block_counts = node_sizes.groupBy("anchor").agg(ceil(blocks_needed).alias("parts"))
    return lookup_join(node_sizes, block_counts, ["anchor"], spread_by=["node"]).select(
        "node", xxhash64("anchor", pmod("node", "parts")).alias("block")
    )


def _find_candidate_blocks(leaves: DataFrame) -> DataFrame:
    """Return each ``node``, its ``block`` and the blocks holding its candidates (``partners``)."""
    branch_blocks = (
        leaves.groupBy("branch")
        .agg(collect_set("block").alias("partners"), count("*").alias("leaves"))
        .filter(col("leaves") > 1)
    )
    return (
        lookup_join(leaves, branch_blocks, ["branch"], "inner", spread_by=["node"])
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_set("partners"))).alias("partners"))
    )


def _compute_tile_similarities(tile: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the tile sorted by key and a symmetric Jaccard matrix of the pairs assigned to it."""
    tile = tile.sort_by("key")
    sets = [np.frombuffer(packed.as_buffer(), np.uint64) for packed in tile["shingles"]]
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    jaccard = np.zeros((len(sets), len(sets)))
    submatrix = jaccard_matrix(
        [sets[row] for row in left], [sets[row] for row in right]
    )
    jaccard[np.ix_(left, right)], jaccard[np.ix_(right, left)] = submatrix, submatrix.T
    np.fill_diagonal(jaccard, 0)
    return tile, jaccard


def _row_key() -> Column:
    """Build a row key that sorts by ID, with a text hash to disambiguate null or duplicate IDs."""
    return struct(id_sort_key().alias("id"), xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def _signature(similarity: SimilarityConfig) -> Column:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, similarity.shingle_words)
        fields = {
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "size": [len(shingles) for shingles in sets],
            "labels": list(similarity.forest.labels(sets)),
        }
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("digest binary, size long, labels array<long>")
    def signature_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_signatures(texts) for texts in batch_texts(batch)]
        )

    return signature_udf("text")


def _shingles(similarity: SimilarityConfig) -> Column:
    @arrow_udf("binary")
    def shingles_udf(batch: pa.Array) -> pa.Array:
        packed = (
            shingles.tobytes()
            for texts in batch_texts(batch)
            for shingles in shingle_sets(texts, similarity.shingle_words)
        )
        return pa.array(packed, pa.binary(), size=len(batch))

    return shingles_udf("text")
