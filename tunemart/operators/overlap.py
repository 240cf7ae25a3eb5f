"""Exact top-k set similarity search.

A self-join of the memberships would emit a pair of sets for every member they share. Two
optimisations greatly reduce the work and the number of intermediate rows:

- The few most frequent members (heavy members) are encoded as a bitmask on each set. If two sets
  share only heavy members, their masks and sizes determine their similarity. Among sets with the
  same mask, only the smallest few can then be a top match, so each set is compared with just those
  candidates. A member that appears in every set therefore adds only linear work.
- Overlaps of the remaining (light) members are computed by block matrix multiplication. Sets are
  packed into blocks, largest first. A basket lists a member's sets within one block, and a tile
  holds the baskets of a pair of blocks. A tile exists only if its blocks share a member, and it
  emits only its top matches.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tunemart.operators.joins import lookup_join
from tunemart.operators.overlap_tiles import (
    MATCH_SCHEMA,
    PARTIAL_COUNTS_SCHEMA,
    SET_FIELDS,
    TopKMatcher,
    sets_from_arrow,
)
from tunemart.operators.ranking import top_n_per_key
from tunemart.operators.sequence import Ordering, with_row_number
from tunemart.sources.folders import materialize, temporary_table

_TILE_KEY = ("first_block", "second_block")


def most_similar_sets(
    memberships: DataFrame,
    top_k: int,
    min_shared: int = 1,
    block_width: int = 512,
    members_per_task: int = 500_000,
    heavy_members: int = 8,
) -> DataFrame:
    """Find each set's ``top_k`` nearest neighbours by Jaccard similarity, breaking ties by name.

    Args:
        memberships: rows of a set's ``name`` and one ``member``, both non-null.
        top_k: number of matches to return per set.
        min_shared: minimum number of shared members required for a match.
        block_width: sets per block. Each task holds a square count matrix of this width.
        members_per_task: tiles that may exceed this many members are sharded, and their partial
            counts are summed.
        heavy_members: number of most frequent members to encode in the bitmask. They add at most
            ``(top_k + 1) * 2 ** heavy_members`` comparisons per set.

    Returns:
        A DataFrame with ``name``, ``position``, ``other_name``, ``shared`` and ``similarity``.
    """
    matcher = TopKMatcher(top_k, min_shared, block_width)
    with temporary_table(memberships.select("name", "member").distinct()) as deduped:
        catalogue, candidates = candidate_matches(
            deduped, matcher, members_per_task, heavy_members
        )
        # If both the bitmask and a tile produce a pair, the tile has the complete count.
        matches = (
            candidates.groupBy("number", "other_number", "both_sizes")
            .agg(F.max("shared").alias("shared"))
            .withColumn(
                "similarity", col("shared") / (col("both_sizes") - col("shared"))
            )
        )
        top_matches = materialize(
            top_n_per_key(
                matches, ["number"], [desc("similarity"), "other_number"], top_k
            )
        )
    names = catalogue.select("number", "name")
    other_names = names.toDF("other_number", "other_name")
    named_matches = lookup_join(
        top_matches, other_names, ["other_number"], spread_by=["number"]
    )
    return named_matches.join(names, "number").select(
        "name", "position", "other_name", "shared", "similarity"
    )


def candidate_matches(
    memberships: DataFrame,
    matcher: TopKMatcher,
    members_per_task: int,
    heavy_members: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the set catalogue and a superset of the top matches, given distinct memberships."""
    member_counts = (
        memberships.groupBy("member").count().orderBy(desc("count"), "member")
    )
    top_members = [row.member for row in member_counts.limit(heavy_members).collect()]
    bit = lit(0)
    for bit_idx, member in enumerate(top_members):
        bit = when(col("member") == member, 1 << bit_idx).otherwise(bit)
    flagged = memberships.withColumn("bit", bit)
    catalogue = materialize(_build_set_catalogue(flagged, matcher, members_per_task))
    tile_matches = _tile_matches(flagged.filter(col("bit") == 0), catalogue, matcher)
    return catalogue, tile_matches.unionByName(_heavy_matches(catalogue, matcher))


def _build_set_catalogue(
    memberships: DataFrame, matcher: TopKMatcher, members_per_task: int
) -> DataFrame:
    """Compute each set's size, mask, ``number`` in name order, block, slot and shards per block."""
    sizes = memberships.groupBy("name").agg(
        count("*").alias("size"), F.sum("bit").alias("mask")
    )
    numbered = with_row_number(
        sizes.filter(col("size") >= matcher.min_shared),
        Ordering((), ("name",)),
        "number",
    )
    ranked_by_size = with_row_number(
        numbered.withColumn("descending", -col("size")),
        Ordering((), ("descending", "number")),
        "place",
    )
    block_member_count = F.sum("size").over(Window.partitionBy("block"))
    return ranked_by_size.select(
        "name",
        "number",
        "size",
        "mask",
        expr(f"(place - 1) div {matcher.block_width}").alias("block"),
        ((col("place") - 1) % matcher.block_width).alias("slot"),
    ).withColumn("shards", ceil(block_member_count / members_per_task))


def _heavy_matches(catalogue: DataFrame, matcher: TopKMatcher) -> DataFrame:
    """Find each set's top matches, counting only heavy members as shared."""
    sets = catalogue.filter(bit_count("mask") >= matcher.min_shared).select(*SET_FIELDS)
    smallest_per_mask = top_n_per_key(
        sets, ["mask"], ["size", "number"], matcher.count + 1
    )
    candidates = sets_from_arrow(smallest_per_mask.toArrow())

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, matcher.block_width):
                queries = sets_from_arrow(batch.slice(start, matcher.block_width))
                yield matcher.best_matches(queries, candidates, 0)

    return sets.mapInArrow(match_batches, MATCH_SCHEMA)


def _tile_matches(
    light_df: DataFrame, catalogue: DataFrame, matcher: TopKMatcher
) -> DataFrame:
    """Find each set's top matches within every tile where it has a light member."""
    baskets = (
        lookup_join(light_df, catalogue, ["name"], "inner", spread_by=["member"])
        .groupBy("member", "block", "shards")
        .agg(collect_list(struct(*SET_FIELDS)).alias("sets"))
    )
    member_blocks = collect_list(struct("block", "shards")).over(
        Window.partitionBy("member")
    )
    # A tile's members are a subset of its second block's, so that block sets the shard count.
    second = greatest(struct("block", "shards"), "partner")
    tiles = (
        baskets.withColumn("partners", member_blocks)
        .repartition("member", "block")
        .withColumn("partner", explode("partners"))
        .select(
            least("block", "partner.block").alias("first_block"),
            second["block"].alias("second_block"),
            when(second["shards"] > 1, pmod(F.hash("member"), second["shards"])).alias(
                "shard"
            ),
            "member",
            "block",
            "sets",
        )
    )
    unsharded = tiles.filter(isnull("shard")).groupBy(*_TILE_KEY)
    partial_counts = (
        tiles.filter(isnotnull("shard"))
        .groupBy(*_TILE_KEY, "shard")
        .applyInArrow(lambda shard: matcher.count_part(shard), PARTIAL_COUNTS_SCHEMA)
        .groupBy(*_TILE_KEY)
    )

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from matcher.match_parts(batches).to_batches()

    return unsharded.applyInArrow(
        lambda tile: matcher.match_tile(tile), MATCH_SCHEMA
    ).unionByName(partial_counts.applyInArrow(merge_shards, MATCH_SCHEMA))
