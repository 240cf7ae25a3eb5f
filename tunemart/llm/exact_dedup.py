"""Exact deduplication that handles heavy hitters separately to avoid data skew.

Texts are duplicates if they are identical after removing all ASCII whitespace. Each group keeps the
text with the most code points, breaking ties by lowest ``doc_id`` with nulls last.

A Misra-Gries summary (Spark's ``freqItems``) finds every digest that may be frequent. One exact
pass verifies these candidates and picks the row to keep for each. The result is broadcast, so
frequent texts are deduplicated map-side. Only the remaining digests are shuffled, and their groups
are all small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tunemart.llm.bloom import split_by_bloom_filter
from tunemart.llm.columns import (
    WHITESPACE_PATTERN,
    id_from_sort_key,
    id_sort_key,
    null_to_empty,
)
from tunemart.operators.ranking import first_per_key
from tunemart.sources.folders import materialize, temporary_table

HEAVY_HITTER_SHARE = 1e-4


def mark_exact_duplicates(
    docs: DataFrame, min_support: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null, empty and blank texts form one group. Repeated rows are counted individually, and exactly
    one row per group is kept. A digest is a heavy hitter if it accounts for at least a
    ``min_support`` fraction of all rows.
    """
    digests = materialize(
        docs.select(
            _text_digest(), _dedup_priority(monotonically_increasing_id().alias("row"))
        )
    )
    return _with_group_stats(digests, find_heavy_hitters(digests, min_support)).select(
        id_from_sort_key(col("claim.id")).alias("doc_id"),
        id_from_sort_key(col("winner.id")).alias("keep_id"),
        "group_size",
        (col("claim") == col("winner")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, min_support: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, unchanged.

    Text digests identify the rows that have duplicates. Unique rows pass through without a shuffle,
    and heavy hitters are deduplicated map-side. Only the small duplicate groups are shuffled.
    """
    with temporary_table(docs.select(_text_digest(), _dedup_priority())) as digests:
        heavy_hitters = find_heavy_hitters(digests, min_support)
        duplicates = _with_group_stats(digests, heavy_hitters).filter(
            col("group_size") > 1
        )
        duplicate_ids = materialize(duplicates.select(col("claim.id").alias("key")))
    rows = docs.select(struct("*").alias("row"), id_sort_key().alias("key"))
    candidates, unique_rows = (
        df.select("row.*") for df in split_by_bloom_filter(rows, duplicate_ids)
    )
    pruned_candidates = (
        candidates.select(struct("*").alias("row"), _text_digest(), _dedup_priority())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(col("winner").isNull() | (col("claim") == col("winner")))
    )
    return unique_rows.union(
        first_per_key(pruned_candidates, ["digest"], ["claim"]).select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, min_support: float) -> DataFrame:
    """Return the minimum ``claim`` (as ``winner``) and ``group_size`` of each frequent ``digest``.

    The summary uses 1 / ``min_support`` counters, so the result has at most that many narrow rows.
    """
    digest_hash = xxhash64("digest")
    summary = digests.select(digest_hash.alias("key")).freqItems(["key"], min_support)
    candidates = summary.select(explode("key_freqItems").alias("candidate"))
    return materialize(
        digests.join(
            broadcast(candidates), digest_hash == col("candidate"), "left_semi"
        )
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") >= max(2, min_support * digests.count()))
    )


def _with_group_stats(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Add ``winner`` and ``group_size`` via a broadcast join for heavy hitters, else a window."""
    joined = digests.join(broadcast(heavy_hitters), "digest", "left")
    is_heavy_hitter = col("group_size").isNotNull()
    window = Window.partitionBy("digest")
    infrequent_rows = joined.filter(~is_heavy_hitter).withColumns(
        {"winner": F.min("claim").over(window), "group_size": count("*").over(window)}
    )
    return joined.filter(is_heavy_hitter).unionByName(infrequent_rows)


def _text_digest() -> Column:
    normalised = regexp_replace(null_to_empty("text"), WHITESPACE_PATTERN, "")
    return unhex(sha2(normalised, 256)).alias("digest")


def _dedup_priority(*tie_breakers: Column) -> Column:
    """Build the sort key that ranks duplicates. The row with the lowest key is kept."""
    neg_length = -length(null_to_empty("text"))
    return struct(
        neg_length.alias("brevity"), id_sort_key().alias("id"), *tie_breakers
    ).alias("claim")
