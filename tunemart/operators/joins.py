"""Joins and unions that Spark lacks, or that need special handling for skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import floor_div
from tunemart.operators.sequence import Ordering, with_running_aggregate
from tunemart.operators.skew import find_hot_keys, key_hash_in, key_hash


class DuplicateKeyError(ValueError):
    """Raised when a key that should be unique occurs more than once."""


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def labelled_union(
    dfs: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Union the given columns (default: all), prepending each DataFrame's name as ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), *(columns or ["*"]))
        for name, df in dfs.items()
    )


def fill_missing_labels(
    counts: DataFrame, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Add a zero-filled row for each label missing from an aggregate grouped by ``label_col``."""
    labels_df = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    return labels_df.join(counts, label_col, "left").fillna(0)


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's estimate of the DataFrame's size in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared column names."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using a null-safe anti join."""
    return null_safe_join(rows, existing.select(*keys), keys, "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform a null-safe left or inner join to a lookup table with few rows per key.

    A small lookup table is left for Spark to broadcast. Otherwise the hot keys of ``rows`` (see
    `find_hot_keys`) are salted using ``spread_by``, which should be narrow columns that distinguish
    rows within a key. Both strategies give the same result and preserve filter and projection
    pushdown. If ``rows`` is expensive to compute, pass its source scan as ``skewed_like`` to detect
    hot keys there.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, lookup, on, how)
    (salts,) = find_hot_keys(
        rows if skewed_like is None else skewed_like, [key_hash(rows, on)]
    )
    return salted_join(rows, lookup, on, how, salts, spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salts: Mapping[int, int],
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform `lookup_join` with known hot keys, replicating only their lookup rows per salt."""
    if not salts:
        return null_safe_join(rows, lookup, on, how)
    key = key_hash(rows, on)
    map_entries = ", ".join(
        f"{hot_hash}L, {count}" for hot_hash, count in salts.items()
    )
    num_salts = when(
        key_hash_in(key, salts), expr(f"map({map_entries})[{key}]")
    ).otherwise(1)
    # Unlike a random salt, a hash-based salt is deterministic across task retries.
    salted = rows.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    ordering: Ordering,
    values: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each row to its key's latest change at or before it, as the struct ``output_col``.

    The struct holds the order columns and ``values``; ties on time are broken by the greatest
    ``values``. Changes with a null key or time are ignored. Both sides are unioned and the changes
    forward-filled, which avoids pairing each row with every earlier change.
    """
    group_cols = [*ordering.keys, *ordering.order]
    latest_changes = (
        changes.filter(all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(F.max(struct(*ordering.order, *values)).alias("_change"))
    )
    combined = rows.unionByName(latest_changes, allowMissingColumns=True)
    forward_filled = with_running_aggregate(
        combined, ordering, output_col, F.max, col("_change")
    )
    return forward_filled.filter(col("_change").isNull()).drop("_change")


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
    how: str = "inner",
) -> DataFrame:
    """Perform a left or inner join on equal, non-null keys and times at most ``tolerance`` apart.

    A time bucket is part of the join key, so only rows close in time are compared. The bucket
    width equals the band width, so each right row maps to at most two buckets.
    """
    width = 2 * tolerance + 1
    bucket = floor_div(right_time, width)
    offset = pmod(right_time, lit(width))
    adjacent_bucket = when(offset < tolerance, bucket - 1).when(
        offset > tolerance, bucket + 1
    )
    aliases = {key: f"_right_{key}" for key in on}
    bucketed_right = (
        right.filter(all_not_null(*on))
        .withColumn("_bucket", explode(array(bucket, adjacent_bucket)))
        .withColumnsRenamed(aliases)
    )
    condition = [
        *(col(key) == col(alias) for key, alias in aliases.items()),
        floor_div(left_time, width) == col("_bucket"),
        F.abs(col(left_time) - col(right_time)) <= tolerance,
    ]
    return left.join(bucketed_right, condition, how).drop("_bucket", *aliases.values())


def require_unique(rows: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise `DuplicateKeyError`, with an example, if any key is duplicated."""
    duplicate = rows.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"{description} repeat a key: {duplicate.asDict()}")


def one_to_one_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a null-safe inner join, failing if either side has duplicate join keys."""
    require_unique(left, on, "the left rows")
    require_unique(right, on, "the right rows")
    return null_safe_join(left, right, on, "inner")
