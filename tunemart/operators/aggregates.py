"""Skew-resistant alternatives to built-in aggregates that hold a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from tunemart.operators.joins import lookup_join
from tunemart.operators.sequence import Ordering, with_running_aggregate
from tunemart.operators.skew import find_hot_keys, key_hash_in, key_hash


def aggregate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply a multi-step aggregation in which every step groups by ``keys`` or a superset.

    Rows with non-hot keys are repartitioned once, so no step shuffles them again. Rows with hot
    keys (see `find_hot_keys`) stay distributed across tasks and are reduced step by step. If ``df``
    is expensive to compute, pass its source scan as ``skewed_like`` to detect hot keys there.
    """
    hash_expr = key_hash(df, keys)
    (hot_keys,) = find_hot_keys(df if skewed_like is None else skewed_like, [hash_expr])
    is_hot = key_hash_in(hash_expr, hot_keys)
    non_hot_agg = aggregate(df.filter(~is_hot).repartition(*keys))
    return (
        non_hot_agg.unionByName(aggregate(df.filter(is_hot)))
        if hot_keys
        else non_hot_agg
    )


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the lowest on a tie.

    Unlike ``mode``, selecting from precomputed counts takes constant memory per group.
    """
    sort_key = when(col(value_col).isNotNull(), struct(-col(count_col), col(value_col)))
    return F.min(sort_key)[value_col]


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles of non-null values per key, one column per ``fractions`` entry.

    Fraction p lies at position p * (n - 1) of the n sorted values, with linear interpolation.
    Distinct values are ranked by a distributed running count, so groups can be of any size.
    """
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("_rows"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_rows").alias("_size"))
    ranked = with_running_aggregate(
        value_counts, Ordering(tuple(keys), (column,)), "_through", F.sum, col("_rows")
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(column)))

    def percentile(fraction: float) -> Column:
        position = fraction * (col("_size") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        lookup_join(ranked, group_sizes, keys, spread_by=[column])
        .groupBy(*keys)
        .agg(
            *(percentile(fraction).alias(name) for name, fraction in fractions.items())
        )
    )
