"""Batch time ranges, used to find affected stored rows and to split skewed keys."""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, try_subtract

from tunemart.operators import skew
from tunemart.operators.sequence import Ordering

# Up to this many rows, sorting in one task is faster than setting up range partitioning.
_SMALL_BATCH_ROWS = 100_000
_MAX_QUANTILES = 1000


def time_spans(
    df: DataFrame, key: str, start_col: str = "ts", end_col: str = "ts"
) -> DataFrame:
    """Return each key's minimum start as ``span_from`` and maximum end as ``span_to``."""
    return df.groupBy(key).agg(
        F.min(start_col).alias("span_from"), F.max(end_col).alias("span_to")
    )


def is_near_span(margin: int, start_col: str = "ts", end_col: str = "ts") -> Column:
    """Return whether a row, already joined to its key's span, is within ``margin`` of that span."""
    later_start = greatest("span_from", start_col)
    earlier_end = least("span_to", end_col)
    return (later_start <= earlier_end) | (
        try_subtract(later_start, earlier_end) <= margin
    )


def time_lower_bound(df: DataFrame, time_col: str, margin: int = 0) -> Column:
    """Return the minimum time minus ``margin`` as a literal, which allows predicate pushdown."""
    min_time = df.agg(F.min(time_col)).first()[0]
    return lit(None if min_time is None else max(min_time - margin, -(2**63)))


def fit_ordering_to_skew(df: DataFrame, ordering: Ordering) -> Ordering:
    """Return the ordering with slices sized to spread the hot keys of ``df`` over all tasks.

    A key is hot if it has more than one task's share of the rows; other keys use a plain window.
    Slices narrow as the task count grows. Their width is based on the time range excluding the
    outer quantiles, so that a few late rows do not inflate it. If more than a task's share of a
    large input still falls in one slice, as with a stuck clock, range partitioning is used instead.

    The result only affects the query plan, so ``df`` may be the input's upstream scan.
    """
    spark = df.sparkSession
    hash_expr = skew.key_hash(df, ordering.keys)
    num_tasks = skew.shuffle_task_count(spark)
    num_buckets = min(max(num_tasks, 10), _MAX_QUANTILES)
    fractions = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    quantiles_expr = expr(
        f"percentile_approx(`{ordering.order[0]}`, array({fractions}), {10 * num_buckets})"
    )
    total_rows, top_keys, quantiles = df.agg(
        F.count("*"), skew.heavy_hitters(spark, hash_expr), quantiles_expr
    ).first()

    split_counts = skew.compute_split_counts(top_keys, total_rows, num_tasks)
    hot_keys = [
        value for value, count in split_counts.items() if count > skew.SPLITS_PER_TASK
    ]
    span = quantiles[-1] - quantiles[0] if quantiles else 0
    width = max(1, span // (skew.SPLITS_PER_TASK * num_buckets))
    if (
        hot_keys
        and total_rows > _SMALL_BATCH_ROWS
        and any(b - a < width for a, b in pairwise(quantiles or ()))
    ):
        return replace(ordering, slice_width=None, is_hot=None)
    return replace(
        ordering, slice_width=width, is_hot=skew.key_hash_in(hash_expr, hot_keys)
    )
