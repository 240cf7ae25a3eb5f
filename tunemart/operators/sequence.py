"""Window functions that stay parallel when the partition key is skewed.

``Window.partitionBy(user)`` sends all of a user's rows to one task. Here each key's sequence is
split into consecutive slices and the window runs per slice. Values that cross slice boundaries,
such as the preceding row or the running total, come from a second window that reads at most two
rows per slice. No join is involved, and null keys are treated like any other key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tunemart.functions.columns import flag
from tunemart.functions.epoch import floor_div
from tunemart.sources.folders import checkpoint

_SLICE = "_slice"


@dataclass(frozen=True)
class Ordering:
    """A window definition: partition by ``keys`` and sort ascending by the ``order`` columns.

    Attributes:
        slice_width: the range of the first order column, a non-null integer, covered by one slice.
            If unset, Spark's range partitioner picks balanced slices by sampling. That works for
            any values, but costs an extra shuffle and a checkpoint.
        is_hot: a predicate that selects the hot keys. If set, every other key is a single slice.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_width: int | None = None
    is_hot: Column | None = None


def with_lag_lead(
    df: DataFrame,
    ordering: Ordering,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<name>`` (``lag``) and ``next_<name>`` (``lead``) for the given columns.

    The order columns must uniquely identify a row within its key.
    """
    slice_window = _slice_window(ordering)
    lags = {f"previous_{name}": lag(name) for name in previous}
    leads = {f"next_{name}": lead(name) for name in following}
    sliced_df = _partition_by_slice(_assign_slices(df, ordering), ordering).withColumns(
        {
            **{name: expr.over(slice_window) for name, expr in (lags | leads).items()},
            "_opens": lag(_SLICE).over(slice_window).isNull(),
            "_closes": lead(_SLICE).over(slice_window).isNull(),
        }
    )

    # A window over only the boundary rows fills in the lag and lead values that cross slices.
    is_boundary = _is_sliced(ordering) & (col("_opens") | col("_closes"))
    key_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.order)
    boundary_df = sliced_df.filter(is_boundary).withColumns(
        {
            name: when(col(boundary_col), expr.over(key_window)).otherwise(col(name))
            for boundary_col, exprs in (("_opens", lags), ("_closes", leads))
            for name, expr in exprs.items()
        }
    )
    return (
        sliced_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop(_SLICE, "_opens", "_closes")
    )


def with_running_aggregate(
    df: DataFrame,
    ordering: Ordering,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value`` per key, including the current row.

    Rows that tie on the order columns share a window frame. ``agg_func`` must be able to merge
    its own partial results, as ``sum``, ``min`` and ``max`` can.
    """
    sliced_df = _assign_slices(df.withColumn(output_col, value), ordering)
    key_window = Window.partitionBy(*ordering.keys).orderBy(_SLICE)
    # One extra row per slice holds the aggregate of earlier slices. Its null order columns sort first.
    carry_df = (
        sliced_df.filter(_is_sliced(ordering))
        .groupBy(*ordering.keys, _SLICE)
        .agg(agg_func(output_col).alias(output_col), lit(True).alias("_carried"))
        .withColumn(
            output_col,
            agg_func(output_col).over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    return (
        _partition_by_slice(sliced_df, ordering, carry_df)
        .withColumn(output_col, agg_func(output_col).over(_slice_window(ordering)))
        .filter(isnull("_carried"))
        .drop(_SLICE, "_carried")
    )


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Number each key's rows from 1. The order columns must be unique within a key."""
    return with_running_aggregate(df, ordering, output_col, F.sum, lit(1))


def collapse_runs(
    df: DataFrame, ordering: Ordering, value_col: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_col`` (null-safe) into one row.

    The result has the keys, ``value_col``, the ``sums``, and the order columns of the run's first
    and last rows as the structs ``first_row`` and ``last_row``. Runs are detected within each slice.
    Only a slice's first and last runs can cross a boundary, so only those are merged per key.
    """
    keys = ordering.keys
    slice_window = _slice_window(ordering)
    sort_key = struct(*ordering.order)
    matches_previous = (
        lag(struct(value_col)).over(slice_window).eqNullSafe(struct(value_col))
    )
    partial_runs = (
        _partition_by_slice(_assign_slices(df, ordering), ordering)
        .withColumns(
            {
                "_starts": flag(~matches_previous),
                "_ends": lead(_SLICE).over(slice_window).isNull(),
            }
        )
        .withColumn("_piece", F.sum("_starts").over(slice_window))
        .groupBy(*keys, _SLICE, "_piece", value_col)
        .agg(
            F.min(sort_key).alias("first_row"),
            F.max(sort_key).alias("last_row"),
            F.max("_ends").alias("_ends"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
    )

    is_first_run = col("_piece") == 1
    interior_slice_id = when(~is_first_run & ~col("_ends"), col(_SLICE))
    merge_window = Window.partitionBy(*keys, "_inner").orderBy(_SLICE, "_piece")
    continues_run = is_first_run & lag(struct(value_col)).over(merge_window).eqNullSafe(
        struct(value_col)
    )
    return (
        partial_runs.withColumn("_inner", interior_slice_id)
        .withColumn("_starts", flag(~continues_run))
        .withColumn("_run", F.sum("_starts").over(merge_window))
        .groupBy(*keys, "_inner", "_run", value_col)
        .agg(
            F.min("first_row").alias("first_row"),
            F.max("last_row").alias("last_row"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_inner", "_run")
    )


def _is_sliced(ordering: Ordering) -> Column:
    return lit(True) if ordering.is_hot is None else ordering.is_hot


def _assign_slices(df: DataFrame, ordering: Ordering) -> DataFrame:
    if ordering.slice_width is not None:
        slice_id = floor_div(ordering.order[0], ordering.slice_width)
        return df.withColumn(_SLICE, when(_is_sliced(ordering), slice_id).otherwise(0))
    # Range boundaries are sampled, so checkpoint to keep them stable when the rows are read twice.
    partitioned_df = df.repartitionByRange(*ordering.keys, *ordering.order)
    return checkpoint(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def _partition_by_slice(
    sliced_df: DataFrame, ordering: Ordering, extra_df: DataFrame | None = None
) -> DataFrame:
    """Union the sliced rows with ``extra_df``, if given, and prepare them for a per-slice window."""
    df = (
        sliced_df
        if extra_df is None
        else sliced_df.unionByName(extra_df, allowMissingColumns=True)
    )
    if ordering.slice_width is not None:
        return df
    # There are only as many ranges as tasks, and hash partitioning would give some tasks several.
    return df.repartitionById(max(sliced_df.rdd.getNumPartitions(), 1), _SLICE)


def _slice_window(ordering: Ordering) -> WindowSpec:
    return Window.partitionBy(*ordering.keys, _SLICE).orderBy(*ordering.order)
