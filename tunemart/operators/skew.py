"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunemart.session import SHUFFLE_PARTITIONS

# A key's splits are hash partitioned, so several per task are needed to balance the load.
SPLITS_PER_TASK = 4
_MAX_HOT_KEYS = 10_000
# With this many counters per top-k key, a hot key's count is overestimated by at most 20%.
_COUNTERS_PER_KEY = 20


def shuffle_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def key_hash(df: DataFrame, key_cols: Sequence[str]) -> str:
    """Build a SQL expression that hashes the key columns, cast to their types in ``df``."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'CAST(`{name}` AS {dtypes[name]})' for name in key_cols) or 0})"


def heavy_hitters(spark: SparkSession, hash_expr: str) -> Column:
    """Build a bounded-memory aggregate of the most frequent `key_hash` values and their counts."""
    top_k = min(SPLITS_PER_TASK * shuffle_task_count(spark), _MAX_HOT_KEYS)
    return F.expr(f"approx_top_k({hash_expr}, {top_k}, {_COUNTERS_PER_KEY * top_k})")


def compute_split_counts(
    top_keys: Iterable[Row], total_rows: int, num_tasks: int
) -> dict[int, int]:
    """Return the number of splits for each of the `heavy_hitters` that needs more than one."""
    rows_per_split = max(total_rows / (SPLITS_PER_TASK * num_tasks), 1)
    threshold = max(rows_per_split, total_rows / _MAX_HOT_KEYS)
    return {
        value: math.ceil(count / rows_per_split)
        for value, count in top_keys
        if count > threshold
    }


def find_hot_keys(df: DataFrame, hash_exprs: Sequence[str]) -> list[dict[int, int]]:
    """Compute the hot keys' split counts for each `key_hash` expression in a single pass."""
    spark = df.sparkSession
    total_rows, *results = df.agg(
        F.count("*"), *(heavy_hitters(spark, expr) for expr in hash_exprs)
    ).first()
    return [
        compute_split_counts(top_keys, total_rows, shuffle_task_count(spark))
        for top_keys in results
    ]


def key_hash_in(hash_expr: str, values: Iterable[int]) -> Column:
    """Return whether a `key_hash` expression matches any of the given values."""
    in_list = ", ".join(f"{value}L" for value in values)
    return F.expr(f"{hash_expr} IN ({in_list})" if in_list else "false")
