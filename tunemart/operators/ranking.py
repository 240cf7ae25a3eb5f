"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tunemart.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1.

    For ``n`` up to 1000, Spark applies the limit in every map task before the shuffle (a
    partial ``WindowGroupLimit``), so a hot key shuffles at most ``n`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def first_per_new_key(
    df: DataFrame, existing_keys: DataFrame, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Apply `first_per_key` to keys not in ``existing_keys``, using null-safe equality.

    The columns of ``existing_keys`` form the key. Existing keys are unioned with the input and
    always rank first, displacing any matching rows. This takes one shuffle, whereas a null-safe
    anti join would shuffle the deduplicated rows a second time.
    """
    combined = df.withColumn("_is_new", lit(True)).unionByName(
        existing_keys.withColumn("_is_new", lit(False)), allowMissingColumns=True
    )
    deduped = first_per_key(combined, existing_keys.columns, ["_is_new", *order_by])
    return deduped.filter("_is_new").drop("_is_new")


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows overall in the given order, with a 1-based ``position``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )
