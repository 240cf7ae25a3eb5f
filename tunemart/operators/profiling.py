"""Data profiling: keys, functional dependencies, completeness, value domains and samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    collect_list,
    conv,
    count,
    count_distinct,
    explode,
    flatten,
    isnull,
    lit,
    map_from_arrays,
    md5,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import FractionalType

from tunemart.functions.columns import all_not_null
from tunemart.operators.joins import labelled_union, fill_missing_labels
from tunemart.operators.sequence import Ordering, with_row_number


def key_cardinality(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare each candidate key's distinct count with the row count. Null counts as a value."""
    counts = df.agg(
        count("*").alias("total_rows"),
        *(
            count_distinct(struct(*key)).alias(name)
            for name, key in candidate_keys.items()
        ),
    )
    by_candidate = counts.unpivot(
        "total_rows", list(candidate_keys), "candidate", "distinct_keys"
    )
    is_unique = col("total_rows") == col("distinct_keys")
    return by_candidate.select(
        "candidate", "total_rows", "distinct_keys", is_unique.alias("is_unique")
    )


def distinct_counts(
    dfs: Mapping[str, DataFrame], label_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Count rows and exact distinct values per DataFrame, and overall under the label ``all``.

    ``columns`` maps each output name to the column to count. Null counts as a value.
    """
    combinations = (
        labelled_union(dfs, label_col, *columns.values())
        .groupBy(label_col, *columns.values())
        .agg(count("*").alias("_rows"))
        .withColumn(label_col, explode(array(label_col, lit("all"))))
    )
    counts = combinations.groupBy(label_col).agg(
        F.sum("_rows").alias("total_rows"),
        *(
            count_distinct(struct(column)).alias(name)
            for name, column in columns.items()
        ),
    )
    return fill_missing_labels(counts, label_col, [*dfs, "all"])


def group_sizes(
    df: DataFrame, keys: Sequence[str], alias: str = "row_count"
) -> DataFrame:
    """Count rows per key, excluding rows with a null in any key column."""
    return df.filter(all_not_null(*keys)).groupBy(*keys).agg(count("*").alias(alias))


def ranked_group_sizes(
    df: DataFrame, keys: Sequence[str], alias: str = "row_count"
) -> DataFrame:
    """Return `group_sizes` with a 1-based ``position``, ranked by descending size, then by key."""
    sizes = group_sizes(df, keys, alias).withColumn("_descending", -col(alias))
    ranked = with_row_number(sizes, Ordering((), ("_descending", *keys)), "position")
    return ranked.drop("_descending")


def collect_value_lists(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each key's ``row_count`` and sorted non-null ``values``, keeping duplicates.

    Duplicates are shuffled as counts and expanded only in the final list.
    """
    counts = (
        df.filter(all_not_null(*keys))
        .groupBy(*keys, column)
        .agg(count("*").alias("_rows"))
    )
    entries = sort_array(
        collect_list(when(all_not_null(column), struct(column, "_rows")))
    )
    expanded = transform(
        entries, lambda entry: array_repeat(entry[column], entry["_rows"].cast("int"))
    )
    return counts.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), flatten(expanded).alias("values")
    )


def functional_dependency(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Return distinct dependent ``values``, ``has_one_value`` and ``has_null`` per determinant."""
    pairs = (
        df.filter(all_not_null(determinant)).select(determinant, dependent).distinct()
    )
    return pairs.groupBy(determinant).agg(
        sort_array(collect_list(dependent)).alias("values"),
        (count(dependent) == 1).alias("has_one_value"),
        bool_or(isnull(dependent)).alias("has_null"),
    )


def completeness(df: DataFrame, key: str) -> DataFrame:
    """Return ``total_rows`` and each column's non-null count (``<column>_count``) per key."""
    non_null_counts = [
        count(name).alias(f"{name}_count") for name in df.columns if name != key
    ]
    grouped = df.filter(all_not_null(key)).groupBy(key)
    return grouped.agg(count("*").alias("total_rows"), *non_null_counts)


def category_shares(df: DataFrame, column: str, alias: str = "row_count") -> DataFrame:
    """Return each non-null value's row count and ``share`` of the total, which includes nulls."""
    total_rows = df.agg(count("*")).scalar()
    return group_sizes(df, [column], alias).withColumn("share", col(alias) / total_rows)


def missing_keys(
    df: DataFrame, reference: DataFrame, key: str, alias: str
) -> DataFrame:
    """Return the non-null keys of ``df`` missing from ``reference``, with their row counts."""
    return group_sizes(df, [key], alias).join(
        reference.select(key).distinct(), key, "left_anti"
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and string ``column_value``, including nulls."""
    string_df = df.select(*(_as_text(df, name).alias(name) for name in df.columns))
    unpivoted = string_df.unpivot([], df.columns, "column_name", "column_value")
    return unpivoted.groupBy("column_name", "column_value").agg(
        count("*").alias("row_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, and min and max string length.

    Lengths are null for fractional types, which have no canonical string representation.
    """
    null_count = when(isnull("column_value"), col("row_count")).otherwise(0)
    length = when(
        ~col("column_name").isin(_fractional_columns(df)), F.length("column_value")
    )
    profile = (
        value_counts(df)
        .groupBy("column_name")
        .agg(
            F.sum(null_count).alias("null_count"),
            count("column_value").alias("distinct_values"),
            struct(
                F.min(length).alias("min_length"), F.max(length).alias("max_length")
            ).alias("lengths"),
        )
    )
    return fill_missing_labels(profile, "column_name", df.columns).select(
        "column_name",
        "null_count",
        (col("null_count") > 0).alias("has_nulls"),
        "distinct_values",
        "lengths.*",
    )


def frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Return `value_counts` for non-null values in at least a ``min_support`` fraction of rows.

    The first pass finds a superset using a fixed number of counters per column. The second counts
    those candidates exactly. In neither pass does the shuffle size grow with cardinality.
    """
    frequent_items = df.freqItems(df.columns, min_support / 2).first()
    candidate_cols = [
        when(col(name).isin(candidates), col(name)).alias(name)
        for name, candidates in zip(df.columns, frequent_items, strict=True)
    ]
    counts = value_counts(df.select(*candidate_cols)).filter(
        all_not_null("column_value")
    )
    return counts.filter(col("row_count") / df.agg(count("*")).scalar() >= min_support)


def approximate_percentiles(
    df: DataFrame,
    key: str,
    column: str,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an observed value per key and ``percent``, with rank error at most n / accuracy."""
    fractions = [percent / 100 for percent in percents]
    summaries = (
        df.filter(all_not_null(column))
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(column, fractions, accuracy).alias("_values"),
        )
    )
    by_percent = map_from_arrays(lit(list(percents)), "_values")
    exploded = summaries.select(
        key, "row_count", explode(by_percent).alias("percent", column)
    )
    return exploded.select(key, "percent", "row_count", column)


def deterministic_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return one row for each of the ``sample_size`` keys with the lowest MD5 hash (``draw``).

    Keys are hashed as strings. To avoid deduplicating the whole table, a first pass buckets the
    keys and finds the minimum hash per bucket. The lowest ``sample_size`` minimums belong to
    distinct keys, so they give an upper bound on the hashes in the sample.
    """
    hashed = df.withColumn("draw", md5(col(key).cast("string")))
    hash_prefix = conv(substring("draw", 1, 15), 16, 10).cast("bigint")
    upper_bound = (
        hashed.groupBy(pmod(F.hash(key), lit(4 * sample_size)))
        .agg(F.min(hash_prefix).alias("lowest"))
        .orderBy("lowest")
        .limit(sample_size)
        .agg(when(count("*") == sample_size, F.max("lowest")).otherwise(16**15))
    )
    candidates = hashed.filter(hash_prefix <= upper_bound.scalar()).dropDuplicates(
        [key]
    )
    return candidates.orderBy("draw", key).limit(sample_size)


def shared_columns(*dfs: DataFrame) -> list[str]:
    """Return the column names common to all DataFrames, in the order of the first."""
    first, *others = dfs
    return [
        name for name in first.columns if all(name in other.columns for other in others)
    ]


def _fractional_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]


def _as_text(df: DataFrame, column: str) -> Column:
    # Add zero to normalise -0.0 to 0.0; they are equal but cast to different strings.
    value = col(column) + 0 if column in _fractional_columns(df) else col(column)
    return value.cast("string")
