"""Slowly changing dimension (SCD) Type 2 history: each row version has a validity period.

A version is valid from ``record_valid_from`` up to ``record_valid_to``, both in epoch
milliseconds. The current version has a null end time and ``is_record_valid`` set to 1.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tunemart.functions.columns import ColumnOrName, as_column, flag
from tunemart.operators.sequence import Ordering, with_lag_lead
from tunemart.operators.spans import fit_ordering_to_skew

VALID_FROM = "record_valid_from"
VALID_TO = "record_valid_to"
IS_VALID = "is_record_valid"
VALIDITY_COLUMNS = (VALID_FROM, VALID_TO, IS_VALID)


def build_validity_columns(
    start: ColumnOrName, end: ColumnOrName | None = None
) -> dict[str, Column]:
    """Build a version's three validity columns. It is current if ``end`` is omitted or null."""
    valid_to = as_column(lit(None) if end is None else end).cast("bigint")
    return {
        VALID_FROM: as_column(start).cast("bigint"),
        VALID_TO: valid_to,
        IS_VALID: flag(valid_to.isNull()),
    }


def current_versions(versions: DataFrame) -> DataFrame:
    """Return only the current versions."""
    return versions.filter(col(IS_VALID) == 1)


def version_ordering(versions: DataFrame, key: str, *tie_breakers: str) -> Ordering:
    """Build an ordering of each key's versions, oldest first. Only hot keys are sliced."""
    return fit_ordering_to_skew(versions, Ordering((key,), (VALID_FROM, *tie_breakers)))


def chain_versions(versions: DataFrame, ordering: Ordering) -> DataFrame:
    """Close each version at the start of the next one. Start times must be unique per key."""
    next_start_col = f"next_{VALID_FROM}"
    lead_df = with_lag_lead(versions, ordering, following=[VALID_FROM])
    return lead_df.withColumns(build_validity_columns(VALID_FROM, next_start_col)).drop(
        next_start_col
    )


def drop_unchanged_versions(
    versions: DataFrame, ordering: Ordering, tracked_cols: Sequence[str]
) -> DataFrame:
    """Drop the versions whose ``tracked_cols`` all match the previous version."""
    lag_df = with_lag_lead(
        versions.withColumn("_values", struct(*tracked_cols)),
        ordering,
        previous=["_values"],
    )
    changed_df = lag_df.filter(~col("_values").eqNullSafe(col("previous__values")))
    return changed_df.select(*versions.columns)


def insert_versions(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    skew_source_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to upsert to merge effective-dated versions into a stored history.

    ``incoming_df`` has one row per key and start time. Start times that are already stored are
    ignored; the rest are inserted in time order, however late they arrive. The result contains
    the new versions and the stored versions that now end earlier.

    The inputs are unioned rather than joined: a duplicate start sorts just before the matching
    stored version. If ``incoming_df`` is expensive to compute, pass the keys and start times of
    its upstream scan as ``skew_source_df`` to detect hot keys there instead.
    """
    starts_df = (incoming_df if skew_source_df is None else skew_source_df).select(
        key, VALID_FROM
    )
    ordering = version_ordering(
        starts_df.union(stored_df.select(key, VALID_FROM)), key, "_is_stored"
    )
    combined_df = incoming_df.withColumn("_is_stored", lit(False)).unionByName(
        stored_df.withColumn("_is_stored", lit(True))
    )
    is_stored = col("_is_stored")
    next_start = col(f"next_{VALID_FROM}")
    is_insert = ~is_stored & ~next_start.eqNullSafe(col(VALID_FROM))
    is_update = (
        is_stored & ~col("next__is_stored") & ~next_start.eqNullSafe(col(VALID_TO))
    )
    return (
        with_lag_lead(combined_df, ordering, following=[VALID_FROM, "_is_stored"])
        .filter(is_insert | is_update)
        .withColumns(build_validity_columns(VALID_FROM, next_start))
        .select(*stored_df.columns)
    )


def supersede_versions(
    current_df: DataFrame,
    latest_df: DataFrame,
    key: str,
    as_of: int,
    differs: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the rows to upsert to apply ``latest_df`` (one row per key), effective ``as_of``.

    A current version is closed if it started before ``as_of`` and ``differs(old, new)`` is true.
    A key left without a current version gets a new one. The merge is idempotent: a rerun returns
    no rows. If a key incorrectly has two current versions, the outdated one is closed.
    """
    value_cols = [name for name in current_df.columns if name not in VALIDITY_COLUMNS]
    joined_df = latest_df.select(key, struct(*value_cols).alias("new")).join(
        current_df.select(key, struct(*value_cols, VALID_FROM).alias("old")),
        key,
        "left",
    )
    old, new = col("old"), col("new")
    key_window = Window.partitionBy(key)
    remains_current = old.isNotNull() & ~col("closes")
    flagged_df = joined_df.withColumn(
        "closes", old.isNotNull() & (old[VALID_FROM] < as_of) & differs(old, new)
    ).withColumn(
        "opens",
        ~F.max(remains_current).over(key_window)
        & old[VALID_FROM].eqNullSafe(F.max(old[VALID_FROM]).over(key_window)),
    )

    def build_version(source: Column, validity: dict[str, Column]) -> Column:
        fields = {name: source[name] for name in value_cols} | validity
        return struct(*(fields[name].alias(name) for name in current_df.columns))

    closed = when(
        col("closes"),
        build_version(old, build_validity_columns(old[VALID_FROM], lit(as_of))),
    )
    opened = when(col("opens"), build_version(new, build_validity_columns(lit(as_of))))
    return flagged_df.select(inline(array_compact(array(closed, opened))))
