"""Build dimension and bridge table rows from a batch of events.

Every builder returns one row per natural key. When events conflict on other columns, the earliest
arrival is kept, so incremental loads produce the same rows as a full load.

Builders for tables that grow with every event also accept the target table's ``existing_keys``.
They then return one row per new key, while still shuffling the events only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunemart.functions import epoch
from tunemart.functions.columns import ColumnOrName, all_not_null, flag
from tunemart.functions.keys import LOCATION, SESSION, WIDE_KEYS, Entity, KeyScheme
from tunemart.operators.ranking import first_per_key, first_per_new_key
from tunemart.warehouse.events import (
    LISTEN_VIEW_JOIN_KEY,
    arrival_order,
    deduplicate_events,
)


def song_dim(listens: DataFrame, key_scheme: KeyScheme = WIDE_KEYS) -> DataFrame:
    """Build one row per artist and song, using exact, null-safe comparison."""
    return (
        listens.select("artist", "song")
        .distinct()
        .select(key_scheme.of(Entity.SONG), "*")
    )


def location_dim(views: DataFrame, key_scheme: KeyScheme = WIDE_KEYS) -> DataFrame:
    """Build one row per location, using exact, null-safe comparison."""
    return (
        views.select(*LOCATION).distinct().select(key_scheme.of(Entity.LOCATION), "*")
    )


def user_dim(listens: DataFrame, order_by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Build one row per non-null user from their first listen by ``order_by`` (default: arrival)."""
    user_listens = listens.filter(all_not_null("user_id"))
    first_listens = first_per_key(
        user_listens, ["user_id"], order_by or arrival_order(listens)
    )
    return first_listens.select(
        "user_id",
        "first_name",
        "last_name",
        "gender",
        col("registration").alias("registration_ts"),
        *(col(name).alias(f"registration_{name}") for name in LOCATION),
    )


def date_dim(views: DataFrame, key_scheme: KeyScheme = WIDE_KEYS) -> DataFrame:
    """Build one row per UTC day with at least one page view."""
    min_ts_df = _min_ts_per_period(views, epoch.epoch_day("ts"))
    return _build_calendar_dim(
        min_ts_df, key_scheme.of(Entity.DATE), epoch.date_parts("ts")
    )


def date_time_dim(
    views: DataFrame,
    key_scheme: KeyScheme = WIDE_KEYS,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Build one row per UTC second with at least one page view."""
    if existing_keys is None:
        min_ts_df = _min_ts_per_period(views, epoch.epoch_second("ts"))
    else:
        min_ts_df = first_per_new_key(
            date_time_key_rows(views, key_scheme), existing_keys, ["ts"]
        )
    return _build_calendar_dim(
        min_ts_df, key_scheme.of(Entity.DATE_TIME), epoch.date_time_parts("ts")
    )


def date_time_key_rows(
    views: DataFrame, key_scheme: KeyScheme = WIDE_KEYS
) -> DataFrame:
    """Select `date_time_dim` keys and timestamps, keeping duplicates to avoid a shuffle."""
    truncated_ts = epoch.truncate_to_second("ts").alias("timestamp")
    return views.filter(all_not_null("ts")).select(
        key_scheme.of(Entity.DATE_TIME), truncated_ts, "ts"
    )


def event_dim(
    views: DataFrame,
    key_scheme: KeyScheme = WIDE_KEYS,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Build one row per event, including anonymous ones. Flag events with a song as listens."""
    derived_cols = {
        "event_sk": key_scheme.of(Entity.EVENT),
        "is_listen_event": flag(all_not_null("song")),
    }
    return deduplicate_events(views.withColumns(derived_cols), existing_keys).select(
        key_scheme.of(Entity.EVENT),
        "user_id",
        "item_in_session",
        "session_id",
        "user_agent",
        "page",
        "auth",
        "method",
        "status",
        "level",
        "is_listen_event",
    )


def session_dim(events: DataFrame, key_scheme: KeyScheme = WIDE_KEYS) -> DataFrame:
    """Build one row per session and non-null user. A session id shared by two users yields two."""
    sessions = (
        events.filter(all_not_null(*SESSION)).select("session_id", "user_id").distinct()
    )
    return sessions.select(key_scheme.of(Entity.SESSION), "*")


def event_session_bridge(
    views: DataFrame,
    key_scheme: KeyScheme = WIDE_KEYS,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Build the distinct surrogate key pairs that map each event to its sessions."""
    key_pairs = bridge_key_rows(views, key_scheme)
    return (
        key_pairs.distinct()
        if existing_keys is None
        else first_per_new_key(key_pairs, existing_keys)
    )


def bridge_key_rows(views: DataFrame, key_scheme: KeyScheme = WIDE_KEYS) -> DataFrame:
    """Select `event_session_bridge` rows, keeping duplicates to avoid a shuffle."""
    return views.filter(all_not_null(*LISTEN_VIEW_JOIN_KEY)).select(
        key_scheme.of(Entity.SESSION), key_scheme.of(Entity.EVENT)
    )


def session_members(views: DataFrame) -> DataFrame:
    """Return the bridge's natural keys: distinct (user, session, item) rows with no nulls."""
    return (
        views.filter(all_not_null(*LISTEN_VIEW_JOIN_KEY))
        .select(*LISTEN_VIEW_JOIN_KEY)
        .distinct()
    )


def _min_ts_per_period(views: DataFrame, period: Column) -> DataFrame:
    return views.filter(all_not_null("ts")).groupBy(period).agg(F.min("ts").alias("ts"))


def _build_calendar_dim(
    min_ts_df: DataFrame, key: Column, date_parts: dict[str, Column]
) -> DataFrame:
    """Build one row per period, using the timestamp of its earliest page view."""
    return min_ts_df.select(
        key,
        epoch.truncate_to_second("ts").alias("timestamp"),
        col("ts").alias("timestamp_unix"),
        *(part.alias(name) for name, part in date_parts.items()),
    )
