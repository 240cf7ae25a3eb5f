"""Load a batch of events into the star schema.

Each step takes a `Load`, a batch of events from one topic, and the schema. The same steps handle
micro-batches and full backfills, and are idempotent: rerunning one on the same events adds nothing.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tunemart.functions.keys import Entity
from tunemart.operators.joins import filter_new_rows
from tunemart.operators.ranking import first_per_key, first_per_new_key
from tunemart.operators.spans import time_lower_bound, time_spans
from tunemart.operators.versioning import insert_versions
from tunemart.schemas.star import STAR, StarSchema
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import QUARANTINED_MESSAGES
from tunemart.session import run_in_parallel
from tunemart.sources.stores import Store
from tunemart.warehouse import dimensions, facts, sessions
from tunemart.warehouse.erasure import ERASED_PLAYS, ERASED_VIEWS, drop_erased_events
from tunemart.warehouse.events import history_in
from tunemart.warehouse.ledger import Load, Warehouse
from tunemart.warehouse.takeover import adopt_inherited_facts

# Compact the last-plays table into a single load once it reaches this many loads.
_MAX_LAST_PLAY_LOADS = 4


def load_songs(load: Load, listens: DataFrame, star: StarSchema = STAR) -> None:
    """Insert new songs into SongDim."""
    _insert_new_rows(
        load, star, star.song_dim, dimensions.song_dim(listens, star.keys), listens
    )


def load_users(load: Load, listens: DataFrame, star: StarSchema = STAR) -> None:
    """Insert new listeners into UserDim. Existing profiles are never updated."""
    users = dimensions.user_dim(drop_erased_events(load.before, listens))
    load.insert_new(star.user_dim, users, drawn_from=listens)


def load_event_facts(load: Load, listens: DataFrame, star: StarSchema = STAR) -> None:
    """Insert new plays into EventFact and update the existing plays adjacent to them.

    Adjacent plays are looked up among each user's last play and plays with a recent enough
    ``next_ts``, so older history is not scanned, regardless of its size.
    """
    snapshot = load.before
    get_plays = partial(_get_new_plays, load, listens, star)
    new_plays, ordering = run_in_parallel(
        listens.sparkSession, [get_plays, partial(history_in, listens)]
    )
    if snapshot.is_loaded(star.play_log):
        spans = time_spans(new_plays, "user_id")
        has_recent_successor = col("next_ts") >= time_lower_bound(new_plays, "ts")
        revisions = snapshot.revisions(
            star.play_log, spans, ["user_id"], has_recent_successor
        ).unionByName(snapshot.revisions(star.last_plays, spans, ["user_id"]))
        linked_plays = facts.link_new_plays(
            new_plays, facts.surrounding_plays(revisions, spans), ordering
        )
    else:
        linked_plays = facts.link_plays(new_plays, ordering)
    logged = load.write(star.play_log, linked_plays)
    add_facts = partial(_add_facts, load, logged, star)
    run_in_parallel(
        listens.sparkSession,
        [add_facts, partial(_update_last_plays, load, logged, star)],
    )


def load_session_placeholders(
    load: Load, listens: DataFrame, star: StarSchema = STAR
) -> None:
    """Insert a SessionFact placeholder for each listening session that has no version yet."""
    placeholders = sessions.session_placeholders(
        drop_erased_events(load.before, listens), star.keys
    )
    if star.inherited:
        placeholders = first_per_key(placeholders, ["session_sk"], placeholders.columns)
    new_placeholders = load.before.unseen(
        star.session_fact, placeholders, key=["session_sk"]
    )
    load.add(star.session_fact, new_placeholders)


def load_locations(load: Load, views: DataFrame, star: StarSchema = STAR) -> None:
    """Insert new locations into LocationDim."""
    _insert_new_rows(
        load, star, star.location_dim, dimensions.location_dim(views, star.keys), views
    )


def load_calendar(load: Load, views: DataFrame, star: StarSchema = STAR) -> None:
    """Insert new seconds into DateTimeDim and new days into DateDim."""
    existing_keys = load.before.known_keys(
        star.date_time_dim, dimensions.date_time_key_rows(views, star.keys)
    )
    new_seconds = load.write(
        star.date_time_dim, dimensions.date_time_dim(views, star.keys, existing_keys)
    )
    # A new day implies a new second, and there are far fewer new seconds than page views.
    # An inherited schema must use the page views, since it drops new seconds on key collisions.
    timestamps = (
        views
        if star.inherited
        else new_seconds.withColumnRenamed("timestamp_unix", "ts")
    )
    _insert_new_rows(
        load, star, star.date_dim, dimensions.date_dim(timestamps, star.keys)
    )


def load_events(load: Load, views: DataFrame, star: StarSchema = STAR) -> None:
    """Insert new events into EventDim."""
    snapshot, table = load.before, star.event_dim
    existing_keys = snapshot.known_keys(table, _add_surrogate_keys(views, table, star))
    if star.inherited:
        # An erased event must not suppress a different event with a colliding surrogate key.
        retained_views = drop_erased_events(snapshot, views, ERASED_VIEWS)
    else:
        retained_views = drop_erased_events(snapshot, views)
        existing_keys = existing_keys.unionByName(
            snapshot.known_keys(ERASED_VIEWS, views)
        )
    load.add(table, dimensions.event_dim(retained_views, star.keys, existing_keys))


def load_sessions(load: Load, events: DataFrame, star: StarSchema = STAR) -> None:
    """Insert new sessions into SessionDim."""
    sessions_df = dimensions.session_dim(
        drop_erased_events(load.before, events), star.keys
    )
    _insert_new_rows(load, star, star.session_dim, sessions_df, events)


def load_bridge(load: Load, views: DataFrame, star: StarSchema = STAR) -> None:
    """Add unseen pairs of session and event to EventSessionBridge."""
    existing_keys = load.before.known_keys(
        star.bridge, dimensions.bridge_key_rows(views, star.keys)
    )
    key_pairs = dimensions.event_session_bridge(
        drop_erased_events(load.before, views), star.keys, existing_keys
    )
    load.add(star.bridge, key_pairs)


def load_event_versions(load: Load, listens: DataFrame) -> None:
    """Merge listens into the versioned fact table. A correction closes the previous version."""
    table = facts.VERSIONED_EVENT_FACT
    version_starts = facts.version_starts(listens)
    existing_versions = load.before.lookup(
        table, version_starts, ["session_id", "event_sk"]
    )
    load.add(
        table,
        insert_versions(
            existing_versions, facts.event_versions(listens), "event_sk", version_starts
        ),
    )


def load_quarantine(load: Load, invalid_messages: DataFrame) -> None:
    """Deduplicate invalid messages and quarantine them for repair."""
    load.first_deliveries(QUARANTINED_MESSAGES, invalid_messages)


LISTEN_STEPS = (load_event_facts, load_session_placeholders, load_songs, load_users)
PAGE_VIEW_STEPS = (
    load_calendar,
    load_events,
    load_bridge,
    load_sessions,
    load_locations,
)


def star_writes(
    load: Load, listens: DataFrame, views: DataFrame, star: StarSchema = STAR
) -> list[Callable[[], None]]:
    """Return the independent write tasks that load a batch into all ten tables."""
    return [
        *(partial(step, load, listens, star) for step in LISTEN_STEPS),
        *(partial(step, load, views, star) for step in PAGE_VIEW_STEPS),
    ]


def backfill(
    warehouse: Warehouse, listens: DataFrame, views: DataFrame, star: StarSchema = STAR
) -> None:
    """Rebuild all ten tables from event history. Readers see the old data until the commit."""
    with warehouse.load(rebuild=[*star.tables, *star.working_tables]) as load:
        run_in_parallel(warehouse.spark, star_writes(load, listens, views, star))


def append_new_rows(store: Store, table: Table, df: DataFrame) -> None:
    """Append rows with new keys to a plain table, creating it if necessary.

    This maintains a standalone dimension outside the warehouse for other tools to read directly.
    """
    store.create(table)
    store.write(table, filter_new_rows(df, store.read(table), table.key), "append")


def _insert_new_rows(
    load: Load,
    star: StarSchema,
    table: Table,
    df: DataFrame,
    events: DataFrame | None = None,
) -> DataFrame:
    """Insert new rows as `Load.insert_new` does. ``df`` must be unique by natural key."""
    if not star.inherited:
        return load.insert_new(table, df, drawn_from=events)
    existing_keys = load.before.known_keys(
        table, df if events is None else _add_surrogate_keys(events, table, star)
    )
    return load.write(table, first_per_new_key(df, existing_keys, table.columns))


def _add_surrogate_keys(events: DataFrame, table: Table, star: StarSchema) -> DataFrame:
    """Add the surrogate key columns that are part of the table's key."""
    return events.select(
        "*", *(star.keys.of(entity) for entity in Entity if f"{entity}_sk" in table.key)
    )


def _get_new_plays(load: Load, listens: DataFrame, star: StarSchema) -> DataFrame:
    """Return plays not yet in the play log, staging them if they will be read more than once."""
    snapshot = load.before
    existing_keys = snapshot.known_keys(star.play_log, listens)
    existing_keys = existing_keys.unionByName(
        snapshot.known_keys(ERASED_PLAYS, listens)
    )
    new_plays = facts.keyed_plays(
        drop_erased_events(snapshot, listens), star.keys, existing_keys
    )
    if star.inherited and snapshot.is_loaded(star.event_fact):
        return adopt_inherited_facts(load, load.stage(new_plays), star)
    return load.stage(new_plays) if snapshot.is_loaded(star.play_log) else new_plays


def _add_facts(load: Load, logged: DataFrame, star: StarSchema) -> None:
    """Write EventFact rows. Partition and sort first to avoid shuffling the derived columns."""
    plays = load.arrange(star.event_fact, logged.withColumn("timestamp", col("ts")))
    load.add(star.event_fact, facts.event_facts(plays, star.keys), arranged=True)


def _update_last_plays(load: Load, logged: DataFrame, star: StarSchema) -> None:
    table = star.last_plays
    last_plays = logged.filter(isnull("next_ts"))
    should_compact = len(load.before.load_ids(table)) >= _MAX_LAST_PLAY_LOADS
    if should_compact:
        last_plays = last_plays.unionByName(
            filter_new_rows(load.before.read(table), last_plays, table.key)
        )
    load.add(table, last_plays.hint("rebalance"), replacing=should_compact)
