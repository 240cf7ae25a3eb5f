"""Bootstrap, streaming loads, refreshes and backfills of the star schema."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tunemart.analytics.listening import listening_cube
from tunemart.functions.epoch import to_millis
from tunemart.functions.keys import EVENT, LOCATION, SESSION
from tunemart.operators.joins import labelled_union, union_all
from tunemart.operators.versioning import VALIDITY_COLUMNS
from tunemart.plans.workspace import (
    scratch_store,
    scratch_warehouse,
    run_stream_job,
    run_stream_steps,
)
from tunemart.schemas.star import STAR
from tunemart.schemas.topics import (
    LISTENS,
    PAGE_VIEWS,
    QUARANTINED_MESSAGES,
    RAW_MESSAGES,
)
from tunemart.session import run_in_parallel
from tunemart.sources.folders import materialize
from tunemart.sources.logs import read_input, read_log
from tunemart.sources.stores import EPOCH_DAY, LOAD_ID
from tunemart.streaming.replay import replay
from tunemart.streaming.runner import StreamTarget, merge_streams, start_steps
from tunemart.warehouse import audits, loads
from tunemart.warehouse.arrivals import load_arrivals, session_writes
from tunemart.warehouse.ledger import Load, Snapshot, Warehouse

REFRESH_TIMES = (datetime(2024, 2, 1, tzinfo=UTC), datetime(2024, 4, 1, tzinfo=UTC))
FREQUENT_REFRESH_TIMES = tuple(
    datetime(2024, month, day, tzinfo=UTC)
    for month, day in ((2, 1), (2, 2), (3, 10), (4, 1))
)

_PLAY_COLUMNS = (
    "msg_offset",
    *EVENT,
    "user_id",
    "ts",
    "level",
    "duration",
    "artist",
    "song",
)
_SESSION_MEASURES = ("session_start_ts", "session_end_ts", "level", "session_duration")


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ten tables, load the songs and rerun creation; return column and row counts."""
    store = scratch_store(spark)
    warehouse = Warehouse(store)
    warehouse.create(STAR.tables)
    with warehouse.load() as load:
        loads.load_songs(load, read_log(spark, data_dir, LISTENS))
    warehouse.create(STAR.tables)

    table_dfs = run_in_parallel(
        spark, [partial(spark.read.parquet, store.path(t)) for t in STAR.tables]
    )
    table_stats = {
        table.name: df.agg(
            lit(len(df.drop(LOAD_ID, EPOCH_DAY).columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for table, df in zip(STAR.tables, table_dfs, strict=True)
    }
    return labelled_union(table_stats, "table_name")


def song_dim_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listens into the song dimension."""
    listens = read_log(spark, data_dir, LISTENS).select("msg_offset", "artist", "song")
    return run_stream_steps([loads.load_songs], listens).read(STAR.song_dim)


def location_dim_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views into the location dimension."""
    views = read_log(spark, data_dir, PAGE_VIEWS).select("msg_offset", *LOCATION)
    return run_stream_steps([loads.load_locations], views).read(STAR.location_dim)


def calendar_dims_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views into the date and datetime dimensions; return both, labelled by grain."""
    views = read_log(spark, data_dir, PAGE_VIEWS).select("msg_offset", "ts")
    stored = run_stream_steps([loads.load_calendar], views)
    renames = {
        "date_time_sk": "calendar_sk",
        "date_sk": "calendar_sk",
        "timestamp": "event_time",
    }
    dim_dfs = [
        stored.read(table)
        .withColumnsRenamed(renames)
        .select(lit(grain).alias("grain"), "*")
        for grain, table in (("second", STAR.date_time_dim), ("day", STAR.date_dim))
    ]
    return union_all(dim_dfs, allow_missing_columns=True)


def user_dim_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listens into the user dimension, which keeps each listener's first-seen profile."""
    listens = read_log(spark, data_dir, LISTENS).select(
        "msg_offset",
        "user_id",
        "first_name",
        "last_name",
        "gender",
        "registration",
        *LOCATION
    )
    return run_stream_steps([loads.load_users], listens).read(STAR.user_dim)


def event_dim_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views into the event dimension."""
    request_cols = ("user_agent", "page", "auth", "method", "status")
    views = read_log(spark, data_dir, PAGE_VIEWS).select(
        "msg_offset", *EVENT, "user_id", *request_cols, "level", "song"
    )
    return run_stream_steps([loads.load_events], views).read(STAR.event_dim)


def session_dim_bridge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views into the session dimension and bridge table; count events per session."""
    views = read_log(spark, data_dir, PAGE_VIEWS).select(
        "msg_offset", "user_id", *EVENT
    )
    stored = run_stream_steps([loads.load_sessions, loads.load_bridge], views)
    bridge = stored.read(STAR.bridge)
    event_counts = bridge.groupBy("session_sk").agg(count("*").alias("bridged_events"))
    sessions = stored.read(STAR.session_dim).join(event_counts, "session_sk", "left")
    return sessions.fillna({"bridged_events": 0})


def session_placeholder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listens into the session fact table, inserting a placeholder for each new session."""
    listens = read_log(spark, data_dir, LISTENS).select(
        "msg_offset", *SESSION, "ts", "duration", "level"
    )
    stored = run_stream_steps(
        [loads.load_session_placeholders, loads.load_sessions], listens
    )
    surrogate_keys = ("session_sk", "date_sk", "date_time_sk")
    return _sessions_by_natural_key(
        stored, *surrogate_keys, *_SESSION_MEASURES, "primary_s_location"
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema and check its stored keys for collisions and orphans."""
    return audits.integrity_report(_backfill_snapshot(spark, data_dir))


def _backfill_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    warehouse = scratch_warehouse(spark)
    listens, views = (
        read_log(spark, data_dir, topic) for topic in (LISTENS, PAGE_VIEWS)
    )
    loads.backfill(warehouse, listens, views)
    return warehouse.snapshot()


def _sessions_by_natural_key(stored: Snapshot, *columns: str) -> DataFrame:
    """Return session versions by natural key, dropping the fact's ``user_id`` (the main listener)."""
    versions = stored.read(STAR.session_fact).drop("user_id")
    joined_df = versions.join(stored.read(STAR.session_dim), "session_sk")
    return joined_df.select(*SESSION, *columns, *VALIDITY_COLUMNS)
