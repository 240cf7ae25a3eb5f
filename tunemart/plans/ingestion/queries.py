"""Decoding and archiving messages, reading and replaying CSV, and loading plain tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    length,
    lit,
    split,
    zeroifnull,
)

from tunemart.analytics.exploration import message_fields
from tunemart.functions.columns import all_not_null
from tunemart.functions.keys import EVENT, SONG
from tunemart.operators.joins import union_all
from tunemart.plans.workspace import (
    database,
    scratch_store,
    scratch_warehouse,
    run_stream_job,
)
from tunemart.schemas.star import LEGACY_SESSION_FACTS
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import (
    CSV_LINES,
    LISTENS,
    QUARANTINED_MESSAGES,
    RAW_MESSAGES,
    TOPICS,
)
from tunemart.sources import csv_archive
from tunemart.sources.brokers import FolderBroker
from tunemart.sources.folders import scratch_folder
from tunemart.sources.logs import filter_arrived_before, read_input, read_log
from tunemart.sources.messages import decode_messages, filter_topics
from tunemart.streaming.archive import CSV_ARCHIVES, start_topic_archive
from tunemart.warehouse import dimensions
from tunemart.warehouse.loads import append_new_rows, load_quarantine

FIRST_LOAD_TIME = datetime(2024, 2, 1, tzinfo=UTC)

CSV_SONGS = Table(
    "SongDim", "artist string, song string, load_no int", key=SONG, file_format="csv"
)
DATABASE_USERS = Table(
    "UserProfiles",
    "user_id bigint, first_name string, last_name string, gender string, "
    "registration_ts bigint, registration_city string, load_no int",
    key=("user_id",),
)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid JSON message from the four topics into one typed event row."""
    messages = filter_topics(read_input(spark, data_dir, RAW_MESSAGES), TOPICS)
    events = decode_messages(messages.distinct()).all_events()
    return events.select(
        *RAW_MESSAGES.key, "page", "method", "status", *LISTENS.columns, "success"
    )


def faulty_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message that cannot be fully loaded, and report the reason."""
    warehouse = scratch_warehouse(spark)
    with warehouse.load() as load:
        load_quarantine(
            load, decode_messages(read_input(spark, data_dir, RAW_MESSAGES)).faulty()
        )
    bad_fields = array_remove(split("bad_fields", ","), "")
    payload_size = zeroifnull(length("payload")).cast("bigint")
    return warehouse.read(QUARANTINED_MESSAGES).select(
        *RAW_MESSAGES.key,
        "reason",
        bad_fields.alias("bad_fields"),
        payload_size.alias("payload_bytes")
    )


def message_field_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in each topic, which are shared, and when they first appeared."""
    return message_fields(read_input(spark, data_dir, RAW_MESSAGES))


def topic_archive_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each of the four topics to its own CSV directory, and read the archives back."""
    snapshot = run_stream_job(
        start_topic_archive, read_input(spark, data_dir, RAW_MESSAGES)
    )
    archives = [
        snapshot.read(table).withColumn("topic", lit(table.name))
        for table in CSV_ARCHIVES
    ]
    detail_cols = (
        "city",
        "zip",
        "user_agent",
        "page",
        "artist",
        "song",
        "duration",
        "success",
    )
    events = union_all(archives, allow_missing_columns=True)
    return events.select("topic", "ts", *EVENT, "user_id", *detail_cols)


def listen_csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived listen CSV lines into typed rows with timestamp columns."""
    return csv_archive.with_timestamps(_archived_listens(spark, data_dir)).drop(
        "user_agent"
    )


def csv_replay_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived listens as JSON messages, and decode them the same way the loads do."""
    messages = csv_archive.to_messages(_archived_listens(spark, data_dir), LISTENS)
    broker = FolderBroker(spark, scratch_folder(spark))
    broker.publish(messages)

    published_df = broker.published().withColumn(
        "message", col("payload").cast("string")
    )
    events = decode_messages(published_df).all_events()
    joined_df = events.join(messages.select("msg_offset", *CSV_LINES.key), "msg_offset")
    event_cols = ("ts", *EVENT, "user_id", "zip", "artist", "song", "duration")
    return joined_df.select(*CSV_LINES.key, "message", *event_cols)


def csv_warehouse_append(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Load songs into a CSV table in two batches, appending only new songs."""
    store = scratch_store(spark)
    for load_no, listens in _build_two_loads(
        read_log(spark, data_dir, LISTENS), first_load
    ).items():
        songs = dimensions.song_dim(listens)
        append_new_rows(store, CSV_SONGS, songs.withColumn("load_no", lit(load_no)))
    return store.read(CSV_SONGS)


def database_dimension_append(
    spark: SparkSession, data_dir: str, first_load: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Append new users to a database in two batches, using their earliest listen in the batch."""
    store = database(spark)
    timestamped_listens = read_log(spark, data_dir, LISTENS).filter(all_not_null("ts"))
    earliest_first = [asc_nulls_last(name) for name in ("ts", *EVENT, "msg_offset")]
    for load_no, listens in _build_two_loads(timestamped_listens, first_load).items():
        users = dimensions.user_dim(listens, earliest_first)
        append_new_rows(
            store, DATABASE_USERS, users.withColumn("load_no", lit(load_no))
        )
    return store.read(DATABASE_USERS)


def _archived_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_input(spark, data_dir, CSV_LINES)
    return csv_archive.load_lines(lines, LISTENS, scratch_store(spark))


def _build_two_loads(log_df: DataFrame, first_load: datetime) -> dict[int, DataFrame]:
    return {1: filter_arrived_before(log_df, first_load), 2: log_df}
