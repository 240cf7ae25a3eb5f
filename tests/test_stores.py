import random
import threading
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import (
    EDGE_CASE_TEXTS,
    MIDNIGHT,
    embedded_database_url,
    events,
    make_df,
    message,
)
from tunemart.schemas.star import STAR
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS, RAW_MESSAGES
from tunemart.sources import folders
from tunemart.sources.brokers import open_broker
from tunemart.sources.messages import decode_messages
from tunemart.sources.stores import JdbcStore, open_store
from tunemart.warehouse.dimensions import user_dim
from tunemart.warehouse.loads import append_new_rows, load_users

TEXTS = Table(
    "Texts", "firstText string, secondText string, amount bigint", key=("first_text",)
)
CSV_TEXTS = Table(TEXTS.name, TEXTS.ddl, TEXTS.key, file_format="csv")
KAFKA_RECORDS_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)


@pytest.fixture(params=["parquet", "csv", "jdbc"])
def place(request, spark, tmp_path):
    """Return an empty store and the table definition to use with it."""
    if request.param == "jdbc":
        return open_store(spark, embedded_database_url()), TEXTS
    return open_store(spark, str(tmp_path)), (
        CSV_TEXTS if request.param == "csv" else TEXTS
    )


def test_write_read_round_trip_preserves_arbitrary_strings(spark, place):
    store, table = place
    rng = random.Random(6)
    # Fuzz with characters that commonly break CSV parsers.
    special_chars = "\"',\\\n\r\t #a\0\ufeff\u2028😀"
    random_texts = [
        "".join(rng.choices(special_chars, k=rng.randrange(6))) for _ in range(1500)
    ]
    texts = [None, "firstText", *EDGE_CASE_TEXTS, *random_texts]
    rows = [(text, rng.choice(texts), rng.choice([None, -5, 2**62])) for text in texts]
    rows.append((None, None, None))
    store.write(table, make_df(spark, table, rows))
    assert_same_rows(store.read(table), rows)


def test_append_inserts_only_new_keys_and_is_idempotent(spark, place):
    store, table = place
    append_new_rows(
        store, table, make_df(spark, table, [(None, "old", 1), ("a", "old", 1)])
    )
    incoming_df = make_df(
        spark, table, [(None, "new", 2), ("", "new", 2), ("a", "new", 2), ("a ", "", 2)]
    )
    for _ in range(2):
        append_new_rows(store, table, incoming_df)
    assert_same_rows(
        store.read(table),
        [(None, "old", 1), ("a", "old", 1), ("", "new", 2), ("a ", "", 2)],
    )


class DuplicatingStore(JdbcStore):
    """JDBC store that duplicates a row, simulating a task retry when an executor is lost after commit."""

    repeats = 0

    def _save(self, name, df, mode):
        if mode == "append" and self.repeats:
            self.repeats -= 1
            df = df.union(df.limit(1))
        super()._save(name, df, mode)


def test_task_retry_does_not_duplicate_or_lose_jdbc_rows(spark):
    store = DuplicatingStore(spark, embedded_database_url())
    rows = [("a", "twice", 1), ("a", "twice", 1), ("b", "once", 2)]
    store.repeats = 1
    store.write(TEXTS, make_df(spark, TEXTS, rows), "overwrite")
    assert_same_rows(store.read(TEXTS), rows)

    store.repeats = 99
    with pytest.raises(RuntimeError, match="wrote rows twice"):
        store.write(TEXTS, make_df(spark, TEXTS, rows[:1]), "overwrite")
    assert_same_rows(store.read(TEXTS), rows)


def test_stored_files_use_the_declared_column_names(spark, tmp_path):
    open_store(spark, str(tmp_path)).create(STAR.session_dim)
    stored_df = spark.read.parquet(str(tmp_path / "SessionDim"))
    assert stored_df.columns == ["SessionSK", "sessionId", "userId"]


def test_kafka_records_map_to_raw_messages_with_unique_offsets(spark):
    # Mock the Kafka connector; the broker address is a placeholder.
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = make_df(
        spark,
        KAFKA_RECORDS_DDL,
        [
            (LISTENS.name, partition, offset, MIDNIGHT, b"{}")
            for partition in (0, 1)
            for offset in (0, 1)
        ],
    )
    broker = open_broker(
        session, "kafka://broker.invalid:9092", {"minPartitions": "64"}
    )
    messages = broker.subscribe([LISTENS, PAGE_VIEWS])

    session.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "listen_events,page_view_events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000000",
        "minPartitions": "64",
    }
    RAW_MESSAGES.check(messages)
    assert messages.select("msg_offset").distinct().count() == 4


def test_user_dim_is_independent_of_batching_across_kafka_partitions(spark, warehouse):
    def read_listens(*records):
        # Mock the Kafka connector; the broker address is a placeholder.
        session = MagicMock()
        session.read.format().options().load.return_value = make_df(
            spark, KAFKA_RECORDS_DDL, records
        )
        messages = open_broker(session, "kafka://broker.invalid:9092").read([LISTENS])
        return decode_messages(messages).events(LISTENS)

    first_payload, second_payload = (
        message(LISTENS, event)["payload"] for event in events({}, {"city": "Later"})
    )
    # The earlier message has a high offset in one partition; the later one has offset 0 in another.
    records = [
        (LISTENS.name, 0, 900, MIDNIGHT, first_payload),
        (LISTENS.name, 1, 0, MIDNIGHT + timedelta(seconds=1), second_payload),
    ]
    for record in records:
        with warehouse.load() as load:
            load_users(load, read_listens(record))
    assert warehouse.read(STAR.user_dim).first().registration_city == "Testville"
    assert_same_rows(user_dim(read_listens(*records)), warehouse.read(STAR.user_dim))


@pytest.fixture
def writer(spark):
    """Yield a mock DataFrameWriter that captures the written DataFrame in ``writer.rows``."""
    mock_writer = MagicMock()
    for builder_method in (mock_writer.format, mock_writer.mode, mock_writer.options):
        builder_method.return_value = mock_writer

    test_thread_id = threading.get_ident()
    original_write = type(spark.range(0)).write

    def get_writer(df):
        # Other tests run concurrently, so only intercept writes from this thread.
        if threading.get_ident() != test_thread_id:
            return original_write.fget(df)
        mock_writer.rows = df
        return mock_writer

    with patch.object(type(spark.range(0)), "write", property(get_writer)):
        yield mock_writer


def test_kafka_messages_are_keyed_by_user_with_session_fallback(spark, writer):
    messages = [message(LISTENS, event) for event in events({}, {"user_id": None})]
    open_broker(spark, "kafka://broker.invalid:9092").publish(
        make_df(spark, RAW_MESSAGES, messages)
    )

    writer.format.assert_called_once_with("kafka")
    assert writer.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092"
    }
    writer.save.assert_called_once_with()
    assert writer.rows.columns == ["topic", "key", "value"]
    assert_same_rows(
        writer.rows,
        [(LISTENS.name, key, m["payload"]) for key, m in zip("71", messages)],
    )


def test_bigquery_write_uses_the_declared_columns(spark, writer):
    df = make_df(spark, "event_sk bigint, extra string, session_sk int", [(1, "x", 2)])
    open_store(spark, "bigquery:example.music").write(STAR.bridge, df, "append")

    writer.format.assert_called_once_with("bigquery")
    writer.mode.assert_called_once_with("append")
    table = "example.music.EventSessionBridge"
    writer.options.assert_called_once_with(writeMethod="direct", table=table)
    writer.save.assert_called_once_with()
    assert writer.rows.first().asDict() == {"SessionSK": 2, "EventSK": 1}


def test_bigquery_read_uses_fully_qualified_table_name(spark):
    # Mock the BigQuery connector; the project name is a placeholder.
    session = MagicMock()
    reader = session.read.format.return_value
    stored_df = make_df(spark, "a bigint, b bigint", [(1, 2)]).toDF(
        "EventSK", "SessionSK"
    )
    reader.options.return_value.load.return_value = stored_df
    df = open_store(session, "bigquery:example.music").read(STAR.bridge)

    session.read.format.assert_called_once_with("bigquery")
    assert (
        reader.options.call_args.kwargs["table"] == "example.music.EventSessionBridge"
    )
    assert to_sorted_rows(df.select("session_sk", "event_sk")) == [(2, 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_folder(session)


def test_temporary_folder_is_under_shared_folder_and_cleanup_keeps_parent(spark):
    with folders.temporary_folder(spark) as folder:
        assert folder.startswith(folders.shared_folder(spark) + "/")
        local_path = Path(folder.removeprefix("file:"))
        assert local_path.is_dir()
    assert not local_path.exists()
    assert local_path.parent.is_dir()


def test_successive_tables_retains_only_latest_checkpoint(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    with folders.successive_tables() as checkpoint:
        first_df = checkpoint(spark.range(3))
        second_df = checkpoint(first_df.filter("id > 0"))
        assert not get_table_dir(first_df).exists()
        assert second_df.count() == 2
    assert not get_table_dir(second_df).exists()
