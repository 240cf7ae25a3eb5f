"""Streaming output is unaffected by batch boundaries, redelivery, failures and restarts."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.conftest import BROADCAST_THRESHOLD
from tests.samples import T0, events, make_df, make_event_log, message
from tunemart.functions.epoch import HOUR_MS, MINUTE_MS, to_millis
from tunemart.plans.catalog import QUERIES, get_reference_sql
from tunemart.schemas.star import STAR
from tunemart.schemas.topics import LISTENS, LOGINS, PAGE_VIEWS, RAW_MESSAGES
from tunemart.sources.brokers import FolderBroker
from tunemart.sources.logs import read_log
from tunemart.sources.stores import FolderStore
from tunemart.streaming import alerts, metrics, twins, visits
from tunemart.streaming.archive import CSV_ARCHIVES, start_topic_archive
from tunemart.streaming.replay import offset_ranges
from tunemart.streaming.runner import StreamTarget, start_steps
from tunemart.warehouse import loads

STREAMING_TABLES = {
    "stream_distinct_listens": (
        LISTENS,
        metrics.load_distinct_listens,
        metrics.DISTINCT_LISTENS,
    ),
    "stream_user_running_totals": (
        LISTENS,
        metrics.load_user_totals,
        metrics.USER_TOTALS,
    ),
    "stream_sliding_listen_counts": (
        LISTENS,
        metrics.load_sliding_counts,
        metrics.SLIDING_COUNTS,
    ),
    "stream_visits_by_inactivity": (PAGE_VIEWS, visits.load_visits, visits.VISITS),
    "stream_failed_login_alerts": (
        LOGINS,
        alerts.load_login_alerts,
        alerts.LOGIN_ALERTS,
    ),
}


class FailingStore(FolderStore):
    """A store that raises immediately after writing to the given table."""

    def __init__(self, store: FolderStore, table_name: str) -> None:
        super().__init__(store.spark, store.root)
        self.table_name = table_name

    def write_load(self, table, df, load_id):
        super().write_load(table, df, load_id)
        if table.name == self.table_name:
            raise OSError("simulated loss of the storage connection")


def apply_batches(warehouse, step, topic, *batches):
    """Run a load step on consecutive micro-batches, each given as a list of event overrides."""
    log_df = make_event_log(
        warehouse.spark, topic, *(event for batch in batches for event in batch)
    )
    start_offset = 0
    for batch in batches:
        with warehouse.load() as load:
            step(
                load,
                log_df.filter(
                    log_df.msg_offset.between(
                        start_offset, start_offset + len(batch) - 1
                    )
                ),
            )
        start_offset += len(batch)


def read_last_load(warehouse, table):
    snapshot = warehouse.snapshot()
    return snapshot.written_after(table, snapshot.load_ids(table)[-2])


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "messages"))


@pytest.mark.parametrize("count", [1, 4])
def test_offset_ranges_cover_log_in_order(spark, messy_dir, count):
    offsets = read_log(spark, messy_dir, LISTENS).select("msg_offset")
    ranges = [sorted(batch_df.collect()) for batch_df in offset_ranges(offsets, count)]
    assert len(ranges) == count
    assert sum(ranges, []) == sorted(offsets.collect())


def test_query_with_trigger_interval_stays_active(spark, warehouse, broker, tmp_path):
    first_batch, second_batch = (
        [message(LISTENS, event)] for event in events({}, {"song": "Later"})
    )
    broker.publish(make_df(spark, RAW_MESSAGES, first_batch))
    target = StreamTarget(warehouse, str(tmp_path / "progress"), interval="1 second")
    query = start_topic_archive(broker.subscribe([LISTENS]), target)
    try:
        query.processAllAvailable()
        broker.publish(make_df(spark, RAW_MESSAGES, first_batch + second_batch))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    archive = next(table for table in CSV_ARCHIVES if table.name == LISTENS.name)
    assert to_sorted_rows(warehouse.read(archive).select("song")) == [
        ("Later",),
        ("Placeholder",),
    ]


def test_date_dim_keeps_timestamp_from_first_load(warehouse):
    batches = [
        [{"ts": T0 + 5500}, {"ts": T0 + 5400}],
        [{"ts": T0}, {"ts": -(10**13) - 1}],
    ]
    apply_batches(warehouse, loads.load_calendar, PAGE_VIEWS, *batches)
    days = warehouse.read(STAR.date_dim).selectExpr(
        "timestamp_unix", "unix_millis(timestamp)"
    )
    assert to_sorted_rows(days) == [
        (-(10**13) - 1, -(10**13) - 1000),
        (T0 + 5400, T0 + 5000),
    ]
    assert warehouse.read(STAR.date_time_dim).count() == 3


def test_compaction_between_batches_limits_file_count(spark, warehouse, tmp_path):
    def count_files_and_load(load, listens):
        file_counts.append(len(load.before.read(STAR.song_dim).inputFiles()))
        loads.load_songs(load, listens)

    file_counts = []
    songs = spark.range(20, numPartitions=20).selectExpr(
        "'A' AS artist", "string(id) AS song"
    )
    songs.write.parquet(str(tmp_path / "songs"))
    reader = spark.readStream.schema(songs.schema).option("maxFilesPerTrigger", 1)
    target = StreamTarget(warehouse, str(tmp_path / "progress"), compact_after=4)
    stream = reader.parquet(str(tmp_path / "songs"))
    start_steps(stream, target, [count_files_and_load]).awaitTermination()
    assert len(file_counts) == warehouse.read(STAR.song_dim).count() == 20
    assert max(file_counts) == file_counts[4]


def test_failures_with_same_timestamp_are_counted_without_skew(spark):
    session, num_rows = spark.newSession(), 120_000
    session.conf.set(BROADCAST_THRESHOLD, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    failures = session.range(num_rows).selectExpr(
        "1L AS session_id", "id AS item_in_session", "5L AS ts"
    )
    by_partition = alerts.with_recent_failures(failures).groupBy(
        spark_partition_id(), "recent_failures"
    )
    _, failure_counts, partition_sizes = zip(*by_partition.count().collect())
    assert set(failure_counts) == {num_rows} == {sum(partition_sizes)}
    assert max(partition_sizes) < num_rows / 4


def test_late_views_merge_visits_and_update_start_time(warehouse):
    def view_at(minutes, **overrides):
        return {"ts": T0 + minutes * MINUTE_MS, **overrides}

    batches = [
        [view_at(0), view_at(60, session_id=2), view_at(500)],
        [view_at(30)],
        [view_at(470), view_at(-31)],
    ]
    apply_batches(warehouse, visits.load_visits, PAGE_VIEWS, *batches)
    assert_same_rows(
        warehouse.read(visits.VISITS),
        [
            (7, T0 + start * MINUTE_MS, T0 + end * MINUTE_MS, views, sessions)
            for start, end, views, sessions in [
                (-31, -31, 1, 1),
                (0, 60, 3, 2),
                (470, 500, 2, 1),
            ]
        ],
    )


def test_late_login_failure_triggers_alert_for_stored_failure(warehouse):
    batches = [[5 * MINUTE_MS, 4 * MINUTE_MS], [-1], [0]]
    failures = [
        [{"ts": T0 + ms, "success": "false"} for ms in batch] for batch in batches
    ]
    apply_batches(warehouse, alerts.load_login_alerts, LOGINS, *failures)
    stored_alerts = warehouse.read(alerts.LOGIN_ALERTS).select("ts", "recent_failures")
    assert to_sorted_rows(stored_alerts) == [
        (T0 + 4 * MINUTE_MS, 3),
        (T0 + 5 * MINUTE_MS, 3),
    ]


def test_late_matching_view_replaces_unmatched_row(spark, warehouse):
    listens = make_event_log(spark, LISTENS, {}, {})
    views = make_event_log(
        spark, PAGE_VIEWS, {"ts": T0 - 2 * MINUTE_MS}, {"ts": T0 + 3 * MINUTE_MS + 1}
    )
    with warehouse.load() as load:
        twins.load_matches(load, listens, views.limit(0))
    assert warehouse.read(twins.MATCHES).filter("view_offset IS NULL").count() == 2
    with warehouse.load() as load:
        twins.load_matches(load, listens, views)
    assert to_sorted_rows(warehouse.read(twins.MATCHES)) == [
        (0, 0, 2 * MINUTE_MS, 200),
        (1, None, None, None),
    ]


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_streaming_tables_handle_out_of_order_and_replayed_batches(
    spark, warehouse, messy_dir, name
):
    topic, step, table = STREAMING_TABLES[name]
    log_df = read_log(spark, messy_dir, topic)
    for batch_df in [*reversed(offset_ranges(log_df, 3)), log_df]:
        with warehouse.load() as load:
            step(load, batch_df)
    expected = run_sql(get_reference_sql(QUERIES[name]), messy_dir)
    assert_same_rows(warehouse.read(table).select(*expected.column_names), expected)


@pytest.mark.parametrize("inputs", ["stored", "messy"])
def test_watermark_drops_only_late_views(spark, input_folders, inputs):
    input_dir = input_folders[inputs]
    timestamps_sql = (
        "SELECT DISTINCT msg_offset, ts FROM page_view_events WHERE ts IS NOT NULL"
    )
    total_counts = Counter()
    on_time_counts = Counter()
    max_ts = 0
    for _, ts in sorted(to_sorted_rows(run_sql(timestamps_sql, input_dir))):
        total_counts[ts // HOUR_MS] += 1
        on_time_counts[ts // HOUR_MS] += max_ts - ts < 2 * MINUTE_MS
        max_ts = max(max_ts, ts)

    rows = to_sorted_rows(QUERIES["stream_hourly_views_watermarked"](spark, input_dir))
    stored_counts = Counter({to_millis(hour) // HOUR_MS: views for hour, views in rows})
    assert len(stored_counts) == len(rows)
    assert on_time_counts <= stored_counts <= total_counts
