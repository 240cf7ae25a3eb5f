import pytest

from tests.comparing import to_sorted_rows
from tests.samples import (
    MIDNIGHT,
    embedded_database_url,
    events,
    make_df,
    message,
    write_inputs,
)
from tunemart.cli import main
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS, RAW_MESSAGES
from tunemart.sources.brokers import FolderBroker

LISTEN_EVENTS = events({}, {"duration": 10.0})


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


@pytest.fixture
def messages(spark, tmp_path):
    raw_messages = [
        message(topic, event)
        for topic in (LISTENS, PAGE_VIEWS)
        for event in LISTEN_EVENTS
    ]
    FolderBroker(spark, f"{tmp_path}/messages").publish(
        make_df(spark, RAW_MESSAGES, raw_messages)
    )


def test_streamed_messages_reach_dashboard_and_export(spark, tmp_path, run, messages):
    run("create --warehouse @star --keys md5")
    run("stream --broker @messages --warehouse @star --checkpoint @progress")
    run("refresh-sessions --warehouse @star --run-time 2024-03-01")
    run("compact --warehouse @star --into @compacted")
    run("dashboard --warehouse @compacted --output @figures")
    run("export --warehouse @compacted --target @plain")

    metrics_df = spark.read.parquet(f"{tmp_path}/figures")
    assert to_sorted_rows(metrics_df) == [(MIDNIGHT.date(), 2, 1, 210.0, 1, 1, 210.0)]
    exported_df = spark.read.parquet(f"{tmp_path}/plain/SessionFact")
    assert dict(exported_df.dtypes)["SessionSK"] == "string"
    assert to_sorted_rows(exported_df.select("is_record_valid")) == [(0,), (1,)]


def test_catch_up_take_over_erase_publish_and_reconcile(spark, tmp_path, run, messages):
    write_inputs(
        tmp_path, {LISTENS.name: LISTEN_EVENTS, PAGE_VIEWS.name: LISTEN_EVENTS}
    )
    make_df(spark, "user_id bigint", [(7,)]).write.parquet(f"{tmp_path}/accounts")
    run("catch-up --data-dir @ --warehouse @old --keys murmur3 --until 2024-03-01")
    run("export --warehouse @old --target @plain")
    run("take-over --source @plain --warehouse @star")
    run("dashboard --warehouse @star --day 2024-02-01 --output @figures")
    run(
        "reconcile --broker @messages --warehouse @star --target @report --output @counts"
    )
    run("erase --warehouse @star --accounts @accounts --target @purged")
    run("publish --warehouse @purged --format orc --address @command_line")

    assert spark.read.parquet(f"{tmp_path}/figures").first().plays == 2
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/counts").select("stored")
    ) == [(2,), (2,)]
    assert spark.read.table("command_line.EventFact").isEmpty()
    assert not spark.read.table("command_line.SongDim").isEmpty()


def test_backfill_then_stream_into_jdbc_warehouse(spark, tmp_path, run, messages):
    write_inputs(
        tmp_path, {LISTENS.name: LISTEN_EVENTS, PAGE_VIEWS.name: LISTEN_EVENTS[:1]}
    )
    jdbc_url = embedded_database_url()

    def find_tables_with_orphans(report_name):
        run(f"audit --warehouse {jdbc_url} --output @{report_name}")
        audit_df = spark.read.parquet(f"{tmp_path}/{report_name}")
        return to_sorted_rows(
            audit_df.filter("orphaned_facts > 0").select("table_name")
        )

    run(f"backfill --data-dir @ --warehouse {jdbc_url}")
    assert find_tables_with_orphans("before") == [("DateTimeDim",), ("EventDim",)]
    run(f"stream --broker @messages --warehouse {jdbc_url} --checkpoint @progress")
    assert find_tables_with_orphans("after") == []


def test_archive_can_be_replayed_into_live_table(spark, tmp_path, run, messages):
    run("archive --broker @messages --warehouse @archive --checkpoint @archived")
    run("replay-csv --csv @archive/listen_events --broker @replayed --quarantine @bad")
    run("live user-totals --broker @replayed --warehouse @live --checkpoint @progress")
    run("show UserTotals --warehouse @live --output @totals")
    totals_df = spark.read.parquet(f"{tmp_path}/totals")
    assert to_sorted_rows(
        totals_df.select("user_id", "messages", "listening_seconds")
    ) == [(7, 2, 210.0)]


def test_queries_can_be_listed_and_previewed(run, messy_dir, capsys):
    run("list")
    assert "gender_share: Give each gender's share" in capsys.readouterr().out
    run(f"query gender_share --data-dir {messy_dir}")
    assert "event_count" in capsys.readouterr().out
