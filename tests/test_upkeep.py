"""Tests for publishing, takeover, erasure, reconciliation and scheduled loads on sample events."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import to_sorted_rows
from tests.samples import events, make_df, make_event_log, message
from tunemart.schemas.star import STAR
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS, RAW_MESSAGES
from tunemart.session import run_in_parallel
from tunemart.sources.stores import FolderStore
from tunemart.warehouse import loads
from tunemart.warehouse.arrivals import load_arrivals
from tunemart.warehouse.erasure import erase_accounts
from tunemart.warehouse.publishing import publish
from tunemart.warehouse.reconciliation import EXCLUDED_MESSAGES, reconcile


def make_event_logs(spark, *overrides):
    return [make_event_log(spark, topic, *overrides) for topic in (LISTENS, PAGE_VIEWS)]


def load_events(warehouse, *overrides, star=STAR):
    with warehouse.load() as load:
        writes = loads.star_writes(
            load, *make_event_logs(warehouse.spark, *overrides), star
        )
        run_in_parallel(warehouse.spark, writes)


@pytest.fixture
def store_at(spark, tmp_path):
    return lambda name: FolderStore(spark, str(tmp_path / name))


def test_reconcile_classifies_every_message_and_reports_missing_rows(
    spark, warehouse, store_at
):
    listens = events({}, {"item_in_session": 0}, {"duration": None}, {})
    messages = [message(LISTENS, event) for event in listens] + [
        message(PAGE_VIEWS, listens[2])
    ]
    # Add a synthetic malformed message and a redelivered duplicate.
    messages += [{**messages[0], "msg_offset": 9, "payload": b"{cut off"}, messages[0]]
    load_events(warehouse, *listens[:3])

    report_store = store_at("report")
    counts = reconcile(
        make_df(spark, RAW_MESSAGES, messages), warehouse.snapshot(), report_store
    )
    assert to_sorted_rows(counts.drop("arrival_day")) == [
        (LISTENS.name, 6, 1, 1, 1, 1, 1, 1),
        (PAGE_VIEWS.name, 1, 0, 0, 0, 0, 1, 0),
    ]
    excluded = report_store.read(EXCLUDED_MESSAGES).select("msg_offset", "reason")
    assert dict(to_sorted_rows(excluded)) == {
        1: "repeated",
        2: "incomplete",
        3: "missing",
        9: "rejected",
    }
