"""Tests for the star schema's business rules, each using a few hand-written events."""

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import make_event_log
from tunemart.functions.keys import LOCATION, MURMUR3_KEYS
from tunemart.operators.versioning import VALIDITY_COLUMNS
from tunemart.schemas.star import STAR, StarSchema
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS
from tunemart.warehouse import audits, dimensions, loads


def backfill(warehouse, *overrides, star=STAR):
    listens, views = (
        make_event_log(warehouse.spark, topic, *overrides)
        for topic in (LISTENS, PAGE_VIEWS)
    )
    loads.backfill(warehouse, listens, views, star)


def read_session_versions(warehouse):
    session_facts = warehouse.read(STAR.session_fact)
    return to_sorted_rows(
        session_facts.select("session_duration", "level", *VALIDITY_COLUMNS)
    )


def test_user_dim_uses_first_listen_by_arrival(spark):
    listens = make_event_log(
        spark, LISTENS, {"gender": None}, {"ts": 0, "city": "Early"}, {"user_id": None}
    )
    users = dimensions.user_dim(listens).select(
        "user_id", "gender", "registration_city"
    )
    assert to_sorted_rows(users) == [(7, None, "Testville")]


def test_anonymous_views_create_events_but_no_sessions(spark):
    views = make_event_log(
        spark, PAGE_VIEWS, *2 * [{"user_id": None, "item_in_session": 0, "song": ""}]
    )
    assert to_sorted_rows(dimensions.event_dim(views).select("is_listen_event")) == [
        (1,)
    ]
    assert dimensions.session_dim(views).isEmpty()
    assert dimensions.event_session_bridge(views).isEmpty()


def test_backfill_is_idempotent(warehouse):
    backfill(warehouse, {}, {}, {"user_id": 8})
    first_snapshot = warehouse.snapshot()
    backfill(warehouse, {}, {}, {"user_id": 8})
    for table in STAR.tables:
        assert not first_snapshot.read(table).isEmpty()
        assert_same_rows(warehouse.read(table), first_snapshot.read(table))


def test_integrity_report_detects_surrogate_key_collisions(warehouse):
    star = StarSchema(MURMUR3_KEYS)
    backfill(
        warehouse,
        {"song": "a_b", "artist": "c"},
        {"song": "a", "artist": "b_c"},
        star=star,
    )
    report = audits.integrity_report(warehouse.snapshot(), star)
    assert to_sorted_rows(report.filter("shared_keys > 0")) == [("SongDim", 2, 1, 0)]
