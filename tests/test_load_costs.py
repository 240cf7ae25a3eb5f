"""Tests for the shuffle cost of loads and legacy warehouse migrations."""

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import make_df, make_event_log
from tests.test_upkeep import load_events
from tunemart.functions.keys import MURMUR3_KEYS, Entity
from tunemart.operators import ranking
from tunemart.schemas.star import StarSchema
from tunemart.schemas.topics import PAGE_VIEWS
from tunemart.warehouse import loads


def test_existing_keys_are_excluded_even_if_null_or_duplicated(spark):
    df = make_df(
        spark, "key int, place int", [(1, 1), (2, 3), (2, 2), (2, 2), (None, None)]
    )
    for existing_keys, expected in (
        ([1, 1, 9], [(2, 2), (None, None)]),
        ([None], [(1, 1), (2, 2)]),
    ):
        keys_df = make_df(spark, "key int", [(key,) for key in existing_keys])
        assert_same_rows(ranking.first_per_new_key(df, keys_df, ["place"]), expected)


def test_legacy_key_collision_keeps_first_event_by_arrival(spark, warehouse):
    candidates_df = spark.range(300_000).selectExpr(
        "id AS session_id", "0 AS item_in_session"
    )
    by_key_df = candidates_df.groupBy(MURMUR3_KEYS.of(Entity.EVENT)).agg(
        {"session_id": "collect_list"}
    )
    low_id, high_id = sorted(
        by_key_df.toDF("key", "ids").filter("size(ids) = 2").first().ids
    )
    views = make_event_log(
        spark,
        PAGE_VIEWS,
        *({"session_id": n, "item_in_session": 0} for n in (high_id, low_id)),
    )
    star = StarSchema(MURMUR3_KEYS, inherited=True)
    with warehouse.load() as load:
        loads.load_events(load, views, star)
    assert to_sorted_rows(warehouse.read(star.event_dim).select("session_id")) == [
        (high_id,)
    ]
