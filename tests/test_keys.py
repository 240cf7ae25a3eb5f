import hashlib
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import count_distinct

from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import T0, make_df, make_event_log
from tunemart.functions import epoch
from tunemart.functions.keys import MD5_KEYS, MURMUR3_KEYS, WIDE_KEYS, Entity, key_text
from tunemart.plans.modelling.queries import (
    compatible_surrogate_keys,
    surrogate_key_collisions,
)
from tunemart.schemas.topics import PAGE_VIEWS
from tunemart.warehouse.audits import key_collisions


def murmur3(text: str) -> int:
    """Compute 32-bit Murmur3 with seed 42, mixing each trailing byte separately as Spark does."""
    data, mask, state = text.encode(), 2**32 - 1, 42

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | (value & mask) >> (32 - bits)) & mask

    aligned_len = len(data) - len(data) % 4
    blocks = [data[i : i + 4] for i in range(0, aligned_len, 4)] + [
        bytes([b]) for b in data[aligned_len:]
    ]
    for block in blocks:
        word = int.from_bytes(block, "little", signed=True)
        state ^= rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593 & mask
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - 2**32 * (state >> 31)


def collect_keys(spark, scheme, entity, *overrides):
    keys_df = make_event_log(spark, PAGE_VIEWS, *overrides).select(scheme.of(entity))
    return [key for (key,) in keys_df.collect()]


def test_default_keys_distinguish_values_that_collide_when_concatenated(spark):
    pairs = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("a", None),
        (None, "a"),
        ("", None),
        (None, None),
    ]
    songs = [{"song": song, "artist": artist} for song, artist in pairs]
    assert len(set(collect_keys(spark, WIDE_KEYS, Entity.SONG, *songs))) == 6
    assert len(set(collect_keys(spark, MURMUR3_KEYS, Entity.SONG, *songs))) == 3


def test_event_keys_are_unique_at_bit_packing_boundaries(spark):
    boundary_values = [-1, 0, 1, 2**20 - 1, 2**20, 2**43 - 1, 2**43, 2**63 - 1]
    pairs = [
        {"session_id": a, "item_in_session": b}
        for a in boundary_values
        for b in boundary_values
    ]
    keys = collect_keys(spark, WIDE_KEYS, Entity.EVENT, *pairs)
    assert None not in keys
    assert len(set(keys)) == len(pairs)


def test_calendar_keys_change_at_midnight_utc_and_ignore_milliseconds(spark):
    overrides = [{"ts": T0 - 1}, {"ts": T0}, {"ts": T0 + 999}]
    key_texts = ["2024_1_31_23_59_59", "2024_2_1_0_0_0", "2024_2_1_0_0_0"]
    digests = [hashlib.md5(text.encode()).hexdigest() for text in key_texts]
    assert collect_keys(spark, MD5_KEYS, Entity.DATE_TIME, *overrides) == digests
    assert collect_keys(spark, WIDE_KEYS, Entity.DATE, *overrides) == [
        19753,
        19754,
        19754,
    ]


@pytest.mark.parametrize(
    ("lon", "text"),
    [(-70.0, "-70.0"), (12.34567, "12.34567"), (0.001, "0.001"), (-0.0005, "-5.0E-4")],
)
def test_key_text_uses_spark_formatting_for_coordinates(spark, lon, text):
    location_df = make_event_log(spark, PAGE_VIEWS, {"lon": lon, "zip": None})
    assert (
        location_df.select(key_text(Entity.LOCATION)).first()[0]
        == f"Testville_XA_{text}_40.25"
    )


@pytest.mark.parametrize(
    "millis", [-86_400_001, -1, 0, 951_782_399_999, T0 + 45_296_789]
)
def test_date_time_parts_use_utc(spark, millis):
    parts_df = make_df(spark, "ts bigint", [(millis,)]).select(
        *epoch.date_time_parts("ts").values(), epoch.utc_weekday("ts")
    )
    expected = datetime.fromtimestamp(millis // 1000, UTC)
    assert tuple(parts_df.first()) == (*expected.timetuple()[:6], expected.isoweekday())


def test_out_of_range_timestamps_produce_keys_but_null_dates(spark):
    result_df = make_df(spark, "ts bigint", [(2**63 - 1,), (-(2**63),)]).select(
        WIDE_KEYS.of(Entity.DATE_TIME),
        epoch.utc_day("ts"),
        epoch.truncate_to_second("ts"),
    )
    assert_same_rows(
        result_df, [((2**63 - 1) // 1000, None, None), (-(2**63) // 1000, None, None)]
    )


def test_compatible_hash_keys_match_murmur3_of_key_text(spark, messy_dir):
    for row in compatible_surrogate_keys(spark, messy_dir).collect():
        assert row.hash_key == murmur3(row.key_text)


def test_collisions_match_brute_force_search(spark, messy_dir):
    key_columns_by_entity = {
        "song": "song, artist",
        "event": "session_id, item_in_session",
        "session": "user_id, session_id",
    }
    texts_by_hash = defaultdict(list)
    for entity, columns in key_columns_by_entity.items():
        for key in to_sorted_rows(
            run_sql(f"SELECT DISTINCT {columns} FROM page_view_events", messy_dir)
        ):
            text = "_".join(str(part) for part in key if part is not None)
            texts_by_hash[entity, murmur3(text)].append(text)
    expected = [
        (*key, len(texts), sorted(set(texts)))
        for key, texts in texts_by_hash.items()
        if len(texts) > 1
    ]
    assert expected
    assert_same_rows(surrogate_key_collisions(spark, messy_dir), expected)


def test_32_bit_keys_collide_on_400k_events(spark):
    events_df = spark.range(400_000).selectExpr(
        "id div 100 session_id", "id % 100 item_in_session"
    )
    collisions = key_collisions(events_df, [Entity.EVENT]).collect()
    assert collisions
    assert all(
        {murmur3(text) for text in row.key_texts} == {row.hash_key}
        for row in collisions
    )
    assert (
        events_df.agg(count_distinct(WIDE_KEYS.of(Entity.EVENT))).first()[0] == 400_000
    )
