import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.conftest import BROADCAST_THRESHOLD
from tests.samples import make_df
from tunemart.operators import joins
from tunemart.operators.sequence import Ordering


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast and AQE disabled, so small inputs use shuffle joins."""
    shuffle_session = spark.newSession()
    shuffle_session.conf.set(BROADCAST_THRESHOLD, "-1")
    shuffle_session.conf.set("spark.sql.adaptive.enabled", "false")
    return shuffle_session


def test_filter_new_rows_is_null_safe(spark):
    batch_df = make_df(
        spark, "a string, b int", [("x", None), (None, None), ("", None), ("x", 0)]
    )
    existing_df = make_df(spark, "a string, b int", [("x", None), (None, None)])
    assert_same_rows(
        joins.filter_new_rows(batch_df, existing_df, ["a", "b"]), [("", None), ("x", 0)]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_skewed_keys_without_losing_rows(session, how):
    skewed_df = session.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 42 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = make_df(
        session, "key int, name string", [(None, "none"), (42, "hot"), (5, "cold")]
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(
        joined_df, joins.null_safe_join(skewed_df, lookup_df, ["key"], how)
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("name")).collect()
    )
    assert max(count for _, count in partition_counts) < 2000


def test_lookup_join_handles_empty_input(session):
    empty_df = make_df(session, "key int", [])
    lookup_df = make_df(session, "key int", [(1,)])
    assert joins.lookup_join(empty_df, lookup_df, ["key"], spread_by=["key"]).isEmpty()


def test_as_of_join_matches_latest_change_at_or_before_row_time(spark):
    events_df = make_df(
        spark,
        "key int, time bigint",
        [(1, 9), (1, 10), (1, 500), (2, 500), (None, 500)],
    )
    changes_df = make_df(
        spark,
        "key int, time bigint, value int",
        [(1, 10, 1), (1, 10, 2), (1, 10, 2), (1, 20, 0), (1, None, 9), (None, 1, 9)],
    )
    joined_df = joins.as_of_join(
        events_df, changes_df, Ordering(("key",), ("time",), 16), ["value"], "last"
    )
    assert_same_rows(
        joined_df.select("key", "time", "last.value"),
        [(1, 9, None), (1, 10, 2), (1, 500, 0), (2, 500, None), (None, 500, None)],
    )


@pytest.mark.parametrize("tolerance", [0, 3])
def test_band_join_matches_naive_range_join(spark, tolerance):
    rng = random.Random(5)
    left_df, right_df = (
        make_df(
            spark,
            f"key int, {time_col} bigint",
            [(rng.choice([1, 2, None]), rng.randrange(-60, 60)) for _ in range(90)],
        )
        for time_col in ("sent", "seen")
    )
    join_condition = (left_df.key == right_df.key) & (
        F.abs(left_df.sent - right_df.seen) <= tolerance
    )
    assert_same_rows(
        joins.band_join(left_df, right_df, ["key"], "sent", "seen", tolerance, "left"),
        left_df.join(right_df, join_condition, "left").select(
            left_df.key, "sent", "seen"
        ),
    )


def test_one_to_one_join_is_null_safe_and_rejects_duplicate_keys(spark):
    left_df = make_df(spark, "key int, a int", [(None, 1), (2, 2)])
    right_df = make_df(spark, "key int, b int", [(None, 3), (4, 4)])
    assert to_sorted_rows(joins.one_to_one_join(left_df, right_df, ["key"])) == [
        (None, 1, 3)
    ]
    with pytest.raises(joins.DuplicateKeyError, match="right"):
        joins.one_to_one_join(left_df, right_df.union(right_df), ["key"])
