import random
from itertools import zip_longest

from tests.comparing import assert_same_rows
from tests.samples import make_df
from tunemart.operators.versioning import insert_versions, supersede_versions
from tunemart.schemas.star import VALIDITY_DDL

VERSIONS_DDL = f"key string, value int, {VALIDITY_DDL}"


def supersede(spark, current, latest):
    return supersede_versions(
        make_df(spark, VERSIONS_DDL, current),
        make_df(spark, "key string, value int", latest),
        "key",
        as_of=100,
        differs=lambda old, new: old["value"] != new["value"],
    )


def test_creates_versions_only_for_changed_and_new_keys(spark):
    current = [
        ("changed", 1, 10, None, 1),
        ("same", 1, 10, None, 1),
        ("too recent", 1, 100, None, 1),
        ("absent", 1, 10, None, 1),
    ]
    latest = [("changed", 2), ("same", 1), ("too recent", 2), ("unknown", 2)]
    assert_same_rows(
        supersede(spark, current, latest),
        [
            ("changed", 1, 10, 100, 0),
            ("changed", 2, 100, None, 1),
            ("unknown", 2, 100, None, 1),
        ],
    )


def test_expires_duplicate_current_versions(spark):
    current = [(key, value, 10 * value, None, 1) for key in "ab" for value in (1, 2)]
    assert_same_rows(
        supersede(spark, current, [("a", 2), ("b", 3)]),
        [
            ("a", 1, 10, 100, 0),
            ("b", 1, 10, 100, 0),
            ("b", 2, 20, 100, 0),
            ("b", 3, 100, None, 1),
        ],
    )


def test_inserts_late_arriving_versions_in_time_order(spark):
    stored = [("a", 1, 10, 30, 0), ("a", 3, 30, None, 1), ("b", 1, 10, None, 1)]
    incoming = [("a", 0, 5, None, 1), ("a", 2, 20, None, 1), ("a", 9, 30, None, 1)]
    assert_same_rows(
        insert_versions(
            make_df(spark, VERSIONS_DDL, stored),
            make_df(spark, VERSIONS_DDL, incoming),
            "key",
        ),
        [("a", 0, 5, 10, 0), ("a", 1, 10, 20, 0), ("a", 2, 20, 30, 0)],
    )


def test_insert_versions_completes_history_for_skewed_keys(spark):
    def build_history(version_starts):
        rows = set()
        for key in {key for key, _ in version_starts}:
            start_times = sorted(
                ts for version_key, ts in version_starts if version_key == key
            )
            intervals = zip_longest(start_times, start_times[1:])
            rows |= {
                (key, start, start, end, int(end is None)) for start, end in intervals
            }
        return rows

    rng = random.Random(0)
    keys = ["hot"] * 60 + [f"rare {i}" for i in range(60)]
    old_starts, new_starts = (
        {(rng.choice(keys), rng.randrange(200)) for _ in range(240)} for _ in range(2)
    )
    assert old_starts & new_starts
    stored = make_df(spark, VERSIONS_DDL, list(build_history(old_starts)))
    incoming = make_df(
        spark, VERSIONS_DDL, [(key, start, start, None, 1) for key, start in new_starts]
    )
    upserts = insert_versions(stored, incoming, "key")
    assert_same_rows(
        upserts,
        list(build_history(old_starts | new_starts) - build_history(old_starts)),
    )
    assert "Join" not in upserts._jdf.queryExecution().optimizedPlan().toString()
