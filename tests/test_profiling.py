"""Tests for approximate aggregate error bounds and data quality check failures."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import to_sorted_rows, run_sql
from tests.samples import make_df, make_event_log, write_inputs
from tunemart.analytics.quality import reconcile_listens_with_views
from tunemart.operators import profiling
from tunemart.operators.joins import DuplicateKeyError
from tunemart.plans.dashboard.queries import approx_distinct_listeners
from tunemart.plans.profiling.queries import (
    approx_duration_quantiles,
    event_quality_report,
)
from tunemart.schemas.tables import SchemaMismatch
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS

EXACT_LISTENERS_SQL = """
    SELECT unnest(['day', 'week', 'all']) AS grain,
           unnest([epoch_ms(ts)::DATE, date_trunc('week', epoch_ms(ts))::DATE, NULL]) AS start,
           state, user_id
    FROM listen_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND state IS NOT NULL
"""


@pytest.fixture(params=["stored", "messy"])
def folder(request, data_root, messy_dir):
    return str(data_root / "sf0.1") if request.param == "stored" else messy_dir


def test_listener_estimates_are_within_five_percent(spark, folder):
    count_sql = f"SELECT * EXCLUDE (user_id), count(DISTINCT user_id) FROM ({EXACT_LISTENERS_SQL})"
    exact = {
        row[:3]: row[3]
        for row in to_sorted_rows(run_sql(f"{count_sql} GROUP BY ALL", folder))
    }
    estimates = {
        row[:3]: row[3]
        for row in to_sorted_rows(approx_distinct_listeners(spark, folder))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)


def test_duration_quantiles_are_within_rank_error_bound(spark, folder):
    durations = defaultdict(list)
    durations_sql = (
        "SELECT level, duration FROM listen_events WHERE duration IS NOT NULL"
    )
    for level, duration in to_sorted_rows(run_sql(durations_sql, folder)):
        durations[level].append(duration)

    rows = to_sorted_rows(approx_duration_quantiles(spark, folder))
    assert len(rows) == 7 * len(durations)
    for level, percent, count, duration in rows:
        values = durations[level]
        min_rank = bisect_left(values, duration) + 1
        max_rank = bisect_right(values, duration)
        tolerance = 0.001 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percent * count / 100 <= max_rank + tolerance


def test_strict_reconciliation_raises_on_duplicate_key(spark):
    listens = make_event_log(spark, LISTENS, {}, {})
    views = make_event_log(spark, PAGE_VIEWS, {}, {})
    assert reconcile_listens_with_views(listens, views, strict=True).count() == 2
    with pytest.raises(DuplicateKeyError, match="page views"):
        reconcile_listens_with_views(listens, views.union(views), strict=True)


def test_quality_report_raises_on_schema_mismatch(spark, tmp_path):
    write_inputs(tmp_path, {})
    pq.write_table(pa.table({"ts": ["noon"]}), tmp_path / "auth_events.parquet")
    with pytest.raises(
        SchemaMismatch, match="auth_events: .*ts should be bigint but is string"
    ):
        event_quality_report(spark, str(tmp_path))


def test_column_profile_treats_signed_zeros_as_equal(spark):
    df = make_df(spark, "number double", [(0.0,), (-0.0,), (None,)])
    assert to_sorted_rows(profiling.column_profile(df)) == [
        ("number", 1, True, 1, None, None)
    ]


def test_sample_larger_than_key_cardinality_returns_each_key_once(spark):
    df = make_df(spark, "key int", [(1,), (2,), (2,)])
    assert to_sorted_rows(
        profiling.deterministic_sample(df, "key", 3).select("key")
    ) == [(1,), (2,)]
