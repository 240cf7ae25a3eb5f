"""Sessionize each user's page views into visits based on an inactivity gap.

Spark's ``session_window`` holds all of a user's state in one task and cannot reopen a window for
late data. Instead, each batch recomputes only the visits that overlap or are near its page views.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    try_subtract,
    when,
)

from tunemart.functions.columns import all_not_null, flag
from tunemart.functions.epoch import MINUTE_MS, floor_div
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import first_per_key
from tunemart.operators.spans import time_lower_bound, is_near_span, time_spans
from tunemart.schemas.tables import Table
from tunemart.warehouse.ledger import WITHDRAWN, Load, Snapshot

VISIT_GAP_MS = 30 * MINUTE_MS

VISIT_VIEWS = Table(
    "VisitViews",
    "msg_offset bigint, user_id bigint, session_id bigint, ts bigint",
    key=("msg_offset",),
    clustered_by="msg_offset",
)
VISITS = Table(
    "Visits",
    "user_id bigint, start_ts bigint, end_ts bigint, page_views bigint, session_ids bigint, "
    f"{WITHDRAWN} boolean",
    key=("user_id", "start_ts"),
    revisable=True,
)


def sessionize_views(views: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Return one row per visit, splitting a user's page views at gaps longer than ``gap_ms``.

    Views in the same ``gap_ms``-wide time bucket always belong to the same visit. They are
    pre-aggregated so that the per-user window processes one row per bucket instead of every view.
    """
    session_buckets = views.groupBy(
        "user_id", floor_div("ts", gap_ms).alias("bucket"), "session_id"
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("views"),
    )

    user_window = Window.partitionBy("user_id").orderBy("bucket")
    is_same_visit = try_subtract("first_ts", lag("last_ts").over(user_window)) <= gap_ms
    visit_starts = (
        session_buckets.groupBy("user_id", "bucket")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .withColumn("opens_at", when(flag(is_same_visit) == 0, col("first_ts")))
        .select(
            "user_id", "bucket", F.max("opens_at").over(user_window).alias("start_ts")
        )
    )
    return (
        session_buckets.join(visit_starts, ["user_id", "bucket"])
        .groupBy("user_id", "start_ts")
        .agg(
            F.max("last_ts").alias("end_ts"),
            F.sum("views").alias("page_views"),
            count_distinct("session_id").alias("session_ids"),
        )
    )


def load_visits(load: Load, views: DataFrame, gap_ms: int = VISIT_GAP_MS) -> None:
    """Upsert the visits a batch creates or extends, and write tombstones for superseded ones."""
    new_views = load.first_deliveries(
        VISIT_VIEWS, views.filter(all_not_null("user_id", "ts"))
    )
    if not load.before.is_loaded(VISITS):
        load.write(
            VISITS,
            sessionize_views(new_views, gap_ms).withColumn(WITHDRAWN, lit(False)),
        )
        return
    affected_visits = load.stage(_visits_near(load.before, new_views, gap_ms))
    visits = sessionize_views(
        load.stage(
            _views_in_visits(load.before, affected_visits).unionByName(new_views)
        ),
        gap_ms,
    )
    candidates = visits.withColumn(WITHDRAWN, lit(False)).unionByName(
        affected_visits.withColumn(WITHDRAWN, lit(True))
    )
    load.write(VISITS, first_per_key(candidates, VISITS.key, [WITHDRAWN]))


def _visits_near(snapshot: Snapshot, views: DataFrame, gap_ms: int) -> DataFrame:
    spans = time_spans(views, "user_id")
    time_filter = col("end_ts") >= time_lower_bound(views, "ts", gap_ms)
    visits = snapshot.lookup(VISITS, spans, ["user_id"], time_filter)
    joined = lookup_join(visits, spans, ["user_id"], "inner", spread_by=VISITS.key)
    return joined.filter(is_near_span(gap_ms, "start_ts", "end_ts")).select(
        *visits.columns
    )


def _views_in_visits(snapshot: Snapshot, visits: DataFrame) -> DataFrame:
    spans = time_spans(visits, "user_id", "start_ts", "end_ts")
    time_filter = col("ts") >= time_lower_bound(visits, "start_ts")
    views = snapshot.lookup(VISIT_VIEWS, spans, ["user_id"], time_filter)
    joined = lookup_join(views, spans, ["user_id"], "inner", spread_by=VISIT_VIEWS.key)
    return joined.filter(is_near_span(0)).select(*views.columns)
