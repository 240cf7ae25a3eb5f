"""Alerts on bursts of failed logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_add, when

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import MINUTE_MS
from tunemart.functions.keys import EVENT
from tunemart.operators.joins import lookup_join
from tunemart.operators.sequence import Ordering, with_running_aggregate
from tunemart.operators.spans import fit_ordering_to_skew, is_near_span, time_spans
from tunemart.schemas.tables import Table
from tunemart.warehouse.ledger import Load

ALERT_WINDOW_MS = 5 * MINUTE_MS
ALERT_FAILURES = 3

_SESSION_TIMELINE = Ordering(("session_id",), ("ts",))

LOGIN_FAILURES = Table(
    "LoginFailures",
    "session_id bigint, item_in_session bigint, ts bigint",
    key=(*EVENT, "ts"),
    clustered_by="session_id",
)
LOGIN_ALERTS = Table(
    "LoginAlerts",
    f"{LOGIN_FAILURES.ddl}, recent_failures bigint",
    key=LOGIN_FAILURES.key,
    revisable=True,
)


def with_recent_failures(
    failures: DataFrame,
    window_ms: int = ALERT_WINDOW_MS,
    ordering: Ordering = _SESSION_TIMELINE,
) -> DataFrame:
    """Add ``recent_failures``, the session's failure count over the trailing ``window_ms``.

    Each failure emits +1 on entering the window and -1 on leaving it. A running sum of these deltas
    is linear in a session's failures, whereas a sliding frame would be quadratic in a burst. Deltas
    are pre-aggregated by session and timestamp, so ties collapse into a single row.
    """
    join_keys = ["session_id", "ts"]
    is_increment = col("step") == 1
    delta_ts = when(is_increment, col("ts")).otherwise(
        try_add("ts", lit(window_ms + 1))
    )
    deltas = (
        failures.select(*join_keys, explode(lit([1, -1])).alias("step"))
        .groupBy("session_id", delta_ts.alias("ts"))
        .agg(F.sum("step").alias("step"))
        .filter(all_not_null("ts"))
    )
    running_counts = with_running_aggregate(
        deltas, ordering, "recent_failures", F.sum, col("step")
    ).drop("step")
    return lookup_join(
        failures, running_counts, join_keys, "inner", spread_by=["item_in_session"]
    )


def load_login_alerts(
    load: Load,
    logins: DataFrame,
    window_ms: int = ALERT_WINDOW_MS,
    min_failures: int = ALERT_FAILURES,
) -> None:
    """Alert on each failure whose session has at least ``min_failures`` in the trailing window.

    A late-arriving failure also creates or updates alerts for stored failures shortly after it.
    """
    failures = logins.filter(
        (col("success") == "false") & all_not_null(*LOGIN_FAILURES.key)
    )
    new_failures = load.first_deliveries(LOGIN_FAILURES, failures)
    spans = time_spans(new_failures, "session_id")
    existing_failures = load.before.lookup(LOGIN_FAILURES, spans, ["session_id"])
    nearby_failures = (
        lookup_join(
            existing_failures,
            spans,
            ["session_id"],
            "inner",
            spread_by=LOGIN_FAILURES.key,
        )
        .filter(is_near_span(window_ms))
        .select(
            *existing_failures.columns,
            (col("ts") >= col("span_from")).alias("may_change"),
        )
    )
    combined = load.stage(
        nearby_failures.unionByName(new_failures.withColumn("may_change", lit(True)))
    )
    failure_counts = with_recent_failures(
        combined, window_ms, fit_ordering_to_skew(combined, _SESSION_TIMELINE)
    )
    alerts = failure_counts.filter(
        col("may_change") & (col("recent_failures") >= min_failures)
    )
    load.write(LOGIN_ALERTS, alerts)
