"""Data quality checks on raw event logs.

``logs`` is always a mapping from topic name to that topic's decoded log.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
)

from tunemart.functions.columns import all_not_null, flag
from tunemart.functions.epoch import MINUTE_MS, utc_day
from tunemart.functions.keys import EVENT, SESSION
from tunemart.operators.joins import (
    labelled_union,
    null_safe_join,
    one_to_one_join,
    require_unique,
    union_all,
    fill_missing_labels,
)
from tunemart.operators.profiling import shared_columns
from tunemart.operators.ranking import first_per_key
from tunemart.operators.sequence import Ordering, with_lag_lead, with_running_aggregate
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS
from tunemart.warehouse.events import (
    SESSION_ITEM_ORDERING,
    LISTEN_VIEW_JOIN_KEY,
    arrival_order,
)

QUALITY_REPORT = Table(
    "EventQualityReport",
    "topic string, rule string, total_rows bigint, violations bigint, passed boolean",
    key=("topic", "rule"),
)

_RECONCILIATION_RULES = ("no_twin", "twin_time_differs")


def quality_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per topic and rule, returning rows in the `QUALITY_REPORT` schema.

    - ``null_session``, ``null_user``, ``null_ts``: rows where the field is null.
    - ``not_after_registration``: rows timestamped at or before account registration.
    - ``repeated_event``: duplicate rows per session and item, excluding the first.
    - ``shared_session``: sessions with more than one user.
    - ``no_twin``, ``twin_time_differs``: listens with no matching page view, or with no match at
      the same timestamp.
    """
    events = labelled_union(logs, "topic", *LISTEN_VIEW_JOIN_KEY, "ts", "registration")
    count_exprs = {
        "total_rows": count("*"),
        "null_session": count_if(isnull("session_id")),
        "null_user": count_if(isnull("user_id")),
        "null_ts": count_if(isnull("ts")),
        "not_after_registration": count_if(_not_after_registration()),
        "repeated_event": when(all_not_null(*EVENT), count("*") - 1),
    }
    # Evaluate all single-topic rules in one aggregation chain: by event, session, then topic.
    by_event = events.groupBy("topic", *EVENT).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("user_id").alias("lowest_user"),
        F.max("user_id").alias("highest_user"),
    )
    is_shared = all_not_null("session_id") & (
        F.min("lowest_user") < F.max("highest_user")
    )
    by_session = by_event.groupBy("topic", "session_id").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        flag(is_shared).alias("shared_session"),
    )
    reconciliation_counts = _count_reconciliation_violations(
        logs[LISTENS.name], logs[PAGE_VIEWS.name]
    )

    subtotals = union_all(
        [by_session.drop("session_id"), reconciliation_counts],
        allow_missing_columns=True,
    )
    totals = subtotals.groupBy("topic").agg(
        *(F.sum(name).alias(name) for name in subtotals.columns[1:])
    )
    report = (
        fill_missing_labels(totals, "topic", logs)
        .unpivot(["topic", "total_rows"], None, "rule", "violations")
        .filter(
            (col("topic") == LISTENS.name) | ~col("rule").isin(*_RECONCILIATION_RULES)
        )
        .withColumn("passed", col("violations") == 0)
    )
    return QUALITY_REPORT.conform(report)


def reconcile_listens_with_views(
    listens: DataFrame, views: DataFrame, strict: bool = False
) -> DataFrame:
    """Check whether listens and page views join one-to-one and have matching timestamps.

    Returns a ``verdict`` for each join key present in listens or duplicated in page views:
    ``repeated``, ``no_twin``, ``same_time`` or ``different_time``. The inputs are unioned and
    aggregated rather than joined, so duplicate keys cause no fan-out. With ``strict``, a duplicate
    key raises `DuplicateKeyError`.
    """
    if strict:
        require_unique(listens, LISTEN_VIEW_JOIN_KEY, "listens")
        require_unique(views, LISTEN_VIEW_JOIN_KEY, "page views")
    is_listen = col("side") == "listen"
    by_key = (
        _union_listens_and_views(listens, views)
        .groupBy(*LISTEN_VIEW_JOIN_KEY)
        .agg(
            count_if(is_listen).alias("listen_rows"),
            count_if(~is_listen).alias("view_rows"),
            F.min(when(is_listen, col("ts"))).alias("listen_ts"),
            F.min(when(~is_listen, col("ts"))).alias("view_ts"),
        )
    )
    is_duplicate = greatest("listen_rows", "view_rows") > 1
    match_status = (
        when(is_duplicate, "repeated")
        .when(col("view_rows") == 0, "no_twin")
        .when(col("listen_ts").eqNullSafe(col("view_ts")), "same_time")
        .otherwise("different_time")
    )
    return by_key.filter((col("listen_rows") > 0) | is_duplicate).select(
        *LISTEN_VIEW_JOIN_KEY,
        "listen_rows",
        "view_rows",
        match_status.alias("verdict"),
        when(~is_duplicate, col("listen_ts") - col("view_ts")).alias("ts_difference"),
    )


def count_field_mismatches(
    listens: DataFrame, views: DataFrame, strict: bool = False
) -> DataFrame:
    """Count mismatches per shared field between matched listens and page views (null-safe).

    Each side is deduplicated to the first arrival per join key before joining.
    With ``strict``, a duplicate key raises `DuplicateKeyError` instead.
    """
    excluded_cols = ("msg_offset", "arrived_at", *LISTEN_VIEW_JOIN_KEY)
    fields = [
        name for name in shared_columns(listens, views) if name not in excluded_cols
    ]

    def prepare_join_input(log_df: DataFrame, side: str) -> DataFrame:
        deduplicated = (
            log_df
            if strict
            else first_per_key(log_df, LISTEN_VIEW_JOIN_KEY, arrival_order(log_df))
        )
        return deduplicated.select(*LISTEN_VIEW_JOIN_KEY, struct(*fields).alias(side))

    join_args = (
        prepare_join_input(listens, "listen"),
        prepare_join_input(views, "view"),
        LISTEN_VIEW_JOIN_KEY,
    )
    matched = (
        one_to_one_join(*join_args) if strict else null_safe_join(*join_args, "inner")
    )
    mismatch_exprs = [
        count_if(~col("listen")[name].eqNullSafe(col("view")[name])).alias(name)
        for name in fields
    ]
    counts = matched.agg(count("*").alias("twins"), *mismatch_exprs)
    by_field = counts.unpivot("twins", fields, "column_name", "disagreements")
    return by_field.select("column_name", "twins", "disagreements")


def find_events_before_registration(events: DataFrame) -> DataFrame:
    """Return events timestamped at or before registration, with the difference in milliseconds."""
    return events.filter(_not_after_registration()).select(
        "msg_offset",
        *SESSION,
        "ts",
        "registration",
        (col("registration") - col("ts")).alias("early_by_ms"),
    )


def find_ambiguous_first_events(events: DataFrame) -> DataFrame:
    """Find users with multiple session starts, including duplicates, at their first timestamp."""
    is_session_start = col("item_in_session") == 0
    # A user's other events aggregate into one row, so only session starts shuffle individually.
    start_counts = (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", when(is_session_start, col("ts")))
        .agg(F.min("ts").alias("ts"), count_if(is_session_start).alias("openings"))
    )
    earliest = start_counts.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"),
        min_by("openings", struct("ts", -col("openings"))).alias("opening_rows"),
    )
    return earliest.filter(col("opening_rows") > 1)


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Find missing item ranges below each session's highest item, which indicate lost messages."""
    items = events.filter(
        all_not_null("session_id") & (col("item_in_session") >= 0)
    ).select(*EVENT)
    with_previous = with_lag_lead(
        items.distinct(), SESSION_ITEM_ORDERING, previous=["item_in_session"]
    )
    first_missing = coalesce(col("previous_item_in_session") + 1, lit(0))
    gaps = with_previous.select(
        "session_id",
        first_missing.alias("first_missing"),
        (col("item_in_session") - 1).alias("last_missing"),
        (col("item_in_session") - first_missing).alias("missing_items"),
    )
    return gaps.filter(col("missing_items") > 0)


def count_late_arrivals(
    logs: Mapping[str, DataFrame], delay_ms: int = 2 * MINUTE_MS
) -> DataFrame:
    """Count the messages that a watermark of ``delay_ms`` could drop, per topic and arrival day.

    Lateness is how far a message's event time lags the maximum event time seen so far in its log.
    """
    messages = (
        labelled_union(logs, "topic", "msg_offset", "ts", "arrived_at")
        .filter(all_not_null("ts"))
        .withColumn("arrival_day", utc_day(unix_millis("arrived_at")))
        .drop("arrived_at")
        .distinct()
    )
    offset_ordering = Ordering(("topic",), ("msg_offset",))
    lateness = col("greatest_ts") - col("ts")
    return (
        with_running_aggregate(
            messages, offset_ordering, "greatest_ts", F.max, col("ts")
        )
        .groupBy("topic", "arrival_day")
        .agg(
            count("*").alias("messages"),
            count_if(lateness > 0).alias("out_of_order"),
            count_if(lateness >= delay_ms).alias("late"),
            F.max(lateness).alias("max_lateness_ms"),
        )
    )


def _not_after_registration() -> Column:
    return col("ts") <= col("registration")


def _union_listens_and_views(listens: DataFrame, views: DataFrame) -> DataFrame:
    return labelled_union(
        {"listen": listens, "view": views}, "side", *LISTEN_VIEW_JOIN_KEY, "ts"
    )


def _count_reconciliation_violations(listens: DataFrame, views: DataFrame) -> DataFrame:
    is_listen = col("side") == "listen"
    by_key_and_ts = (
        _union_listens_and_views(listens, views)
        .groupBy(*LISTEN_VIEW_JOIN_KEY, "ts")
        .agg(
            count_if(is_listen).alias("listens"), bool_or(~is_listen).alias("is_viewed")
        )
    )
    by_key = by_key_and_ts.groupBy(*LISTEN_VIEW_JOIN_KEY).agg(
        F.sum(when(~col("is_viewed"), col("listens"))).alias("unmatched"),
        bool_or("is_viewed").alias("has_twin"),
    )
    return by_key.agg(
        lit(LISTENS.name).alias("topic"),
        F.sum(when(~col("has_twin"), col("unmatched"))).alias("no_twin"),
        F.sum(when(col("has_twin"), col("unmatched"))).alias("twin_time_differs"),
    )
