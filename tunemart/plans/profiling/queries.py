"""Profiling and data quality queries that validate warehouse assumptions about the raw event logs."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.analytics import exploration, quality
from tunemart.functions.keys import EVENT, SESSION
from tunemart.operators import profiling
from tunemart.operators.joins import labelled_union
from tunemart.plans.workspace import scratch_store
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS, STATUS_CHANGES
from tunemart.sources.csv_archive import with_timestamps
from tunemart.sources.logs import check_logs, read_log, read_logs
from tunemart.warehouse.events import LISTEN_VIEW_JOIN_KEY

CANDIDATE_KEYS = {
    "session_user": SESSION,
    "session_item": EVENT,
    "user_session_item": LISTEN_VIEW_JOIN_KEY,
}
CATEGORICAL_FIELDS = {
    PAGE_VIEWS: ["page", "method"],
    LISTENS: ["auth"],
    STATUS_CHANGES: ["auth"],
}
DURATION_PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all four topic schemas, run the data quality rules and write a single report."""
    check_logs(spark, data_dir)
    store = scratch_store(spark)
    store.write(
        quality.QUALITY_REPORT, quality.quality_report(read_logs(spark, data_dir))
    )
    return store.read(quality.QUALITY_REPORT)


def listen_twin_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Verify that listens and page views match one-to-one; ``strict`` fails on duplicate keys."""
    listens = read_log(spark, data_dir, LISTENS)
    return quality.reconcile_listens_with_views(
        listens, read_log(spark, data_dir, PAGE_VIEWS), strict
    )


def twin_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per shared field between listens and their matching page views."""
    listens = read_log(spark, data_dir, LISTENS)
    return quality.count_field_mismatches(
        listens, read_log(spark, data_dir, PAGE_VIEWS)
    )


def listens_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listens with an event time at or before the user's registration."""
    return quality.find_events_before_registration(read_log(spark, data_dir, LISTENS))


def first_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose first page view is ambiguous."""
    return quality.find_ambiguous_first_events(read_log(spark, data_dir, PAGE_VIEWS))


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing page views from gaps in each session's item numbers."""
    return quality.find_item_gaps(read_log(spark, data_dir, PAGE_VIEWS))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving events per topic against a two-minute watermark."""
    return quality.count_late_arrivals(read_logs(spark, data_dir))


def busiest_user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active user's ten earliest events in each topic."""
    logs = read_logs(spark, data_dir)
    return exploration.busiest_user_timeline(logs[PAGE_VIEWS.name], logs)


def first_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest event in each topic."""
    first_events = exploration.first_events(read_logs(spark, data_dir))
    leading_cols = ("topic", "user_id", "msg_offset", "ts", *EVENT)
    return first_events.select(
        *leading_cols, *first_events.drop(*leading_cols, "arrived_at").columns
    )


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event and earliest registration, per user and per topic overall."""
    return exploration.activity_spans(read_logs(spark, data_dir))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and size of each user's listening sessions."""
    return exploration.sessions_per_user(read_log(spark, data_dir, LISTENS))


def anonymous_session_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identified users in sessions that also contain anonymous page views."""
    return exploration.anonymous_session_users(read_log(spark, data_dir, PAGE_VIEWS))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether candidate keys built from user, session and item are unique in each topic."""
    results = {
        topic: profiling.key_cardinality(log, CANDIDATE_KEYS)
        for topic, log in read_logs(spark, data_dir).items()
    }
    return labelled_union(results, "topic")


def topic_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users and sessions, per topic and overall."""
    count_cols = {"users": "user_id", "sessions": "session_id"}
    return profiling.distinct_counts(read_logs(spark, data_dir), "topic", count_cols)


def session_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item numbers that each user listened to in each session."""
    item_lists = profiling.collect_value_lists(
        read_log(spark, data_dir, LISTENS), SESSION, "item_in_session"
    )
    return item_lists.withColumnsRenamed(
        {"row_count": "event_count", "values": "item_numbers"}
    )


def session_user_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listening session belongs to exactly one user."""
    listens = read_log(spark, data_dir, LISTENS)
    return profiling.functional_dependency(
        listens, "session_id", "user_id"
    ).withColumnsRenamed(
        {
            "values": "user_ids",
            "has_one_value": "has_one_user",
            "has_null": "has_anonymous",
        }
    )


def session_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated values of each listen field per session."""
    listens = read_log(spark, data_dir, LISTENS).select(*LISTENS.columns)
    return profiling.completeness(listens, "session_id")


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each gender's share of all listen events."""
    return profiling.category_shares(
        read_log(spark, data_dir, LISTENS), "gender", "event_count"
    )


def events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sessions by listen event count."""
    listens = read_log(spark, data_dir, LISTENS)
    return profiling.ranked_group_sizes(listens, ["session_id"], "event_count")


def events_per_session_and_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (session, user) pairs by listen event count."""
    listens = read_log(spark, data_dir, LISTENS)
    return profiling.ranked_group_sizes(
        listens, ["session_id", "user_id"], "event_count"
    )


def viewers_without_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who have page views but no listen events."""
    views, listens = (
        read_log(spark, data_dir, topic) for topic in (PAGE_VIEWS, LISTENS)
    )
    return profiling.missing_keys(views, listens, "user_id", "page_views")


def repeatable_event_sample(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return a deterministic sample of page views."""
    sample = profiling.deterministic_sample(
        read_log(spark, data_dir, PAGE_VIEWS), "msg_offset", size
    )
    return with_timestamps(sample).select(
        "msg_offset", "draw", "page", "event_time", "registered_at"
    )


def page_view_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every page view field: nulls, distinct values and string lengths."""
    views = read_log(spark, data_dir, PAGE_VIEWS)
    return profiling.column_profile(views.select(*PAGE_VIEWS.columns))


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical fields of each topic."""
    domains = {
        topic.name: profiling.value_counts(
            read_log(spark, data_dir, topic).select(*fields)
        )
        for topic, fields in CATEGORICAL_FIELDS.items()
    }
    return labelled_union(domains, "topic")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys among the users, sessions, artists and postal codes in page views."""
    keys_df = read_log(spark, data_dir, PAGE_VIEWS).select(
        "user_id", "session_id", "artist", "zip"
    )
    return profiling.frequent_values(keys_df, share).withColumnRenamed(
        "row_count", "estimated_rows"
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of listen duration per subscription level."""
    listens = read_log(spark, data_dir, LISTENS)
    return profiling.approximate_percentiles(
        listens, "level", "duration", DURATION_PERCENTS
    )
