"""Exploratory analysis of raw event logs. All rows are counted, including redeliveries.

``logs`` is always a mapping from topic name to that topic's decoded log.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnull,
    json_object_keys,
    size,
    sort_array,
)
from pyspark.sql.types import StructType

from tunemart.functions.columns import all_not_null
from tunemart.functions.epoch import millis_to_timestamp
from tunemart.functions.json_fields import parse_object
from tunemart.functions.keys import EVENT, SESSION
from tunemart.operators.joins import labelled_union, lookup_join
from tunemart.operators.profiling import group_sizes, shared_columns
from tunemart.operators.ranking import first_per_key, top_n_per_key
from tunemart.sources.folders import materialize


def sessions_per_user(events: DataFrame) -> DataFrame:
    """Count each user's sessions, total events and events in their largest session."""
    return (
        group_sizes(events, SESSION, "events")
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            F.sum("events").alias("event_count"),
            F.max("events").alias("largest_session_events"),
        )
    )


def first_events(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each user's earliest event per topic, keeping the columns common to all topics."""
    events = labelled_union(logs, "topic", *shared_columns(*logs.values()))
    valid_events = events.filter(all_not_null("user_id", "ts"))
    return first_per_key(valid_events, ["topic", "user_id"], ["ts", "msg_offset"])


def activity_spans(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the first and last event times and earliest registration per topic and user.

    A row with a null ``user_id`` aggregates the whole topic, including anonymous events.
    """
    events = labelled_union(logs, "topic", "user_id", "ts", "registration")
    spans = events.groupingSets(
        [["topic", "user_id"], ["topic"]], "topic", "user_id"
    ).agg(
        millis_to_timestamp(F.min("ts")).alias("first_event"),
        millis_to_timestamp(F.max("ts")).alias("last_event"),
        millis_to_timestamp(F.min("registration")).alias("first_registration"),
        (grouping("user_id") == 1).alias("is_whole_topic"),
    )
    return spans.filter(col("is_whole_topic") | all_not_null("user_id")).drop(
        "is_whole_topic"
    )


def busiest_user_timeline(
    views: DataFrame, logs: Mapping[str, DataFrame], limit: int = 10
) -> DataFrame:
    """Return the earliest events per topic for the user with the most page views."""
    view_counts = group_sizes(views, ["user_id"], "page_views")
    top_user = view_counts.orderBy(desc("page_views"), "user_id").limit(1)
    events = labelled_union(
        logs, "topic", "user_id", "msg_offset", "ts", *EVENT, "level"
    )
    top_user_events = events.filter(all_not_null("ts")).join(
        broadcast(top_user), "user_id"
    )
    return top_n_per_key(
        top_user_events, ["topic"], ["ts", "msg_offset"], limit
    ).select("topic", "position", "user_id", "page_views", "ts", *EVENT, "level")


def anonymous_session_users(events: DataFrame) -> DataFrame:
    """Find the identified users in sessions that also contain anonymous events.

    ``pair_count`` is the number of (anonymous event, user event) pairs, computed as the product of
    the two row counts. Results with only one pair are excluded.
    """
    anonymous_counts = group_sizes(
        events.filter(isnull("user_id")), ["session_id"], "anonymous_rows"
    )
    user_counts = group_sizes(events, ["session_id", "user_id"], "user_rows")
    return (
        lookup_join(
            user_counts,
            anonymous_counts,
            ["session_id"],
            "inner",
            events,
            spread_by=["user_id"],
        )
        .select("session_id", "user_id", "anonymous_rows", "user_rows")
        .withColumn("pair_count", col("anonymous_rows") * col("user_rows"))
        .filter(col("pair_count") > 1)
    )


def message_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level JSON fields in raw messages: topics, message count and first arrival."""
    is_object = parse_object(col("payload"), StructType()).isNotNull()
    field_names = array_distinct(json_object_keys(col("payload").cast("string")))
    # The field name arrays have low cardinality, so aggregate them before exploding.
    schema_counts = materialize(
        messages.filter(is_object)
        .select("topic", "msg_offset", "arrived_at", field_names.alias("names"))
        .distinct()
        .groupBy("topic", "names")
        .agg(
            count("*").alias("messages"), F.min("arrived_at").alias("first_arrived_at")
        )
    )
    field_stats = (
        schema_counts.withColumn("field_name", explode("names"))
        .groupBy("field_name")
        .agg(
            sort_array(collect_set("topic")).alias("topics"),
            F.sum("messages").alias("messages"),
            F.min("first_arrived_at").alias("first_arrived_at"),
        )
    )
    in_all_topics = (
        size("topics") == schema_counts.agg(count_distinct("topic")).scalar()
    )
    return field_stats.select(
        "field_name",
        "topics",
        in_all_topics.alias("in_all_topics"),
        "messages",
        "first_arrived_at",
    )
