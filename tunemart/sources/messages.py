"""Decode raw JSON messages into typed events and encode events as messages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tunemart.functions import json_fields
from tunemart.functions.columns import snake_case
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import BROKER_TIME, QUARANTINED_MESSAGES, TOPICS, event_log


@dataclass(frozen=True)
class DecodedMessages:
    """The result of decoding. Cache ``rows`` to avoid re-parsing when using multiple outputs.

    A message's ``reason`` is the first error that applies, or null if it is valid:

    - ``unknown_topic``: the topic is not one of the four known topics.
    - ``empty``: the payload is null or empty.
    - ``not_object``: the payload is not exactly one UTF-8 JSON object.
    - ``wrong_type``: the numeric fields listed in ``bad_fields`` have a type mismatch. The
      message still produces an event, with those fields set to null.
    """

    rows: DataFrame

    def events(self, topic: Table) -> DataFrame:
        """Return one topic's decoded log, including the `BROKER_TIME` column if present."""
        topic_events = self.rows.filter(
            col("is_readable") & (col("topic") == topic.name)
        )
        order_cols = [BROKER_TIME] if BROKER_TIME in topic_events.columns else []
        return topic_events.select(*event_log(topic).columns, *order_cols)

    def all_events(self) -> DataFrame:
        """Return events from all topics, with nulls for fields not in an event's topic schema."""
        return self.rows.filter("is_readable").drop(
            "payload", "reason", "bad_fields", "is_readable"
        )

    def rejected(self) -> DataFrame:
        """Return messages that could not be decoded, with their payload and rejection reason."""
        return self.rows.filter(~col("is_readable")).select(
            *QUARANTINED_MESSAGES.columns
        )

    def faulty(self) -> DataFrame:
        """Return rejected messages and those with fields nulled by a type mismatch."""
        return self.rows.filter(col("reason").isNotNull()).select(
            *QUARANTINED_MESSAGES.columns
        )


def filter_topics(messages: DataFrame, topics: Sequence[Table]) -> DataFrame:
    """Filter raw messages to the given topics."""
    return messages.filter(_topic_in(topics))


def decode_messages(messages: DataFrame) -> DecodedMessages:
    """Decode a batch or stream of raw messages using each message's topic schema.

    No shuffle is needed. Other columns pass through, and only invalid messages keep their payload.
    """
    fields_by_name = {
        field.name: field for topic in TOPICS for field in topic.stored_schema
    }
    parsed = json_fields.parse_object(
        col("payload"), StructType(list(fields_by_name.values()))
    )
    # Explode a single-element array to block predicate pushdown, which would otherwise repeat
    # the JSON parsing in downstream filters.
    with_body = messages.withColumn("body", explode(array(parsed)))

    is_known_topic = expr(_topic_in(TOPICS))
    is_readable = is_known_topic & isnotnull("body")
    bad_fields = concat_ws(
        ",", when(is_known_topic, col("body")[json_fields.TYPE_MISMATCH_FIELD])
    )
    reason = (
        when(~is_known_topic, "unknown_topic")
        .when(zeroifnull(length("payload")) == 0, "empty")
        .when(isnull("body"), "not_object")
        .when(bad_fields != "", "wrong_type")
    )
    decoded = with_body.withColumns(
        {
            "is_readable": is_readable,
            "reason": reason,
            "bad_fields": bad_fields,
            "payload": when(reason.isNotNull(), col("payload")),
            **{snake_case(name): _topic_field(name) for name in fields_by_name},
        }
    )
    return DecodedMessages(decoded.drop("body"))


def encode_message(topic: Table) -> Column:
    """Encode an event row as JSON using the topic's schema. Null fields are omitted."""
    field_names = topic.stored_schema.fieldNames()
    return to_json(struct(*(col(snake_case(name)).alias(name) for name in field_names)))


def _topic_field(name: str) -> Column:
    topics_with_field = [
        topic for topic in TOPICS if name in topic.stored_schema.fieldNames()
    ]
    return expr(f"IF({_topic_in(topics_with_field)}, body.`{name}`, NULL)")


def _topic_in(topics: Sequence[Table]) -> str:
    return f"topic IN ({', '.join(repr(topic.name) for topic in topics)})"
