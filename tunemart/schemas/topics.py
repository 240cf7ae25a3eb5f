"""Schemas for the four event topics and the other warehouse inputs.

``ts`` and ``registration`` are epoch milliseconds. All message fields are nullable.
"""

from functools import cache

from tunemart.schemas.tables import Table

# Fields common to all topics, in message order.
_VISITOR_DDL = (
    "level string, itemInSession bigint, city string, zip string, state string, "
    "userAgent string, lon double, lat double, userId bigint, lastName string, "
    "firstName string, gender string, registration bigint"
)
_TRACK_DDL = "artist string, song string, duration double"

PAGE_VIEWS = Table(
    "page_view_events",
    "ts bigint, sessionId bigint, page string, auth string, method string, status int, "
    f"{_VISITOR_DDL}, {_TRACK_DDL}",
)
LISTENS = Table(
    "listen_events",
    f"{_TRACK_DDL}, ts bigint, sessionId bigint, auth string, {_VISITOR_DDL}",
)
LOGINS = Table(
    "auth_events", f"ts bigint, sessionId bigint, {_VISITOR_DDL}, success string"
)
STATUS_CHANGES = Table(
    "status_change_events", f"ts bigint, sessionId bigint, auth string, {_VISITOR_DDL}"
)
TOPICS = (PAGE_VIEWS, LISTENS, LOGINS, STATUS_CHANGES)

# Raw broker records. Records with the same topic and offset are duplicates.
RAW_MESSAGES = Table(
    "topic_messages",
    "topic string, msg_offset bigint, arrived_at timestamp, payload binary",
    key=("topic", "msg_offset"),
)

# Extra ordering column for messages whose offsets are ordered only within a topic partition.
BROKER_TIME = "broker_time"

# Messages that could not be fully loaded, with their original payload. Fields with type mismatches
# are listed in a comma-separated string, since not every database supports arrays.
QUARANTINED_MESSAGES = Table(
    "Rejected",
    f"{RAW_MESSAGES.ddl}, reason string, bad_fields string",
    key=RAW_MESSAGES.key,
    clustered_by="msg_offset",
)

# Archived listen CSV files, one row per line. Line 1 of each file is its header.
CSV_LINES = Table(
    "listen_csv_lines",
    "file_name string, line_no bigint, line_text string",
    key=("file_name", "line_no"),
)


@cache
def event_log(topic: Table) -> Table:
    """Return the table for a topic's decoded log: its fields plus offset and arrival time."""
    return Table(topic.name, f"msg_offset bigint, arrived_at timestamp, {topic.ddl}")
