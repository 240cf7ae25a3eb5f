"""Definitions of events, plays and skips, shared by loads and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tunemart.functions.columns import all_not_null
from tunemart.functions.keys import EVENT
from tunemart.operators.ranking import first_per_key, first_per_new_key
from tunemart.operators.sequence import Ordering
from tunemart.operators.spans import fit_ordering_to_skew
from tunemart.schemas.topics import BROKER_TIME

# A play shorter than this many seconds is a skip.
SKIP_SECONDS = 30

# Join key between a listen and the page view for the same play.
LISTEN_VIEW_JOIN_KEY = ("user_id", *EVENT)

# Orders each user's events by time, across sessions. `history_in` optimizes it for a given log.
USER_HISTORY_ORDERING = Ordering(("user_id",), ("ts", *EVENT))

# Orders each session's events by item number, regardless of user.
SESSION_ITEM_ORDERING = Ordering(
    ("session_id",), ("item_in_session",), slice_width=1024
)


def arrival_order(log: DataFrame) -> list[str]:
    """Return the columns that sort a log by arrival: broker timestamp, if present, then offset."""
    return [name for name in (BROKER_TIME, "msg_offset") if name in log.columns]


def history_in(log: DataFrame) -> Ordering:
    """Return `USER_HISTORY_ORDERING` with slicing tuned to the log's user and time distribution."""
    return fit_ordering_to_skew(log, USER_HISTORY_ORDERING)


def deduplicate_events(
    log: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Keep the earliest arrival per session and item, dropping resends and corrections.

    If ``existing_keys`` is given, deduplicate on its columns and also drop events that match it.
    """
    valid_events = log.filter(all_not_null(*EVENT))
    if existing_keys is None:
        return first_per_key(valid_events, EVENT, arrival_order(log))
    return first_per_new_key(valid_events, existing_keys, arrival_order(log))


def filter_valid_listens(listens: DataFrame) -> DataFrame:
    """Keep listens with a non-null timestamp and duration."""
    return listens.filter(all_not_null("ts", "duration"))


def to_plays(listens: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """Extract plays by keeping the first valid listen per session and item."""
    return deduplicate_events(filter_valid_listens(listens), existing_keys)


def to_views(page_views: DataFrame) -> DataFrame:
    """Return the first page view with a non-null timestamp per session and item."""
    return deduplicate_events(page_views.filter(all_not_null("ts")))


def is_skip(threshold_seconds: float = SKIP_SECONDS) -> Column:
    """Return whether a play's duration is strictly below the skip threshold."""
    return col("duration") < threshold_seconds


def is_paid() -> Column:
    """Return whether an event occurred on a paid subscription."""
    return col("level") == "paid"
