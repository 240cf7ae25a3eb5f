"""Charts, listening metrics, audience metrics and listener behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.analytics import audience, behaviour, charts, listening, subscriptions
from tunemart.functions.keys import EVENT
from tunemart.operators.sequence import Ordering
from tunemart.plans.workspace import scratch_store
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS, STATUS_CHANGES
from tunemart.sources.logs import read_log
from tunemart.warehouse.dimensions import user_dim
from tunemart.warehouse.events import history_in, to_plays, to_views


def top_artists_by_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 artists by listening time."""
    return charts.top_artists(_read_plays(spark, data_dir))


def top_songs_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs in each state."""
    return charts.top_songs(_read_plays(spark, data_dir), within="state")


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten songs with their rank in the previous week."""
    return charts.weekly_chart(_read_plays(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each song's skip rate with its artist's rate and the overall rate."""
    return charts.song_skip_rates(_read_plays(spark, data_dir))


def daily_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily plays, listeners, new listeners, listening time, skip rate and paid share."""
    return listening.daily_summary(_read_plays(spark, data_dir))


def plays_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays for every combination of weekday and hour."""
    return listening.weekday_hour_grid(_read_plays(spark, data_dir))


def plays_by_state_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by state and subscription level, with subtotals and a grand total."""
    return listening.listening_cube(_read_plays(spark, data_dir), "state", "level")


def session_length_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for free and paid sessions, with exact percentiles."""
    return listening.session_lengths(_read_plays(spark, data_dir))


def listening_by_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by listener gender and home state."""
    listens = read_log(spark, data_dir, LISTENS)
    return listening.by_user_profile(to_plays(listens), user_dim(listens))


def plays_with_last_status_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each play to its user's most recent upgrade or downgrade."""
    plays = _read_plays(spark, data_dir).select(*EVENT, "user_id", "ts", "level")
    status_changes = read_log(spark, data_dir, STATUS_CHANGES)
    return subscriptions.with_last_status_change(
        plays, status_changes, _user_history_ordering(spark, data_dir)
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from free listening through upgrade to paid listening."""
    logs = (
        read_log(spark, data_dir, topic)
        for topic in (LISTENS, PAGE_VIEWS, STATUS_CHANGES)
    )
    return subscriptions.upgrade_funnel(*logs)


def weekly_listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener retention by weekly cohort."""
    return audience.weekly_retention(read_log(spark, data_dir, LISTENS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users for every calendar day."""
    return audience.rolling_active_users(read_log(spark, data_dir, PAGE_VIEWS))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent sessions."""
    return audience.peak_concurrent_sessions(read_log(spark, data_dir, PAGE_VIEWS))


def approx_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per state and day, and estimate distinct listeners from them."""
    store = scratch_store(spark)
    sketches = audience.daily_listener_sketches(read_log(spark, data_dir, LISTENS))
    store.write(audience.LISTENER_SKETCHES, sketches)
    return audience.estimate_listeners(store.read(audience.LISTENER_SKETCHES))


def artist_listening_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the runs of consecutive plays of one artist, which the fact table only flags."""
    return behaviour.artist_streaks(
        _read_plays(spark, data_dir), _user_history_ordering(spark, data_dir)
    )


def listener_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how far listeners move between plays."""
    return behaviour.listener_movement(
        _read_plays(spark, data_dir), _user_history_ordering(spark, data_dir)
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and elapsed time of page-to-page transitions within sessions."""
    return behaviour.page_transitions(to_views(read_log(spark, data_dir, PAGE_VIEWS)))


def _read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_plays(read_log(spark, data_dir, LISTENS))


def _user_history_ordering(spark: SparkSession, data_dir: str) -> Ordering:
    return history_in(read_log(spark, data_dir, LISTENS))
