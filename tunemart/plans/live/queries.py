"""Live tables outside the star schema. Each query streams a log and returns the output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunemart.plans.workspace import run_stream_job, run_stream_steps
from tunemart.schemas.topics import LISTENS, LOGINS, PAGE_VIEWS
from tunemart.sources.logs import read_log
from tunemart.streaming import alerts, metrics, twins, visits


def stream_distinct_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once listen stream into a table of distinct messages."""
    listens = read_log(spark, data_dir, LISTENS).drop("arrived_at")
    return run_stream_steps([metrics.load_distinct_listens], listens).read(
        metrics.DISTINCT_LISTENS
    )


def stream_user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listener's running totals and latest level, upserting only changed users."""
    listens = read_log(spark, data_dir, LISTENS).select(
        *metrics.USER_TOTALS_INPUT.columns
    )
    snapshot = run_stream_steps([metrics.load_user_totals], listens)
    return snapshot.read(metrics.USER_TOTALS).drop("latest_offset")


def stream_sliding_listen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listens per level over one-hour windows that slide by 15 minutes."""
    listens = read_log(spark, data_dir, LISTENS).select(
        *metrics.SLIDING_COUNTS_INPUT.columns
    )
    return run_stream_steps([metrics.load_sliding_counts], listens).read(
        metrics.SLIDING_COUNTS
    )


def stream_hourly_views_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views. A two-minute watermark bounds state and may drop late views."""
    views = read_log(spark, data_dir, PAGE_VIEWS).select("msg_offset", "ts")
    parallelism = spark.sparkContext.defaultParallelism
    job = partial(metrics.start_hourly_views, state_partitions=parallelism)
    return run_stream_job(job, views).read(metrics.HOURLY_VIEWS)


def stream_listen_view_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the listen and page view streams, and report listens that are not matched in time."""
    listens = read_log(spark, data_dir, LISTENS).select(*twins.MATCH_LISTENS.columns)
    views = read_log(spark, data_dir, PAGE_VIEWS).select(*twins.MATCH_VIEWS.columns)
    return run_stream_job(twins.start_twin_matching, listens, views).read(twins.MATCHES)


def stream_visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page views into visits using a 30-minute inactivity gap."""
    views = read_log(spark, data_dir, PAGE_VIEWS).select(*visits.VISIT_VIEWS.columns)
    return run_stream_steps([visits.load_visits], views).read(visits.VISITS)


def stream_failed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a session has three failed logins within five minutes."""
    logins = read_log(spark, data_dir, LOGINS).select(
        "msg_offset", "success", *alerts.LOGIN_FAILURES.columns
    )
    return run_stream_steps([alerts.load_login_alerts], logins).read(
        alerts.LOGIN_ALERTS
    )
