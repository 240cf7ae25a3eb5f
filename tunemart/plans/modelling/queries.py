"""Surrogate keys, rollups, fact audits and SCD Type 2 history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tunemart.analytics.subscriptions import level_history
from tunemart.plans.workspace import scratch_store
from tunemart.schemas.star import LEGACY_SESSION_FACTS
from tunemart.schemas.topics import LISTENS, PAGE_VIEWS
from tunemart.sources.logs import is_arrived_before, read_input, read_log
from tunemart.warehouse import audits
from tunemart.warehouse.events import history_in, to_plays, to_views

EARLIER_LOAD_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def compatible_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each natural key to the 32-bit and MD5 surrogate keys used by legacy warehouses."""
    return audits.compatible_keys(read_log(spark, data_dir, PAGE_VIEWS))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the songs, events and sessions whose 32-bit surrogate keys collide."""
    return audits.key_collisions(read_log(spark, data_dir, PAGE_VIEWS))


def orphan_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plays that lack a dimension or bridge row, usually due to a missing page view."""
    listens = read_log(spark, data_dir, LISTENS)
    return audits.orphan_facts(listens, read_log(spark, data_dir, PAGE_VIEWS))


def subscription_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's free or paid level from their page views."""
    views = read_log(spark, data_dir, PAGE_VIEWS)
    return level_history(to_views(views), history_in(views))
