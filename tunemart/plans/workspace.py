"""Scratch storage for the tables written by the named queries."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunemart.session import is_local
from tunemart.sources.folders import scratch_folder
from tunemart.sources.stores import FolderStore, JdbcStore
from tunemart.streaming.replay import replay
from tunemart.streaming.runner import Step, StreamingJob, start_steps
from tunemart.warehouse.ledger import Snapshot, Warehouse

DATABASE_SETTING = "spark.tunemart.jdbc.url"


def scratch_store(spark: SparkSession) -> FolderStore:
    """Create an empty table store in a scratch folder."""
    return FolderStore(spark, scratch_folder(spark))


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch folder."""
    return Warehouse(scratch_store(spark))


def database(spark: SparkSession) -> JdbcStore:
    """Return a JDBC store for the URL configured in `DATABASE_SETTING`.

    If unset, fall back to a new in-memory Derby database. That database is visible to only one
    JVM, so the fallback is limited to local mode and the setting is required on a cluster.
    """
    if url := spark.conf.get(DATABASE_SETTING, None):
        return JdbcStore(spark, url)
    if not is_local(spark):
        raise ValueError(
            f"set {DATABASE_SETTING} to a database that all executors can reach"
        )
    return JdbcStore(
        spark, f"jdbc:derby:memory:tunemart-{uuid.uuid4().hex};create=true"
    )


def run_stream_job(job: StreamingJob, *logs: DataFrame) -> Snapshot:
    """Replay logs through a streaming job into an empty warehouse, restarting the job midway."""
    warehouse = scratch_warehouse(logs[0].sparkSession)
    replay(job, logs, warehouse)
    return warehouse.snapshot()


def run_stream_steps(steps: Sequence[Step], log: DataFrame) -> Snapshot:
    """Call `run_stream_job` with a job that applies the load steps to each micro-batch."""
    return run_stream_job(partial(start_steps, steps=steps), log)
