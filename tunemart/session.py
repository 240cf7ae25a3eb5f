"""Spark session defaults and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A warehouse load plans more stages per micro-batch than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a load's daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording a Python call site for every column slows down planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tunemart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Results do not depend on any of the settings."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Use ``count`` shuffle partitions, if given, for queries started inside the ``with`` block."""
    original_count = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_count)


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not leave the cluster idle.

    The actions inherit the caller's job group, so stopping a streaming query cancels them.
    Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
