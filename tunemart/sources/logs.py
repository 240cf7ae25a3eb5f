"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from tunemart.functions.epoch import to_millis
from tunemart.schemas.tables import Table
from tunemart.schemas.topics import TOPICS, event_log


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.schema).parquet(_path(data_dir, table))


def read_log(spark: SparkSession, data_dir: str, topic: Table) -> DataFrame:
    """Read one topic's decoded log."""
    return read_input(spark, data_dir, event_log(topic))


def read_logs(
    spark: SparkSession, data_dir: str, topics: Sequence[Table] = TOPICS
) -> dict[str, DataFrame]:
    """Read the decoded logs into a dict keyed by topic name."""
    return {topic.name: read_log(spark, data_dir, topic) for topic in topics}


def check_logs(
    spark: SparkSession, data_dir: str, topics: Sequence[Table] = TOPICS
) -> None:
    """Raise `SchemaMismatch` if a log's files lack a declared column or have the wrong type."""
    for topic in topics:
        event_log(topic).check(spark.read.parquet(_path(data_dir, topic)))


def filter_arrived_before(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows that arrived before ``cutoff``."""
    return log.filter(is_arrived_before(cutoff))


def is_arrived_before(cutoff: datetime) -> Column:
    """Return a predicate matching rows that arrived before ``cutoff``."""
    return col("arrived_at") < timestamp_millis(lit(to_millis(cutoff)))


def _path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"
