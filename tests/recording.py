"""Test helpers for inspecting the query plans and output files of store writes."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import get_physical_plan
from tests.conftest import BROADCAST_THRESHOLD
from tunemart.sources.stores import FolderStore


class RecordingStore(FolderStore):
    """A store that records the last DataFrame written to each table."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        super().__init__(spark, str(root))
        self.written: dict[str, DataFrame] = {}

    def write_load(self, table, df, load_id):
        self.written[table.name] = df
        super().write_load(table, df, load_id)


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with auto-broadcast disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD, "-1")
    return session


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan."""
    return len(re.findall(r"\(\d+\) Exchange", get_physical_plan(df)))


def get_compression_codecs(directory: Path) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files under a directory."""
    footers = (pq.read_metadata(path) for path in directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
