"""Scratch folders on the cluster's shared file system.

Intermediate results are written under ``spark.checkpoint.dir``, so they are readable by every
executor and survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tunemart.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A large catalogue's titles exceed the default dictionary size and would fall back to plain encoding.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 << 20),
}
# Parquet v2 delta-encodes increasing timestamps and IDs. Not all external readers support this, so
# it is used for internal files only.
COMPACT_PARQUET_OPTIONS = {**COMPRESSION_OPTIONS, "parquet.writer.version": "v2"}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured on a cluster; local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tunemart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/tunemart-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a folder that is deleted when the ``with`` block exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the planner
    accurate size statistics.
    """
    return _written(rows, scratch_folder(rows.sparkSession))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _written(rows, folder)


@contextmanager
def successive_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for loops that drops each table once the next is written."""
    with ExitStack() as stack:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_table(rows))

        yield materialize_next


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").options(**COMPACT_PARQUET_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, folder: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path, which work with any file system Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
