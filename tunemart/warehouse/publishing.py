"""Publish and refresh the warehouse as plain tables for BI tools.

The warehouse's own folders also contain superseded and uncommitted rows. Published tables contain
exactly the declared columns and the rows of a single snapshot.

- For JDBC and BigQuery targets, each table is overwritten atomically.
- For folder targets, each table version is written to its own subfolder, and the Spark catalog
  table of the same name is then pointed at it. Readers never see partial writes, and no files are
  deleted during a read. Tools without catalog access should read the latest subfolder with a
  _SUCCESS file; older versions can be expired at any time.
"""

import re
import time
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tunemart.schemas.tables import Table
from tunemart.session import run_in_parallel
from tunemart.sources.folders import COMPRESSION_OPTIONS, list_folder
from tunemart.sources.stores import BigQueryStore, JdbcStore
from tunemart.warehouse.ledger import Snapshot, Warehouse

_DATABASES = {"jdbc": JdbcStore, "bigquery": BigQueryStore}
FORMATS = ("parquet", "orc", *_DATABASES)


def publish(
    warehouse: Warehouse,
    tables: Sequence[Table],
    target_format: str,
    destination: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or refresh the tables at ``destination``. An interrupted run is safe to retry.

    Args:
        target_format: one of `FORMATS`.
        destination: a folder, JDBC URL or BigQuery dataset. For a folder, tables are registered
            in the database returned by `get_catalog_database`.
        options: connector options for JDBC or BigQuery.
    """
    if target_format not in FORMATS:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    if target_format in _DATABASES:
        target_store = _DATABASES[target_format](spark, destination, options)
        for table in tables:
            target_store.write(table, snapshot.read(table), "overwrite")
        return

    folder = destination.rstrip("/")
    database = get_catalog_database(destination)
    write_table = partial(_materialize_snapshot, spark, snapshot, target_format, folder)
    paths = run_in_parallel(spark, [partial(write_table, table) for table in tables])
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(folder)}"
    )
    for table, path in zip(tables, paths, strict=True):
        qualified_name = f"`{database}`.{table.name}"
        location_clause = f"LOCATION {_quote_sql_string(path)}"
        definition = f"({table.stored_schema.toDDL()}) USING {target_format}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} {definition} {location_clause}"
        )
        spark.sql(f"ALTER TABLE {qualified_name} SET {location_clause}")


def get_catalog_database(folder: str) -> str:
    """Return the catalog database for a folder's published tables: its sanitized basename."""
    return re.sub(r"[^a-z0-9]", "_", folder.rstrip("/").rpartition("/")[2].lower())


def _materialize_snapshot(
    spark: SparkSession, snapshot: Snapshot, file_format: str, folder: str, table: Table
) -> str:
    """Return the subfolder for the table as of its latest load, writing it if necessary."""
    table_dir = f"{folder}/{table.name}"
    prefix = f"{max(snapshot.load_ids(table), default=0)}-"
    for name in list_folder(spark, table_dir):
        if name.startswith(prefix) and "_SUCCESS" in list_folder(
            spark, f"{table_dir}/{name}"
        ):
            return f"{table_dir}/{name}"
    path = f"{table_dir}/{prefix}{time.time_ns()}"
    table.to_stored(snapshot.read(table)).write.format(file_format).options(
        **COMPRESSION_OPTIONS
    ).save(path)
    return path


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
