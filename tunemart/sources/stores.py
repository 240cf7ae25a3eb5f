"""Table storage backends: Parquet or CSV directories, JDBC databases and BigQuery.

A store reads and writes plain tables. It also supports warehouse tables, whose rows are tagged
with a load ID: a partition directory on file systems, or a column in databases.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType

from tunemart.functions.columns import to_snake_case
from tunemart.functions.epoch import DAY_MS, epoch_day
from tunemart.schemas.tables import Table
from tunemart.sources.folders import (
    COMPACT_PARQUET_OPTIONS,
    COMPRESSION_OPTIONS,
    list_folder,
    temporary_table,
)

LOAD_ID = "load_id"
EPOCH_DAY = "epoch_day"

_STAGING_ATTEMPTS = 3

# RFC 4180 with a header. Null is written as an empty field and an empty string as "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": COMPRESSION_OPTIONS,
    # Multiline CSV files are not splittable, so keep them small.
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": "500000"},
}
_READ_OPTIONS = {
    "parquet": {},
    # Spark reads "" as null unless nullValue is a string that never occurs in the data.
    "csv": {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex},
}


class Store(ABC):
    """Base class for table storage. Input and output DataFrames use snake_case column names."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table."""

    @abstractmethod
    def write(self, table: Table, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write the table's declared columns from ``df`` using the given Spark save mode."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.write(table, table.empty(self.spark), "ignore")

    def gather(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition a load's rows to match the storage layout. A no-op by default."""
        return df

    def write_load(self, table: Table, df: DataFrame, load_id: int) -> None:
        """Append rows to a table, tagged with ``load_id``."""
        self.write(
            _with_tag_columns(table), df.withColumn(LOAD_ID, lit(load_id)), "append"
        )

    def write_empty_load(self, table: Table, load_id: int) -> None:
        """Write an empty load to persist the table's schema."""
        self.write_load(table, table.empty(self.spark), load_id)

    def read_loads(
        self, table: Table, load_ids: Sequence[int], days: range | None = None
    ) -> DataFrame:
        """Read the rows written by the given loads, including their ``load_id``.

        If the table has a ``dated_by`` column, ``days`` limits the read to those epoch days.
        """
        df = self.read(_with_tag_columns(table)).filter(col(LOAD_ID).isin(*load_ids))
        if days is None or not table.dated_by:
            return df
        ts_col = col(table.dated_by)
        return df.filter(
            (ts_col >= days.start * DAY_MS) & (ts_col < days.stop * DAY_MS)
        )

    def load_ids(self, table: Table) -> set[int]:
        """Return the IDs of all loads that have started writing to a table."""
        self.create(_with_tag_columns(table))
        ids = self.read(_with_tag_columns(table)).select(LOAD_ID).distinct()
        return {row[LOAD_ID] for row in ids.collect()}


class FolderStore(Store):
    """Store with one directory per table, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = root.rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        return read_files(self.spark, table, self.path(table))

    def write(self, table: Table, df: DataFrame, mode: str = "errorifexists") -> None:
        _file_writer(table, table.to_stored(df)).mode(mode).save(self.path(table))

    def gather(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.dated_by:
            return df
        dated_df = df.withColumn(EPOCH_DAY, epoch_day(table.dated_by))
        return dated_df.hint("rebalance", EPOCH_DAY).drop(EPOCH_DAY)

    def write_load(self, table: Table, df: DataFrame, load_id: int) -> None:
        output_df = table.to_stored(df)
        partition_cols = []
        if table.dated_by:
            ts_col = output_df[table.columns.index(table.dated_by)]
            output_df = output_df.withColumn(EPOCH_DAY, epoch_day(ts_col))
            partition_cols = [EPOCH_DAY]
        options = COMPACT_PARQUET_OPTIONS if table.file_format == "parquet" else {}
        writer = _file_writer(table, output_df).options(**options)
        writer.partitionBy(partition_cols).save(self._load_path(table, load_id))

    def write_empty_load(self, table: Table, load_id: int) -> None:
        path = self._load_path(table, load_id) + (
            f"/{EPOCH_DAY}=0" if table.dated_by else ""
        )
        _file_writer(table, table.to_stored(table.empty(self.spark))).save(path)

    def read_loads(
        self, table: Table, load_ids: Sequence[int], days: range | None = None
    ) -> DataFrame:
        tagged_table = (
            _with_tag_columns(table, EPOCH_DAY)
            if table.dated_by
            else _with_tag_columns(table)
        )
        reader = _file_reader(self.spark, tagged_table).option(
            "basePath", self.path(table)
        )
        df = to_snake_case(
            reader.load([self._load_path(table, load_id) for load_id in load_ids])
        )
        if days is not None and table.dated_by:
            df = df.filter(col(EPOCH_DAY).between(days.start, days.stop - 1))
        return df.drop(EPOCH_DAY) if table.dated_by else df

    def load_ids(self, table: Table) -> set[int]:
        prefix = f"{LOAD_ID}="
        names = list_folder(self.spark, self.path(table))
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _load_path(self, table: Table, load_id: int) -> str:
        return f"{self.path(table)}/{LOAD_ID}={load_id}"


class JdbcStore(Store):
    """Store backed by a relational database, using ``connections`` parallel connections.

    ``properties`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 7,
    ) -> None:
        super().__init__(spark)
        self.url = url
        self.properties = {
            "fetchsize": "10000",
            "batchsize": "10000",
            **(properties or {}),
        }
        self.connections = connections

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=self._shares(table),
            properties=self.properties,
        )
        return table.conform(to_snake_case(df))

    def write(self, table: Table, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write atomically with exactly-once semantics.

        Spark commits each task separately, so a task retry can insert duplicates. Rows are
        therefore written to a staging table, validated by row count and copied in one transaction.
        """
        if mode == "ignore":
            self._save(table.name, table.to_stored(df), mode)
            return
        fail_if_exists = mode not in ("append", "overwrite")
        empty_df = table.to_stored(table.empty(self.spark))
        self._save(table.name, empty_df, mode if fail_if_exists else "ignore")
        # Materialize the input first so that a retried task writes the same rows.
        with temporary_table(table.to_stored(df)) as materialized_df, self._staged(
            materialized_df
        ) as staging_table:
            delete_statements = (
                [f"DELETE FROM {table.name}"] if mode == "overwrite" else []
            )
            columns = ", ".join(f'"{name}"' for name in empty_df.columns)
            insert_statement = f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table}"
            self._transact(*delete_statements, insert_statement)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex[:20]}"
        expected_count = df.count()
        self._save(staging_table, df.limit(0), "errorifexists")
        try:
            for _ in range(_STAGING_ATTEMPTS):
                self._save(staging_table, df, "append")
                if self._count(staging_table) == expected_count:
                    yield staging_table
                    return
                self._transact(f"DELETE FROM {staging_table}")
            raise RuntimeError(
                f"tasks wrote rows twice in each of {_STAGING_ATTEMPTS} attempts"
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _save(self, table_name: str, df: DataFrame, mode: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table_name, mode, self.properties)

    def _count(self, table_name: str) -> int:
        count_query = f"(SELECT COUNT(*) AS row_count FROM {table_name}) counted"
        return self.spark.read.jdbc(
            self.url, count_query, properties=self.properties
        ).first()[0]

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _shares(self, table: Table) -> list[str] | None:
        """Build one partition predicate per connection, using modulo on the integer columns.

        Range partitioning would be skewed: IDs are sparse, and one user may dominate a table.
        """
        mod_exprs = [
            f'COALESCE(ABS(MOD("{field.name}", {self.connections})), 0)'
            for field in table.stored_schema
            if isinstance(field.dataType, IntegralType)
        ]
        if not mod_exprs:
            return None
        partition_expr = f"MOD({' + '.join(mod_exprs)}, {self.connections})"
        return [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]


class BigQueryStore(Store):
    """Store for a BigQuery dataset (``project.dataset``). Requires the Spark BigQuery connector."""

    def __init__(
        self,
        spark: SparkSession,
        dataset: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self.dataset = dataset
        self.options = {"writeMethod": "direct", **(options or {})}

    def read(self, table: Table) -> DataFrame:
        df = (
            self.spark.read.format("bigquery")
            .options(**self._options_for(table))
            .load()
        )
        return table.conform(to_snake_case(df))

    def write(self, table: Table, df: DataFrame, mode: str = "errorifexists") -> None:
        writer = table.to_stored(df).write.format("bigquery").mode(mode)
        writer.options(**self._options_for(table)).save()

    def _options_for(self, table: Table) -> dict[str, str]:
        return {**self.options, "table": f"{self.dataset}.{table.name}"}


def open_store(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Store:
    """Return the store for ``jdbc:...``, ``bigquery:project.dataset`` or otherwise a directory."""
    if uri.startswith("jdbc:"):
        return JdbcStore(spark, uri, options)
    if uri.startswith("bigquery:"):
        return BigQueryStore(spark, uri.removeprefix("bigquery:"), options)
    return FolderStore(spark, uri)


def read_files(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the files at ``path`` in the table's format, with its declared schema."""
    return to_snake_case(_file_reader(spark, table).load(path))


def _file_reader(spark: SparkSession, table: Table) -> DataFrameReader:
    reader = spark.read.format(table.file_format).schema(table.ddl)
    return reader.options(**_READ_OPTIONS[table.file_format])


def _file_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    return df.write.format(table.file_format).options(
        **_WRITE_OPTIONS[table.file_format]
    )


def _with_tag_columns(table: Table, *extra_cols: str) -> Table:
    tag_ddls = (f"{name} bigint" for name in (LOAD_ID, *extra_cols))
    return replace(table, ddl=", ".join([table.ddl, *tag_ddls]))
