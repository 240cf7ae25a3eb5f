"""Table definitions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tunemart.functions.columns import snake_case


class SchemaMismatch(ValueError):
    """Raised when declared columns are missing from a DataFrame or have the wrong type."""


@dataclass(frozen=True)
class Table:
    """The name, schema and grain of a table.

    Messages and stored tables use the column names in ``ddl`` (``userId``, ``SongSK``). Everything
    else, including ``key`` and ``clustered_by``, uses their snake_case equivalents.

    Attributes:
        key: the columns that uniquely identify a row. Comparison is null-safe.
        revisable: whether later loads may upsert rows by key.
        clustered_by: a column whose values span a narrow range within one load. Files are
            sorted by it so that lookups can skip data outside a batch's range.
        dated_by: an epoch-millisecond column that is constant across revisions of a row. In a
            folder store, each load is partitioned by this column's UTC date.
        file_format: the file format used by folder stores; ignored by databases.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    revisable: bool = False
    clustered_by: str | None = None
    dated_by: str | None = None
    file_format: Literal["parquet", "csv"] = "parquet"

    @cached_property
    def stored_schema(self) -> StructType:
        """The schema with column names as declared in the DDL."""
        return StructType.fromDDL(self.ddl)

    @cached_property
    def schema(self) -> StructType:
        """The schema with snake_case column names."""
        return StructType(
            [
                StructField(snake_case(field.name), field.dataType)
                for field in self.stored_schema
            ]
        )

    @property
    def columns(self) -> list[str]:
        """The snake_case column names, in declared order."""
        return self.schema.fieldNames()

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that Spark can prune from joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self._types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def one_row(self, spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
        """Return a single-row DataFrame with this schema, built inside the JVM."""
        columns = {name: lit(value) for name, value in values.items()}
        return self.conform(spark.range(1, numPartitions=1).withColumns(columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self._types.items()
        )
        return df.selectExpr(*cast_exprs)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and rename its columns to match the DDL."""
        return self.conform(df).toDF(*self.stored_schema.fieldNames())

    def check(self, df: DataFrame) -> None:
        """Raise `SchemaMismatch` unless ``df`` has every declared column with the expected type."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self._types.items()
            if actual_types.get(name) != dtype
        ]
        if errors:
            raise SchemaMismatch(f"{self.name}: {'; '.join(errors)}")

    @property
    def _types(self) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in self.schema}
