"""Helpers for column names and predicates."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

ColumnOrName = Column | str

_WORD_START = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def snake_case(name: str) -> str:
    """Convert to snake_case: ``itemInSession`` to ``item_in_session``, ``SongSK`` to ``song_sk``."""
    return _WORD_START.sub("_", name).lower()


def to_snake_case(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case."""
    return df.toDF(*map(snake_case, df.columns))
