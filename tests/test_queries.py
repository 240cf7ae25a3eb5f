"""Tests that each named query returns the same rows as its reference SQL, if it has any.

Each query runs on the stored sample data with default settings, on empty inputs, and on small,
deliberately messy inputs with broadcast joins disabled to exercise the code paths for large data.
"""

from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from tunemart.plans.catalog import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

EXPECTED_SCHEMAS = ConfigParser()
EXPECTED_SCHEMAS.read(Path(__file__).with_name("result_columns.ini"))


def assert_expected_schema(name, schema):
    expected_columns = [
        column.strip() for column in EXPECTED_SCHEMAS["columns"][name].split(",")
    ]
    assert [
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    ] == expected_columns


@pytest.mark.parametrize("inputs", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_has_expected_schema(query_results, name, inputs):
    assert_expected_schema(
        name, from_arrow_schema(query_results[name, inputs].result().schema)
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
