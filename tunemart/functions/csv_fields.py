"""Strict parsing of single CSV lines (RFC 4180).

``from_csv`` silently repairs stray and unclosed quotes, which would turn a malformed line into
a valid-looking row. These expressions return null instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"\A([+-]?\d++)(?:\.0*+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_record(line: Column, field_count: int) -> Column:
    """Split a line into unquoted fields; return null if malformed or the field count differs."""
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(is_well_formed, transform(fields, _unquote))


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to its declared type; return null if empty or an invalid number for that type.

    ``12.0`` is accepted as an integer, since tools without nullable integers write them as floats.
    """
    if isinstance(data_type, IntegralType):
        return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)
    if isinstance(data_type, NumericType):
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    return when(text != "", text)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
