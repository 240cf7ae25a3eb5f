"""Strict parsing of JSON objects.

``from_json`` alone is too permissive for untrusted payloads: it accepts an array as an object,
ignores content after the first value, and cannot distinguish a type mismatch from a missing field.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

TYPE_MISMATCH_FIELD = "_ill_typed"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# The string "5" and the number 5 are indistinguishable when parsed as strings, so every string is
# first prefixed with this tag. No other JSON value starts with this letter.
_STRING_TAG = "s"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'


def parse_object(payload: Column, schema: StructType) -> Column:
    """Parse bytes containing exactly one UTF-8 JSON object; return null for any other input.

    The result has the schema's string and numeric fields. A string field accepts any value as its
    JSON text. A numeric field with a type mismatch is set to null and listed in the sorted array
    `TYPE_MISMATCH_FIELD`. Valid payloads are parsed once, directly into their declared types. The
    rest are reparsed with every field as a string, so one bad value cannot affect other fields.
    """
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    field_types = {field.name: field.dataType.simpleString() for field in schema}

    def convert_typed_fields(fields: Column) -> Column:
        values = (fields[name].alias(name) for name in field_types)
        return struct(*values, array().alias(TYPE_MISMATCH_FIELD))

    def convert_tagged_fields(fields: Column) -> Column:
        values, mismatches = {}, []
        for field in sorted(numeric_fields, key=lambda field: field.name):
            raw_value = fields[_STRING_TAG + field.name]
            number = _parse_number(raw_value, field)
            values[field.name] = number.try_cast(field_types[field.name])
            mismatches.append(when(raw_value.isNotNull() & number.isNull(), field.name))
        columns = (
            (
                values[name]
                if name in values
                else _strip_tag(fields[_STRING_TAG + name])
            ).alias(name)
            for name in field_types
        )
        return struct(
            *columns, array_compact(array(*mismatches)).alias(TYPE_MISMATCH_FIELD)
        )

    text = try_validate_utf8(payload.cast("string"))
    tagged_text = regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_TAG}$1')
    string_types = {_STRING_TAG + name: "string" for name in field_types}
    return coalesce(
        _parse_and_convert(text, payload, field_types, convert_typed_fields),
        _parse_and_convert(tagged_text, payload, string_types, convert_tagged_fields),
    )


def _parse_and_convert(
    text: Column,
    payload: Column,
    field_types: dict[str, str],
    convert: Callable[[Column], Column],
) -> Column:
    """Parse the text as exactly one JSON object and apply ``convert``; return null on failure.

    The text is wrapped in an array between two sentinels containing the payload's hash. Finding
    the sentinels as the first and third elements proves that exactly one value lies between them.
    """
    payload_hash = xxhash64(payload).cast("string")
    sentinel = concat(lit('{"_mark":"'), payload_hash, lit('"}'))
    comma = lit(",")
    wrapped = concat(
        lit('{"items":['), sentinel, comma, text, comma, sentinel, lit("]}")
    )
    fields_ddl = "".join(
        f"`{name}`: {sql_type}, " for name, sql_type in field_types.items()
    )
    schema = f"items array<struct<{fields_ddl}_mark: string>>, fault string"
    parsed = from_json(wrapped, schema, _PARSER_OPTIONS)

    def unwrap(wrapper: Column) -> Column:
        before, fields, after = (get(wrapper["items"], index) for index in range(3))
        has_sentinels = (before["_mark"] == payload_hash) & (
            after["_mark"] == before["_mark"]
        )
        return when(
            has_sentinels & fields.isNotNull() & wrapper["fault"].isNull(),
            convert(fields),
        )

    # Bind the result to a lambda variable so Spark does not reparse it for every reference.
    return get(transform(array(parsed), unwrap), 0)


def _parse_number(value: Column, field: StructField) -> Column:
    """Cast a tagged value to bigint or double to match the field; return null if invalid."""
    if isinstance(field.dataType, IntegralType):
        return value.try_cast("bigint")
    # The parser writes a number that is too large for a double as a quoted infinity.
    return btrim(value, lit('"')).try_cast("double")


def _strip_tag(value: Column) -> Column:
    """Remove string tags, returning a string's contents or any other value's JSON text."""
    untagged_json = regexp_replace(
        value, f'"{_STRING_TAG}{_STRING_TAIL_PATTERN}', '"$1'
    )
    return when(value.startswith(_STRING_TAG), substr(value, lit(2))).otherwise(
        untagged_json
    )
