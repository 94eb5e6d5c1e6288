"""Strict JSON parsing for topic messages and GeoJSON."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from geostrata.functions.binding import let

# Randomized so that producers cannot spoof the sentinel in a payload.
_SENTINEL = f"seal{secrets.token_hex(8)}"


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(value)


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the struct or map ``data_type``; null unless it is a single JSON object.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect both, the text is wrapped in an envelope with a corrupt record column, as the first
    of two array elements. The second is a sentinel, which is parsed at that index only if exactly
    one complete value precedes it.
    """
    is_struct = data_type.startswith("struct<")
    element_type = (
        data_type.replace("<", f"<{_SENTINEL}: boolean, ", 1)
        if is_struct
        else data_type
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}": ['), text, lit(f', {{"{_SENTINEL}": true}}]}}')),
        f"{_SENTINEL} array<{element_type}>, damage string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"},
    )

    def extract_document(parsed: Column) -> Column:
        document, sentinel = (get(parsed[_SENTINEL], i) for i in (0, 1))
        is_valid = sentinel[_SENTINEL].isNotNull() & parsed["damage"].isNull()
        return when(is_valid, document.dropFields(_SENTINEL) if is_struct else document)

    return let(envelope, extract_document)


def parse_json_value(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is a single JSON value of any type."""

    def extract_value(parsed: Column) -> Column:
        is_valid = try_variant_get(parsed, "$[1]", "string") == _SENTINEL
        return when(is_valid, try_variant_get(parsed, "$[0]", "variant"))

    return let(
        try_parse_json(concat(lit("["), text, lit(f', "{_SENTINEL}"]'))), extract_value
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    non_numeric_types = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'OBJECT', 'object', 'ARRAY', 'array')"
    )
    return coalesce(try_element_at(non_numeric_types, spark_type), lit("number"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a finite JSON number or NaN; quoted numbers yield null."""
    number = when(json_type(value) == "number", value.try_cast("double"))
    return when(F.abs(value.try_cast("double")) != float("inf"), number)
