"""Validate JSON values against per-row JSON Schemas using native Spark expressions.

Supports the keywords used in tool definitions, at any depth: ``type``, ``enum``, ``const``,
``required``, ``properties``, ``additionalProperties``, ``items``, numeric bounds, and string and
array length bounds. A value subject to any other JSON Schema constraint, such as ``$ref``,
``anyOf`` or ``pattern``, is reported as ``unchecked keyword`` followed by the keyword name, and is
never treated as valid. Annotations (including ``format``) and unknown keywords are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    lit,
    map_entries,
    map_filter,
    map_keys,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from geostrata.functions.binding import let
from geostrata.functions.documents import json_number, json_type

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"

# Constraints that are not validated, keyed by the JSON type they apply to.
_UNSUPPORTED_KEYWORDS = {
    "any": "$ref $dynamicRef $recursiveRef allOf anyOf oneOf not if",
    "number": "multipleOf",
    "string": "pattern",
    "array": "uniqueItems contains prefixItems unevaluatedItems",
    "object": "minProperties maxProperties patternProperties propertyNames dependencies"
    " dependentRequired dependentSchemas unevaluatedProperties",
}


def find_violations(value: Column, schema: Column) -> Column:
    """Validate the variant ``value`` against ``schema``; return sorted ``path: keyword`` messages.

    Traverses the value and schema together breadth-first, up to the schema's maximum possible depth.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = concat(
            state["found"], flatten(transform(state["level"], _node_violations))
        )
        next_level = flatten(transform(state["level"], _child_nodes))
        return struct(next_level.alias("level"), violations.alias("found"))

    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    root_level = array(_make_node(lit("$"), value, schema))
    initial_state = struct(
        root_level.alias("level"), array().cast("array<string>").alias("found")
    )
    return aggregate(
        levels, initial_state, validate_level, lambda state: sort_array(state["found"])
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _array_or_empty(values: Column) -> Column:
    return coalesce(values, array())


def _node_violations(node: Column) -> Column:
    """Return the violations of a single node, without validating its children."""
    value = node["value"]
    number = json_number(node["value"])
    single_type = split(_get_keyword(node, "type", "string"), " ")
    allowed_types = coalesce(_get_keyword(node, "type", "array<string>"), single_type)
    actual_types = array(
        json_type(value), when(number % 1 == 0, "integer").otherwise("")
    )
    enum_values = transform(
        _get_keyword(node, "enum", _ARRAY), lambda choice: to_json(choice)
    )
    length = when(json_type(value) == "string", F.length(value.cast("string")))
    item_count = array_size(try_variant_get(value, "$", _ARRAY))
    # Keep the keyword on the left so the value is only evaluated if the schema has that keyword.
    checks = {
        "not allowed": to_json(node["schema"]) == "false",
        "type": ~arrays_overlap(allowed_types, actual_types),
        "enum": ~array_contains(enum_values, to_json(value)),
        "const": to_json(_get_keyword(node, "const", "variant")) != to_json(value),
        "minimum": _get_keyword(node, "minimum", "double") > number,
        "maximum": _get_keyword(node, "maximum", "double") < number,
        "exclusiveMinimum": json_number(
            _get_keyword(node, "exclusiveMinimum", "variant")
        )
        >= number,
        "exclusiveMaximum": json_number(
            _get_keyword(node, "exclusiveMaximum", "variant")
        )
        <= number,
        "minLength": _get_keyword(node, "minLength", "long") > length,
        "maxLength": _get_keyword(node, "maxLength", "long") < length,
        "minItems": _get_keyword(node, "minItems", "long") > item_count,
        "maxItems": _get_keyword(node, "maxItems", "long") < item_count,
    }
    violations = (
        when(fails, concat(node["path"], lit(f": {k}"))) for k, fails in checks.items()
    )
    required = array_compact(_get_keyword(node, "required", "array<string>"))
    missing = transform(
        array_except(required, map_keys(try_variant_get(value, "$", _OBJECT))),
        lambda name: format_string("%s.%s: required", node["path"], name),
    )
    return concat(
        array_compact(array(*violations)),
        _array_or_empty(missing),
        _unsupported_constraints(node),
    )


def _unsupported_constraints(node: Column) -> Column:
    """Report a node's unsupported constraints, including legacy forms of supported keywords."""

    def is_unsupported(name: Column, keyword_value: Column) -> Column:
        actual_type = json_type(node["value"])
        is_flag = name.isin("uniqueItems", "exclusiveMinimum", "exclusiveMaximum")
        target_type = when(is_flag & (to_json(keyword_value) != "true"), None)
        for flag, limit in (
            ("exclusiveMinimum", "minimum"),
            ("exclusiveMaximum", "maximum"),
        ):
            target_type = target_type.when(
                (name == flag) & _get_keyword(node, limit, "double").isNotNull(),
                "number",
            )
        target_type = target_type.when(
            (name == "items") & (json_type(keyword_value) == "array"), "array"
        )
        for value_type, names in _UNSUPPORTED_KEYWORDS.items():
            target_type = target_type.when(name.isin(names.split()), value_type)
        return let(
            target_type, lambda target: (target == "any") | (target == actual_type)
        )

    names = map_keys(
        map_filter(try_variant_get(node["schema"], "$", _OBJECT), is_unsupported)
    )
    return transform(
        _array_or_empty(names),
        lambda name: concat(node["path"], lit(": unchecked keyword "), name),
    )


def _child_nodes(node: Column) -> Column:
    """Return a node for each object property or array item that has a subschema."""

    def make_property_nodes(properties: Column) -> Column:
        def make_property_node(entry: Column) -> Column:
            path = concat_ws(".", node["path"], entry["key"])
            fallback_schema = _get_keyword(node, "additionalProperties", "variant")
            return _make_node(
                path,
                entry["value"],
                coalesce(properties[entry["key"]], fallback_schema),
            )

        return transform(
            map_entries(try_variant_get(node["value"], "$", _OBJECT)),
            make_property_node,
        )

    def make_item_node(value: Column, i: Column) -> Column:
        path = format_string("%s[%d]", node["path"], i)
        return _make_node(path, value, _get_keyword(node, "items", "variant"))

    property_nodes = let(_get_keyword(node, "properties", _OBJECT), make_property_nodes)
    item_nodes = transform(try_variant_get(node["value"], "$", _ARRAY), make_item_node)
    children = _array_or_empty(coalesce(property_nodes, item_nodes))
    return F.filter(children, lambda child: child["schema"].isNotNull())
