"""Strict parsing and lossless serialization of JSON payloads.

``from_json`` returns null for missing, null and mistyped fields alike, and it accepts duplicate keys and trailing
text. Validation must distinguish these cases, so payloads are parsed with Spark's VARIANT type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the end of the previous match: group 1 is complete strings and non-numeric text, group 2 the next number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def parse_wrapped_json_sql(json_expr: str) -> str:
    """Build SQL that parses the JSON text wrapped as ``[<text>, <hash of text>]``.

    The parser stops after the first complete value, so it reaches the hash only if the text is exactly one value.
    """
    return f"try_parse_json(concat('[', {json_expr}, ',', string(xxhash64({json_expr})), ']'))"


def unwrap_json_sql(wrapped_expr: str, json_expr: str, sql_type: str) -> str:
    """Build SQL that unwraps the value as ``sql_type``; null unless the text is one strict JSON value with unique keys."""
    hash_matches = (
        f"try_variant_get({wrapped_expr}, '$[1]', 'bigint') = xxhash64({json_expr})"
    )
    return f"if({hash_matches}, try_variant_get({wrapped_expr}, '$[0]', '{sql_type}'), NULL)"


def string_field_sql(variant_expr: str, field: str) -> str:
    """Build SQL that extracts a VARIANT field if it is a JSON string. Only strings can be cast to binary."""
    return f"string(try_variant_get({variant_expr}, '$.{field}', 'binary'))"


def parse_strict_object(col_name: str) -> Column:
    """Parse the named column as a VARIANT object, returning null if it is malformed."""
    return F.when(
        F.col(col_name).rlike(r"\A\s*\{"),
        F.expr(unwrap_json_sql(parse_wrapped_json_sql(col_name), col_name, "variant")),
    )


def members(variant: Column) -> Column:
    """Return a VARIANT object's top-level fields as a map from name to VARIANT, or null for non-objects."""
    return variant.try_cast("map<string, variant>")


def variant_as_string(variant: Column) -> Column:
    """Return a VARIANT's value if it is a JSON string, otherwise null."""
    return variant.try_cast("binary").cast("string")


def json_type(variant: Column) -> Column:
    """Return the JSON type name of a VARIANT value."""
    type_name = F.coalesce(F.schema_of_variant(variant), F.lit("VOID"))
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.startswith("OBJECT"), "object")
        .when(type_name.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def variant_map_to_json(fields: Column) -> Column:
    """Serialize a map of VARIANT values as a JSON object with recursively sorted keys."""
    return F.to_json(F.to_variant_object(fields))


def edit_json(payload: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to a well-formed payload's ``members`` and serialize with recursively sorted keys.

    The parser would round numbers, so they are temporarily quoted as strings and marked with the payload's hash to
    preserve their original text.
    """
    marker = F.concat(F.lit("#"), F.hex(F.xxhash64(payload)), F.lit("#"))
    quoted = F.regexp_replace(
        payload,
        _NEXT_NUMBER_PATTERN,
        F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"')),
    )
    serialized = variant_map_to_json(transform(members(F.try_parse_json(quoted))))
    return F.replace(
        F.replace(serialized, F.concat(F.lit('"'), marker)),
        F.concat(marker, F.lit('"')),
    )


def to_sorted_json(**fields: Column) -> Column:
    """Serialize the fields as a JSON object with sorted keys, keeping nulls."""
    return F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def inner_json(json_object: Column) -> Column:
    """Strip the outer braces from a compact JSON object."""
    return F.regexp_extract(json_object, r"(?s)\A\{(.*)\}\z", 1)


def merge_json(*objects: Column) -> Column:
    """Concatenate the fields of non-empty, compact JSON objects into one object without reparsing them."""
    return F.concat(F.lit("{"), F.concat_ws(",", *map(inner_json, objects)), F.lit("}"))


def wrap_raw_json(name: str, json_text: Column) -> Column:
    """Build a single-field JSON object whose value is ``json_text``, verbatim."""
    return F.concat(F.lit(f'{{"{name}":'), json_text, F.lit("}"))
