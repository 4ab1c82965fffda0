"""Decode topic records into typed rows, for both batch and streaming DataFrames.

Decoding dominates the cost of nearly every job. Producers normally serialize records in a *compact* format: only the
declared fields, sorted and correctly typed, with no whitespace or escapes. A regex detects this format, and splitting
it on quotes is several times faster than parsing it. All other payloads fall back to the JSON parser.

Expressions are built as SQL strings so that they reach Spark in one call instead of hundreds. They are also kept
small, because the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.feeds import NUMBER, TEXT, Feed
from metrolens.functions import payloads
from metrolens.functions.times import parse_event_time

# Java matches enumerated character classes twice as fast as ranges, so common characters are tried first.
_VALUE_PATTERNS = {
    TEXT: rf'"(?:[{string.ascii_letters}{string.digits} _.:+-]*"|[^"\\\x00-\x1f]*")',
    NUMBER: r"-?(?:0|[1-9]\d*)(?:\.\d+)?",
}
# A payload within this limit cannot contain a number that overflows a double.
_MAX_COMPACT_BYTES = 300


def compact_layouts(feed: Feed) -> list[list[str]]:
    """Return the allowed field layouts for a compact payload: all fields, or only the required ones."""
    return (
        [sorted(feed.fields), sorted(feed.required)]
        if feed.optional
        else [sorted(feed.fields)]
    )


def has_layout(feed: Feed, *layouts: Sequence[str]) -> Column:
    """Check whether the payload is compact and exactly matches one of the layouts. Returns null for a null payload."""
    alternatives = (
        ",".join(f'"{name}":{_VALUE_PATTERNS[feed.fields[name]]}' for name in layout)
        for layout in layouts
    )
    pattern = r"\A\{(?:" + "|".join(alternatives) + r")\}\z"
    return (F.octet_length("payload") <= _MAX_COMPACT_BYTES) & F.col("payload").rlike(
        pattern
    )


def is_well_formed(feed: Feed) -> Column:
    """Check whether the payload is exactly one strict JSON object, without extracting its fields."""
    is_compact = has_layout(feed, *compact_layouts(feed))
    return F.when(is_compact, True).otherwise(
        payloads.parse_strict_object("payload").isNotNull()
    )


def with_columns_no_pushdown(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive named columns, blocking predicate pushdown so they are not recomputed.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference.
    It does not push a filter below the generator that produces the column.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def decode(
    records: DataFrame, feed: Feed, only: Sequence[str] | None = None
) -> DataFrame:
    """Decode the feed's fields, or the subset listed in ``only``, into typed columns.

    A missing or mistyped field becomes null without affecting the others. Also adds ``event_time`` if ``timestamp``
    is selected, and the following payload metadata for validation:

    - ``well_formed``: the payload is exactly one strict JSON object with no duplicate keys.
    - ``absent_fields``: the missing required keys, comma-separated in declaration order.
    - ``<field>_is_null``, for each of the feed's ``nullable`` fields: the value is a JSON null.
    - ``compact``: the payload is in the compact format, and therefore has no unknown fields.
    """
    variant_schema = ", ".join(f"`{name}`: variant" for name in feed.fields)
    # Only JSON strings can be cast to binary. Strings and booleans also cast to numbers, so numbers need a type check.
    typed_schema = ", ".join(
        f"`{name}`: {'binary' if dtype == TEXT else dtype}"
        for name, dtype in feed.fields.items()
    )
    parsed = (
        records.withColumn(
            "_parts",
            F.when(has_layout(feed, *compact_layouts(feed)), F.split("payload", '"')),
        )
        .selectExpr(
            "*",
            f"if(_parts IS NULL, {payloads.parse_wrapped_json_sql('payload')}, NULL) AS _framed",
        )
        .selectExpr(
            "*",
            f"{payloads.unwrap_json_sql('_framed', 'payload', f'struct<{variant_schema}>')} AS _members",
            f"try_variant_get(_framed, '$[0]', 'struct<{typed_schema}>') AS _values",
        )
    )
    selected_fields = only or feed.fields
    missing_fields_sql = ", ".join(
        f"if(_members.`{name}` IS NULL, '{name}', NULL)" for name in feed.required
    )
    exprs = [
        *(
            f"if(_members IS NULL, {_compact_field_sql(feed, name)}, {_parsed_field_sql(feed, name)}) AS `{name}`"
            for name in selected_fields
        ),
        "_parts IS NOT NULL AS compact",
        "_parts IS NOT NULL OR _members IS NOT NULL AS well_formed",
        f"if(_members IS NULL, '', concat_ws(', ', {missing_fields_sql})) AS absent_fields",
        *(
            f"is_variant_null(_members.`{name}`) AS {name}_is_null"
            for name in feed.nullable
        ),
    ]
    decoded = with_columns_no_pushdown(parsed, *map(F.expr, exprs)).drop(
        "_parts", "_framed", "_members", "_values"
    )
    if "timestamp" not in selected_fields:
        return decoded
    return with_columns_no_pushdown(
        decoded, parse_event_time(F.col("timestamp")).alias("event_time")
    )


def _compact_field_sql(feed: Feed, field: str) -> str:
    """Build the SQL that extracts a field from a compact payload split on quotes.

    A string field produces four parts and a numeric field produces two.
    """
    index_by_size = {}
    for layout in compact_layouts(feed):
        widths = [4 if feed.fields[name] == TEXT else 2 for name in layout]
        if field in layout:
            index_by_size[1 + sum(widths)] = sum(widths[: layout.index(field)]) + (
                3 if feed.fields[field] == TEXT else 2
            )
    when_clauses = " ".join(
        f"WHEN {size} THEN {index}" for size, index in index_by_size.items()
    )
    part_sql = f"get(_parts, {f'CASE size(_parts) {when_clauses} END' if feed.optional else min(index_by_size.values())})"
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers are also equal as state store keys.
    return (
        part_sql
        if feed.fields[field] == TEXT
        else f"try_cast(btrim({part_sql}, ':,}}') AS double) + 0D"
    )


def _parsed_field_sql(feed: Feed, field: str) -> str:
    if feed.fields[field] == TEXT:
        return f"string(_values.`{field}`)"
    is_numeric = f"schema_of_variant(_members.`{field}`) NOT IN ('STRING', 'BOOLEAN')"
    return f"if({is_numeric} AND abs(_values.`{field}`) < double('inf'), _values.`{field}` + 0D, NULL)"
