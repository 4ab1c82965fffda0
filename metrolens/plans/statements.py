"""Reference DuckDB SQL statements that define the expected result of each query."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
# These CTEs cover every topic and field. Inlining them lets DuckDB compute only what the outer query selects.
_INLINED_STATEMENTS = ("topic_documents", "decoded_records", "checked_records")
_HAVERSINE_TEMPLATE = (
    r"(12742000 * asin(sqrt(least(1, pow(sin(radians(\2.lat - \1.lat) / 2), 2)"
    r" + cos(radians(\1.lat)) * cos(radians(\2.lat)) * pow(sin(radians(\2.lon - \1.lon) / 2), 2)))))"
)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Render ``<name>.sql`` as a statement that depends only on views of the city tables.

    A file may reference other files by name, which are included as CTEs, and may use the ``metres_between(a, b)`` macro
    for the haversine distance between two rows. Result timestamps are timezone-naive UTC.
    """
    ctes = (
        f"{cte} AS {'NOT ' * (cte in _INLINED_STATEMENTS)}MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return re.sub(
        r"metres_between\((\w+), (\w+)\)",
        _HAVERSINE_TEMPLATE,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _read_sql(name))
        if table in _SQL_FILES
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
