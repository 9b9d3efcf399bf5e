"""Load the SQL definitions stored alongside the queries.

A definition references input tables by name and can declare dependencies with two header directives:

    -- uses: statement_lines, company_kpis    include these definitions as CTEs
    -- with: sync_tickers as companies        override a table with a definition, here and in all `uses` dependencies

DuckDB does not upper-case the sharp s (U+00DF) to 'SS' as Unicode specifies, so the definitions do so explicitly.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained DuckDB statement from a definition and all of its dependencies."""
    return _render_with_ctes(_resolve_ctes(name), f"SELECT * FROM {name}")


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    headers = dict(re.findall(r"^-- (uses|with): (.*)", sql, re.MULTILINE))
    ctes: dict[str, str] = {}
    for dependency in re.findall(r"\w+", headers.get("uses", "")):
        ctes |= _resolve_ctes(dependency)
    if "with" not in headers:
        return ctes | {name: sql}
    outer_ctes, table_overrides = {}, {}
    for replacement, table in re.findall(r"(\w+) as (\w+)", headers["with"]):
        outer_ctes |= _resolve_ctes(replacement)
        table_overrides[table] = f"FROM {replacement}"
    return outer_ctes | {name: _render_with_ctes(table_overrides | ctes, sql)}


def _render_with_ctes(ctes: dict[str, str], main_query: str) -> str:
    return (
        "WITH "
        + ",\n".join(f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items())
        + f"\n{main_query}"
    )
