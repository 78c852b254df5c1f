"""Helpers for the reference SQL kept beside each query.

Each query that can be stated in plain SQL carries that SQL as a constant;
the tests run it in DuckDB over the same Parquet tables (registered as views
under their table names) and compare the results with the Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence


def with_views(views: Sequence[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views)
    return f"WITH {ctes}\n{body.strip()}"


def sql_list(values: Sequence[str]) -> str:
    """A SQL list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
