"""Helpers that write the check SQL (DuckDB dialect) stating what the jobs return.

NaN is detected through its text form: DuckDB may fold ``isnan`` to false from Parquet
statistics that leave NaN out, while the cast is always evaluated.
"""

from __future__ import annotations


def is_nan(expr: str) -> str:
    return f"(CAST({expr} AS VARCHAR) = 'nan')"


def nan_as_null(expr: str) -> str:
    """A floating expression with NaN read as NULL."""
    return f"(CASE WHEN {is_nan(expr)} THEN NULL ELSE {expr} END)"


def is_missing(expr: str, type_name: str) -> str:
    """NULL, empty text, or NaN in a floating column."""
    if type_name == "string":
        return f"({expr} IS NULL OR {expr} = '')"
    if type_name in ("double", "float"):
        return f"({expr} IS NULL OR {is_nan(expr)})"
    return f"({expr} IS NULL)"


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a ``name type, ...`` column list."""
    return [tuple(part.split()) for part in ddl.split(",")]
