"""Fragments for reference SQL (DuckDB) that states what a job returns.

``sql_clean(x)`` is the SQL form of ``clean``: null as '' and the Unicode
whitespace Python's ``str.strip`` removes trimmed from both ends.
"""

from __future__ import annotations

from lapak.functions.text import WHITESPACE

SQL_WHITESPACE = "'" + WHITESPACE + "'"


def sql_clean(expr: str) -> str:
    return f"trim(coalesce({expr}, ''), {SQL_WHITESPACE})"
