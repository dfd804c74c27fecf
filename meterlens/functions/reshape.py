"""Helpers that turn one wide aggregate row into long rows."""

from __future__ import annotations


def sql_literal(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stack_expr(rows, names) -> str:
    """A ``stack`` generator expression that emits one output row per tuple of
    SQL expressions in ``rows``, with columns ``names``."""
    parts = []
    for r in rows:
        parts.extend(r)
    return "stack({}, {}) as ({})".format(len(rows), ", ".join(parts), ", ".join(names))
