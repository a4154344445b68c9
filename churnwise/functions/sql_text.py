"""Small helpers for the reference SQL kept beside each query.

The bank tables store instants as UTC timestamps.  Spark returns them as
zone-less UTC values; DuckDB returns them zone-aware.  ``utc_naive`` wraps a
reference query so its timestamp columns come out zone-less in UTC as well.
"""

from __future__ import annotations


def utc_naive(sql: str, columns: tuple[str, ...], order_by: str | None = None) -> str:
    """``SELECT * REPLACE (timezone('UTC', c) AS c, ...) FROM (sql) [ORDER BY ...]``."""
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    order = f"\nORDER BY {order_by}" if order_by else ""
    return f"SELECT * REPLACE ({replaced}) FROM (\n{sql}\n){order}"
