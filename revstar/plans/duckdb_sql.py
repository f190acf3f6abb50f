"""DuckDB statements stating what each job returns, as an independent check.

Each ``<name>.sql`` in this folder is a query body. Two shared files define
common table expressions it may use: ``review_models.sql`` (staging views,
star schema and marts over the view ``reviews_raw``) and
``landing_models.sql`` (ledger registration, load order, line checks and
parsed lines over ``landed_files``, ``file_ledger`` and ``review_lines``).
The input tables are views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = ("review_models", "landing_models")


def available() -> list[str]:
    """Names of the query statements in this folder."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED)


def with_shared_ctes(body: str) -> str:
    """A query body preceded by the shared common table expressions."""
    parts = [(_HERE / f"{shared}.sql").read_text() for shared in _SHARED]
    return "\n".join([*parts, body])


def duckdb_sql(name: str) -> str:
    """Full DuckDB statement for ``name``: shared CTEs, then the query body."""
    return with_shared_ctes((_HERE / f"{name}.sql").read_text())
