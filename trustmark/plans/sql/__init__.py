"""Reference SQL (DuckDB dialect) stating what some jobs return, over tables
registered under their own names. Used to test the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name → SQL text, one ``<job>.sql`` file each."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
