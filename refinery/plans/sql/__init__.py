"""SQL (DuckDB dialect) stating what some jobs return, used by the tests to check them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """Text of ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()
