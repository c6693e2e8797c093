"""SQL statements (DuckDB dialect) of what queries return, where SQL can state it.

Each ``<query>.sql`` reads the dataset's tables as views named after them
and returns what the query of the same name returns.  The test suite runs
both and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
