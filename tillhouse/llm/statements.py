"""Reference implementations of the exact corpus jobs in plain DuckDB SQL, using one view per table."""

from __future__ import annotations

from pathlib import Path


def load_sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
