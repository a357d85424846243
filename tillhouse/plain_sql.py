"""Reference implementations of each job in plain SQL for DuckDB.

The statements live in the `sql` directory next to each job's code. They favour clarity over scalability,
share no logic with the jobs, and assume the default settings and one view per source table.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Return the self-contained SQL statement for the job or table `name`."""
    return render_query(_read_sql_file(name))


def load_statement_with_order_changes(name: str) -> str:
    """Return the statement for `name` with order changes applied and the calendar extended by one month."""
    statement = load_statement(name).replace(
        "(SELECT DISTINCT * FROM sales_order)",
        _expand_placeholders("{{current_orders}}"),
        1,
    )
    return statement.replace("DATE '2025-09-30'", "DATE '2025-10-31'", 1)


def render_query(query: str) -> str:
    """Prepend the shared definitions and expand each `{{name}}` placeholder into a subquery."""
    return f"{(_PACKAGE_DIR / 'definitions.sql').read_text(encoding='utf-8')}\nSELECT * FROM (\n{_expand_placeholders(query)})"


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _expand_placeholders(query: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_placeholders(_read_sql_file(match[1]))})",
        query,
    )
