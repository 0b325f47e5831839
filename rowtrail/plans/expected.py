"""DuckDB reference queries, stored alongside the jobs to validate their results independently.

``<job>.sql`` computes a job's expected result for its example settings, over views named after the exports.
A ``${name}`` placeholder expands to the query or expression in ``<name>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expected_sql(name: str) -> str | None:
    """Return a job's fully expanded reference query, or None if its result cannot be expressed in SQL."""
    return _expand_sql_template(name) if name in _SQL_FILES else None


def _expand_sql_template(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{_expand_sql_template(match[1])})", template
    )
