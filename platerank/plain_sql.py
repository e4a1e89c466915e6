"""Reference SQL (DuckDB dialect) that specifies each job's output, not optimized for scale.

The files live in ``sql`` directories next to the jobs, and the tests check each job against its
query. Input tables are referenced by their own names, and ``{{name}}`` inlines another file's query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_sql(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Return a job's query with its ``{{name}}`` placeholders recursively expanded."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
