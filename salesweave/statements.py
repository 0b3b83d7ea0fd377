"""Load the reference DuckDB queries that the tests use to verify the Spark jobs.

Each is stored in the `sql` directory of its query's package and favours obvious correctness over performance.
A `{{name}}` placeholder includes the SQL of another query.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load the named query and expand its includes recursively. It expects views named after the stored tables."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: load_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )
