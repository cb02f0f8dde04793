"""Reference SQL for the queries, written for DuckDB and stored next to each query's code.

The tests validate the Spark jobs against these independent implementations.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load ``*/sql/<name>.sql`` from ``extra_roots`` or this package as a runnable statement.

    Each ``{{other}}`` placeholder is expanded to the statement of that name, as a subquery.
    """
    for root in (*extra_roots, _PACKAGE):
        for path in root.glob(f"*/sql/{name}.sql"):
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql(match[1], *extra_roots)})",
                template,
            )
    raise LookupError(f"no SQL statement is named {name}")


def has_sql(name: str) -> bool:
    """Return whether this package has a SQL statement with the given name."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))
