"""Reference SQL for the queries, in DuckDB's dialect.

The statements favor clarity over speed. Tests run them on a second engine and compare the results,
and they also serve as an exact specification. Each is stored in the ``sql`` directory of its
query's package. A ``-- with: a, b`` directive includes other statements as named CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _FILES


def load_statement(name: str) -> str:
    """Load a statement with its dependencies as CTEs. Source tables must be registered by name."""
    text = _FILES[name].read_text(encoding="utf-8")
    directive = re.search(r"^-- with: (.+)$", text, re.MULTILINE)
    body = re.sub(r"^--.*\n", "", text, flags=re.MULTILINE).strip()
    if not directive:
        return body
    ctes = ",\n".join(
        f"{n} AS (\n{load_statement(n)}\n)" for n in directive.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
