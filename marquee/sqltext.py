"""Reference SQL for the queries, in DuckDB's dialect.

Each package keeps its statements in its `sql` folder. They are written for clarity, not for scale,
and the tests compare the Spark results against them. `${name}` expands to the statement in
`<name>.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path


def has_statement(name: str) -> bool:
    return any(Path(__file__).parent.glob(f"*/sql/{name}.sql"))


def statement(name: str) -> str:
    """Load `<name>.sql`, recursively expanding its placeholders into subqueries."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)
