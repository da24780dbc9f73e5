"""Reference SQL statements that define the expected output of each job.

Each package stores them in its `sql` directory, in DuckDB's dialect. They are short, single-node
queries that the tests compare the Spark jobs against. A `$name` placeholder expands to the
statement of that name, as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_FILES)


@cache
def statement(name: str) -> str:
    """Return the named statement with its `$name` placeholders recursively expanded."""
    sql = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{statement(match[1])})", sql)
