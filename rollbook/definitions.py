"""Reference SQL that defines the expected result of each query.

Each package keeps these files in ``sql/`` next to its queries. They target DuckDB, read from views
named after the input tables, and favour clarity over scalability. Tests validate the Spark jobs
against them. A ``${name}`` placeholder inlines another file as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Fitted models and estimates have no SQL form."""
    return name in _files()


def get_definition(name: str) -> str:
    """Return a query's reference SQL as one statement, with all placeholders expanded."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{get_definition(match[1])})", sql)
