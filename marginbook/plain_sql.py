"""DuckDB SQL reference implementations of the jobs, used to verify the Spark code independently.

Each statement is stored in the ``sql`` folder next to the code it verifies and references the input
tables by name. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def exists(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def render_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
