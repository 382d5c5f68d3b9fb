"""Load the DuckDB SQL reference definitions of the jobs' outputs.

Each ``.sql`` file sits next to its job and reads the source tables as views of the same names.
The jobs never run these queries; tests use them as independent reference implementations.
A ``{{name}}`` placeholder includes the statement with that name.
"""

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its includes expanded."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        statement,
    )
