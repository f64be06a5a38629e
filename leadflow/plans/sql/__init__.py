"""DuckDB SQL reference implementations of the named queries, used to test the Spark plans.

The statements favor clarity over scalability and expect the input tables to be registered as
views. A `{{name}}` placeholder expands to the statement in `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for `name`. Approximate queries and models have none."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
