"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

These statements are written for readability and run on a single machine. Tests compare the Spark
queries against them. A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

import re
from importlib import resources


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including shared subqueries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return a statement's SQL with all placeholders expanded recursively."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({get_statement(match[1])})", template.strip()
    )
