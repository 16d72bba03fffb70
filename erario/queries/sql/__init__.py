"""DuckDB reference implementations of the built-in queries of the same names.

They are written for clarity rather than scale, and the tests validate the Spark queries against them.
"""

import re
from importlib.resources import files

# Statements prepended as CTEs to the queries that reference them.
_SHARED_STATEMENTS = ["current_rows", "site_addresses"]


def list_query_names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    stems = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(set(stems) - set(_SHARED_STATEMENTS))


def statement(name: str) -> str:
    """Return the query's self-contained SQL statement, which reads from views of the input tables."""
    query = _read(name)
    for cte_name in _SHARED_STATEMENTS:
        if re.search(rf"\b{cte_name}\b", query):
            query = (
                f"WITH {cte_name} AS (\n{_read(cte_name)})\nSELECT * FROM (\n{query})\n"
            )
    return query


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
