"""Ready-made queries: each is a function of a session and the folder of input tables.

A plan only wires tables, work folders and defaults to the library's operators. Where plain SQL can
state a plan's result, ``sql/<name>.sql`` does so for DuckDB, and the tests hold the plan to it.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """The SQL statement of that name, with each ``{{other}}`` replaced by that statement in brackets."""
    text = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", text)
