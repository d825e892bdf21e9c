"""Reference SQL definitions, in DuckDB's dialect, for validating query results."""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load `sql/<name>.sql`, recursively expanding each `{{other}}` include into a subquery."""
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
