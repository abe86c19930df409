"""Reference SQL definitions of the query results.

The files in ``sql/`` are named after their queries and run in DuckDB against the landing tables. They are written
for clarity rather than scale, and the tests compare each query with its definition. A ``${name}`` placeholder
references the definition in another file.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def has_definition(query_name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def load_definition(query_name: str) -> str:
    """Load a definition as a self-contained SQL statement, with its dependencies inlined as subqueries."""
    template = Template((_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
