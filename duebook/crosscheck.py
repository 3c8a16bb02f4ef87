"""Reference DuckDB SQL for validating query results against a second engine.

Each statement is a file in the `sql` directory next to its query's code. It reads the source tables
as views of the same name and assumes the pinned settings. A `${name}` placeholder expands to the
contents of another SQL file.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _find_sql_files()


def render_statement(name: str) -> str:
    """Return the named SQL statement with all placeholders recursively expanded."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {key: render_statement(key) for key in template.get_identifiers()}
    )
