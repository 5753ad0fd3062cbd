"""Reference implementations of the named queries in DuckDB SQL.

The statements favour obvious correctness over performance and share no code with the Spark
implementation. They read each table through a view of the same name. A ``$name`` placeholder
expands to the SQL file of that name, wrapped in parentheses.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """Load the query or shared fragment ``name``, expanding its placeholders recursively."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        placeholder: f"(\n{load_sql(placeholder)})"
        for placeholder in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
