"""Reference SQL for job results, stored in `.sql` files next to each job's code.

The queries use the DuckDB dialect and are not written for scale. They are a concise specification
of what each job computes, and the tests compare each job's output against its query.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def has_definition(name: str) -> bool:
    """Return whether a job has reference SQL. Estimates and models cannot be specified in SQL."""
    return any(_PACKAGE_DIR.glob(f"*/{name}.sql"))


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql`, recursively inlining `other.sql` as a subquery for each `$other`."""
    (path,) = _PACKAGE_DIR.glob(f"*/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        dependency: f"(\n{load_sql_definition(dependency)})"
        for dependency in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
