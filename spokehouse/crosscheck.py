"""DuckDB reference queries for validating Spark job results on sample data.

Each package stores its queries in its ``sql`` folder, one file per result. Queries read views
named after the feeds. A query can declare dependencies in a first-line directive such as
``-- uses: silver/typed_sales``; each one is then available as a CTE named after its file.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_crosscheck_sql(name: str) -> str:
    """Load a named query, such as ``reports/category_revenue``, with its dependencies."""
    return prepend_dependency_ctes(_read(name))


def prepend_dependency_ctes(query: str) -> str:
    """Prepend the dependencies of ``query`` as common table expressions."""
    dependencies = _resolve_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name.rpartition('/')[2]} AS (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for directive in _USES_DIRECTIVE_PATTERN.findall(query):
        for name in directive.split(", "):
            sql = _read(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read(name: str) -> str:
    package, _, stem = name.rpartition("/")
    return (_PACKAGE_DIR / package / "sql" / f"{stem}.sql").read_text(encoding="utf-8")
