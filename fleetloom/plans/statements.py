"""Reference implementations of the named queries in plain DuckDB SQL, not designed to scale.

The statements are an independent definition that the tests compare the queries against. They are
stored in `sql/<query>.sql` and may use the views in `sql/shared`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _read_sql_files(directory) -> dict[str, str]:
    sql_files = sorted(
        (entry for entry in directory.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def load_sql_statements() -> dict[str, str]:
    """Return self-contained SQL statements over the input tables, keyed by query name."""
    shared_views = _read_sql_files(_SQL_DIR / "shared")

    def resolve_dependencies(sql: str) -> dict[str, str]:
        """Return the shared views that `sql` transitively depends on, in topological order."""
        dependencies = {}
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_views:
                dependencies |= resolve_dependencies(shared_views[name]) | {
                    name: shared_views[name]
                }
        return dependencies

    def prepend_ctes(sql: str) -> str:
        ctes = ",\n".join(
            f"{name} AS MATERIALIZED (\n{view})"
            for name, view in resolve_dependencies(sql).items()
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql

    return {name: prepend_ctes(sql) for name, sql in _read_sql_files(_SQL_DIR).items()}
