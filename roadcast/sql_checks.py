"""DuckDB reference queries for validating job output on small datasets.

A job's query is `sql/<job>.sql` in the job's package. A `-- uses: a, b` line declares dependencies
that are included as CTEs: other jobs' queries, or the fragments in `jobs/sql/shared`.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _read_sql_files(package: str, folder: str) -> dict[str, str]:
    entries = [
        entry
        for entry in (files(package) / folder).iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def _resolve_dependencies(sql: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    direct_deps = [
        name for names in _USES_PATTERN.findall(sql) for name in names.split(", ")
    ]
    ordered_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(sql_by_name[name], sql_by_name), name)
    ]
    return list(dict.fromkeys(ordered_deps))


def load_check_statements(*packages: str) -> dict[str, str]:
    """Return a self-contained reference query for each job in `packages` that has one."""
    sql_by_name = _read_sql_files("roadcast.jobs", "sql") | _read_sql_files(
        "roadcast.jobs", "sql/shared"
    )
    statements = {}
    for package in packages:
        for name, sql in sorted(_read_sql_files(package, "sql").items()):
            ctes = ",\n".join(
                f"{dep} AS (\n{sql_by_name[dep]})"
                for dep in _resolve_dependencies(sql, sql_by_name)
            )
            statements[name] = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return statements
