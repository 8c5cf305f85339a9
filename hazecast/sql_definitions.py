"""Reference SQL queries for the job outputs, in the DuckDB dialect. The tests compare job results against them.

Each query is stored in the `sql` directory next to its job, in a file named after what it computes. Shared steps are
in `sql/steps`. A file declares its dependencies on the first line, for example `-- uses: a, b as c`. Dependencies
become common table expressions (CTEs), and `as` lets later steps reference `b` by the alias `c`.
"""

import re
from collections.abc import Iterator
from importlib.resources import files

_PACKAGES = ("hazecast.plans", "hazecast.streaming")


def _read_sql_files(folder: str) -> dict[str, str]:
    entries = (
        entry
        for package in _PACKAGES
        for entry in files(package).joinpath(folder).iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.is_file()
    }


def load_statement(name: str) -> str:
    """Build the complete SQL statement for a job or shared step, with its dependencies as CTEs."""
    sql_by_name = _read_sql_files("sql") | _read_sql_files("sql/steps")

    def resolve_ctes(step: str) -> Iterator[tuple[str, str]]:
        uses_match = re.match(r"-- uses: (.+)", sql_by_name[step])
        for declaration in uses_match.group(1).split(", ") if uses_match else ():
            dependency, _, alias = declaration.partition(" as ")
            yield from resolve_ctes(dependency)
            if alias:
                yield alias, f"SELECT * FROM {dependency}\n"
        yield step, sql_by_name[step]

    ctes = ",\n".join(
        f"{step} AS (\n{sql})" for step, sql in dict(resolve_ctes(name)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def load_job_statements() -> dict[str, str]:
    """Return the SQL statement of every job that has one, keyed by job name."""
    return {name: load_statement(name) for name in sorted(_read_sql_files("sql"))}
