"""Reference DuckDB SQL queries for some of the corpus jobs. The tests compare job output against them."""

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return the reference query for a function in `jobs`. The query assumes that ids are unique and not null."""
    return (
        files(__package__).joinpath(f"sql/{job_name}.sql").read_text(encoding="utf-8")
    )
