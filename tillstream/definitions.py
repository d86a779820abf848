"""Reference DuckDB SQL queries used to validate job output."""

from collections.abc import Callable
from importlib import resources


def read_sql_definition(job: Callable) -> str:
    """Read `<job name>.sql` from the job's package. The query expects the dataset's tables as views."""
    package = job.__module__.rpartition(".")[0]
    return (
        resources.files(package)
        .joinpath(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
