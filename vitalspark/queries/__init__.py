"""Predefined queries over a directory of input tables (see ``schemas.INPUT_TABLES``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new
scratch workspace under ``spark.checkpoint.dir`` and never modify the input.
"""

from importlib.resources import files


def load_duckdb_sql(name: str) -> str:
    """Load a query's independent DuckDB SQL implementation, which reads views named after the input tables.

    Each ``-- include <other>`` line is replaced with the contents of that file.
    """
    lines = (
        files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    include_directive = "-- include "
    return "\n".join(
        (
            load_duckdb_sql(line.split(include_directive)[1])
            if include_directive in line
            else line
        )
        for line in lines
    )
