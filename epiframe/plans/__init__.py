"""Composed jobs: clean panel, metrics, checks, profiles, review,
diagnostics, publication and the daily refresh."""

import os as _os

_SQL_DIR = _os.path.join(_os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named
    after the landed tables; used to test the Spark jobs."""
    with open(_os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in _os.listdir(_SQL_DIR) if f.endswith(".sql"))
