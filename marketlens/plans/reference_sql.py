"""Reference SQL for results whose rows can be stated exactly.

Each ``sql/<result>.sql`` file computes the same rows as the result function
of that name, in plain SQL over views named after the raw tables.  They are
written for DuckDB and used by the tests as an independent check; the Spark
plans never read them.
"""

from __future__ import annotations

from importlib import resources


def _sql_dir():
    return resources.files(__package__).joinpath("sql")


def reference_sql(name: str) -> str | None:
    path = _sql_dir().joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(_sql_dir().iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
