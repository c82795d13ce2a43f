"""Plain DuckDB SQL that gives the same rows as the jobs.

Each statement lies beside its job as ``<job name>.sql``. It is written for clarity, not scale,
and expects the input tables as views under their own names.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_COMMON = _PACKAGE / "plans" / "common_tables.sql"


def load_sql_equivalents() -> dict[str, str]:
    """A complete statement for each job that has one, by job name."""
    return {
        file.stem: with_common_tables(file.read_text(encoding="utf-8"))
        for file in sorted(_PACKAGE.rglob("*.sql"))
        if file != _COMMON
    }


def with_common_tables(query: str) -> str:
    """A query made to stand alone, by putting the common table expressions before it."""
    return f"{_COMMON.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
