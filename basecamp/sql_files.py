"""SQL statements that state what a query returns, kept beside the query's code.

Each ``<name>.sql`` file sits in the package folder of the code it
describes and reads the raw tables registered under their own names
(``raw_customers`` ... ``raw_reviews``).  The tests run them on DuckDB and
compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def sql_text(name: str) -> str:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no SQL statement named {name!r}")


def sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))
