"""DuckDB SQL that states what each query returns, one ``sql/<query>.sql`` file per query.

Each file runs over the input tables registered as views under their names and returns the
query's columns; the tests compare every query with its file. Queries whose result SQL cannot
state exactly (approximate, iterative or file-writing jobs) have no file.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("vectorloom.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out


RESULT_SQL: dict[str, str] = _load()
