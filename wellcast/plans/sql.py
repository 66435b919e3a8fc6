"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``<name>.sql`` file beside this module computes one job's result in
DuckDB's dialect.  A first-line comment ``-- reads: a, b`` names other
reference queries it builds on; they are prepended as CTEs under those names
(``panel`` is the prepared panel).  The raw tables (readings, plants, ...)
are read directly.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_ALIASES = {"panel": "prepared_panel"}
_READS = re.compile(r"^--\s*reads:\s*(.+)$", re.MULTILINE)


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _deps(name: str) -> list[str]:
    m = _READS.search(_read(name))
    return [d.strip() for d in m.group(1).split(",")] if m else []


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """A complete statement over the raw tables (readings, plants, ...)."""
    ordered: list[str] = []

    def visit(alias: str) -> None:
        for dep in _deps(_ALIASES.get(alias, alias)):
            if dep not in ordered:
                visit(dep)
                ordered.append(dep)

    visit(name)
    if not ordered:
        return _read(name)
    ctes = ",\n".join(f"{alias} AS (\n{_read(_ALIASES.get(alias, alias))}\n)" for alias in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read(name)}\n)"
