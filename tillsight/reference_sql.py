"""Reference SQL: independent statements of what some queries return.

Each ``.sql`` file beside a query's code (in operators, plans, sinks or streaming) is
one SELECT over the input tables (as views under their own names) and, where it
says so, over the clean tables. This module composes a statement with the SQL of every clean table it reads, so the
result runs as one query on any SQL engine with DuckDB's dialect. Tests run the
statements with DuckDB and compare their results with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# Tables other statements may read, in dependency order: each may read the ones before it.
CLEAN_TABLES = ["pos_import_orders", "clean_order_items", "clean_orders", "clean_customers", "clean_events"]


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in ("operators", "plans", "sinks", "streaming") for p in sorted((_HERE / folder).glob("*.sql"))}


def _needs(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def compose(name: str) -> str:
    """The statement of query ``name`` with the clean tables it reads defined in front."""
    files = _files()
    body = files[name].read_text()
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for t in CLEAN_TABLES:
            if t != name and t not in needed and _needs(text, t):
                needed.append(t)
                pending.append(files[t].read_text())
    if not needed:
        return body
    ordered = [t for t in CLEAN_TABLES if t in needed]
    ctes = ",\n".join(f"{t} AS (\n{files[t].read_text().strip()}\n)" for t in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{body.strip()}\n) AS result"


def queries() -> dict[str, str]:
    """Composed reference SQL of every query that has a ``.sql`` file."""
    return {name: compose(name) for name in _files()}
