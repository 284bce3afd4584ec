"""Reference SQL for DuckDB, used to test the Spark operators.

Each query's SQL lives in ``sql/<name>.sql`` beside these operators.  A file
may start with ``-- uses: a, b`` naming other files it reads as tables; the
loader prepends them, dependencies first, as common table expressions.  The
input tables are read by their own names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _source(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _source(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def oracle_sql(name: str) -> str:
    """Self-contained DuckDB SQL for one query."""
    deps: list[str] = []
    _order(name, deps)
    body = _source(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[1]}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_names() -> list[str]:
    """Queries that have reference SQL (helper fragments start with an underscore)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
