"""DuckDB statements of what some queries return, used to test the Spark queries.

Each file is named for the query whose result it states. A ``{name}`` placeholder inlines
another statement as a subquery. Tables are referenced by their landed names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def statement(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    for other in names():
        token = "{" + other + "}"
        if token in body:
            body = body.replace(token, statement(other))
    return body.strip()
