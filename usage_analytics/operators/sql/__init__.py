"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` reads the raw tables by name. Shared parsing steps live in
``_<name>.sql`` files and are made available as common table expressions to
any query that mentions them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = ("log_fields", "rating_fields", "item_fields", "corpus_tokens", "latest_rating_rows")


def names() -> list[str]:
    """Names of the queries that have SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The complete SQL text of a query, with the shared steps it uses."""
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    ctes = []
    needed = [s for s in _SHARED if s in body]
    # Shared steps may build on each other; pull in their own dependencies first.
    changed = True
    while changed:
        changed = False
        for s in list(needed):
            text = (_HERE / f"_{s}.sql").read_text()
            for dep in _SHARED:
                if dep != s and dep in text and dep not in needed:
                    needed.append(dep)
                    changed = True
    for s in _SHARED:
        if s in needed:
            ctes.append(f"{s} AS (\n{(_HERE / f'_{s}.sql').read_text().strip().rstrip(';')}\n)")
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"
