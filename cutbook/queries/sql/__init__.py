"""DuckDB SQL reference implementations of the exact queries, used to verify results in tests.

The statements favour readability over performance and assume the queries' default parameters.
They read each table of an export as a view of the same name. A `-- uses: a, b` header on the first
line lists the CTEs in `shared/` that a file depends on. A variant such as `steps.latest` defines
`steps` for all subsequent dependencies.
"""

import re
from pathlib import Path

# The column each reference statement must omit because the query generates its values.
OPEN_COLUMNS = {
    "initial_run": "_batch_id",
    "load_pending_cuts": "_batch_id",
    "ledger_count_audit": "batch_id",
    "publish_fund_pivot": "column_name",
}

_FOLDER = Path(__file__).parent
_USES = re.compile(r"-- uses: (.+)\n")


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference statement."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """Return a query's reference SQL, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    body = _load_sql(_FOLDER / f"{name}.sql", ctes)
    if not ctes:
        return body
    clauses = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{body})"


def _load_sql(path: Path, ctes: dict[str, str]) -> str:
    """Return a file's SQL body and recursively add its CTEs to `ctes` in dependency order."""
    text = path.read_text(encoding="utf-8")
    header_match = _USES.match(text)
    if not header_match:
        return text
    for variant in header_match.group(1).split(", "):
        name = variant.partition(".")[0]
        if name not in ctes:
            ctes[name] = _load_sql(_FOLDER / "shared" / f"{variant}.sql", ctes)
    return text[header_match.end() :]
