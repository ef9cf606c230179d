"""Load the DuckDB reference SQL used to validate query results against a second engine.

Each statement is a file in the ``sql`` directory next to its query. A header line such as
``-- uses: live_records`` includes another file from that directory as a CTE, and
``records/live_records`` includes one from another subject area. ``other as live_records`` overrides
that CTE with a different file, including for all dependencies resolved after it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLANS_DIR = Path(__file__).parent / "plans"


def _collect_sql_dependencies(path: Path, ctes: dict[str, str]) -> str:
    """Return the SQL in ``path`` and add its dependencies to ``ctes`` in topological order."""
    sql = path.read_text(encoding="utf-8")
    for dependency in [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]:
        subject_area, _, stem = dependency.split(" as ")[0].rpartition("/")
        if (cte_name := dependency.partition(" as ")[2] or stem) not in ctes:
            ctes[cte_name] = _collect_sql_dependencies(
                (_PLANS_DIR / subject_area / "sql" if subject_area else path.parent)
                / f"{stem}.sql",
                ctes,
            )
    return sql


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query function's reference SQL file, which may not exist."""
    return Path(query.__code__.co_filename).parent / "sql" / f"{query.__name__}.sql"


def load_query_sql(query: Callable) -> str:
    """Load a query function's full reference SQL, which expects views named after the input tables."""
    return load_sql_file(get_sql_path(query))


def load_sql_file(path: Path) -> str:
    """Load a SQL file with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    body = _collect_sql_dependencies(path, ctes)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if ctes else body
