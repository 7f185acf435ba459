"""Independent reference queries for the plans, written in DuckDB SQL over the snapshot tables.

``sql/NAME.sql`` implements the plan of that name as simply as possible, ignoring scalability. A
``-- uses: a, b as c`` directive includes other queries, or shared ones from ``sql/parts``, as CTEs.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained reference query for the named plan."""
    ctes = _with_dependencies(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _with_dependencies(name: str, alias: str | None = None) -> dict[str, str]:
    plan_file = _SQL_FOLDER / f"{name}.sql"
    sql = (
        plan_file if plan_file.is_file() else _SQL_FOLDER / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            ctes |= _with_dependencies(*dependency.split(" as "))
    return ctes | {alias or name: sql}
