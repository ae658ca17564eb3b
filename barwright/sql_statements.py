"""DuckDB SQL equivalents of the named queries.

Each statement is stored in the `sql` directory next to its query. A `-- uses: a, b as c` line declares dependencies
on other statements, which are prepended as common table expressions (CTEs), optionally under an alias.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a SQL equivalent."""
    return name in _statement_files()


def load_statement(name: str) -> str:
    """Return self-contained SQL for the query `name`. It expects views named after the tables."""
    files = _statement_files()
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        statement_name, _, alias = reference.partition(" as ")
        sql = files[statement_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or statement_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
