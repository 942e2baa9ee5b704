"""Reference DuckDB SQL queries for validating the Spark jobs on small datasets.

Each package keeps its queries in `sql/<name>.sql`. They favor clarity over performance, and expect the store's
tables and the feeds as views. A `-- uses: a, b` directive makes other queries available as CTEs. A `{{a}}`
placeholder inlines the full text of another query, whose table references resolve in the enclosing scope.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def specification_sql(name: str) -> str:
    """Return the SQL for the reference query `name`, with its dependencies prepended as CTEs."""
    sql_files, ctes = _files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in (
                    line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
                ):
                    add_cte(dependency)
        sql = re.sub(r"\{\{(\w+)\}\}", lambda match: specification_sql(match[1]), sql)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql}\n)")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
