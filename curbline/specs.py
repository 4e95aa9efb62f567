"""Reference SQL, in DuckDB's dialect, that defines the expected result of each query.

Each package stores its specs in its ``sql`` directory, one file per result. A file may begin with
``-- uses: a, b`` to reference the results of other files as tables. The tests run these statements
on the same input as the Spark jobs and compare the rows.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_spec(name: str, *extra_roots: Path) -> str:
    """Load the SQL spec ``name``, with its transitive dependencies prepended as CTEs."""
    roots = (Path(__file__).parent, *extra_roots)
    paths = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(spec_name: str) -> None:
        sql = paths[spec_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        sql_by_name.setdefault(spec_name, sql)

    load_with_dependencies(name)
    statement = sql_by_name.pop(name)
    if not sql_by_name:
        return statement
    ctes = ",\n".join(
        f"{spec_name} AS (\n{sql})" for spec_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
