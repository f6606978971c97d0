"""Reference implementations of the jobs, in plain DuckDB SQL over an export's tables.

Each statement is a `sql/<name>.sql` file next to its job. It favours clarity over performance, and
the tests compare the job's output against it. A `-- uses: a, b` line includes other statements as
CTEs, and `-- reads: b as a` makes those CTEs read from `b` instead of `a`. The connection's time
zone must be UTC.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load a statement as a self-contained query, with its dependencies prepended as CTEs."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = [
        f"{dep} AS MATERIALIZED (\n{load_statement(dep)})"
        for dep in uses_match[1].split(", ")
    ]
    if reads_match := re.search(r"^-- reads: (.+) as (\w+)$", sql, re.MULTILINE):
        ctes = [
            cte.replace(f"FROM {reads_match[2]}", f"FROM {reads_match[1]}")
            for cte in ctes
        ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n"
