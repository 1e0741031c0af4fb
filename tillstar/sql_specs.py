"""Reference SQL queries that specify each job's output, in DuckDB's dialect.

The queries live in each package's `sql` folder, and tests compare job output against them. A
`-- uses: a, b as c` directive includes query `a` as a CTE, and query `b` under the alias `c`.
The alias also shadows any table named `c` in the queries that follow it.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the names of all reference queries."""
    return list(_read_sql_files())


def build_query(name: str) -> str:
    """Build a runnable query over a data folder's tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _collect_ctes(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_ctes(name: str, alias: str) -> dict[str, str]:
    sql, ctes = _read_sql_files()[name], {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for tokens in map(str.split, dependencies.split(",")):
            ctes |= _collect_ctes(tokens[0], tokens[-1])
    return ctes | {alias: sql}
