"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps ``sql/<name>.sql`` next to its code. The statements define the expected results
without regard to scale, serving as both readable specifications and independent test oracles.

A statement can reference another by name as a table. The ``half_year_`` prefix evaluates the
referenced statement over only the rows exported in the first half of the year.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from tallyhouse.feeds import FEEDS
from tallyhouse.options import MIDYEAR_CUTOFF

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_MIDYEAR_PREFIX = "half_year_"
_MIDYEAR_FEED_CTES = ", ".join(
    f"{feed.table} AS (SELECT * FROM main.{feed.table} WHERE exported_at < '{MIDYEAR_CUTOFF}')"
    for feed in FEEDS
)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a query over the raw tables, with the named statement and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name.startswith(_MIDYEAR_PREFIX):
            ctes[cte_name] = (
                f"WITH {_MIDYEAR_FEED_CTES} FROM ({build_statement(cte_name.removeprefix(_MIDYEAR_PREFIX))})"
            )
        elif has_statement(cte_name) and cte_name not in ctes:
            for table in _TABLE_NAME.findall(_load_sql_files()[cte_name]):
                add_cte(table)
            ctes[cte_name] = _load_sql_files()[cte_name]

    add_cte(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
