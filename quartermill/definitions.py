"""Load the reference SQL definitions stored alongside the jobs.

``NAME.sql`` is a DuckDB query, not optimised for scale, that defines the expected output of job ``NAME``
for the default period. Tests compare each job with its definition. A ``-- uses: a, b`` line exposes other
definitions as CTEs, and ``previous_a`` is ``a`` for the previous period. ``a_on_f`` wraps ``a`` in the
template ``f.sql``, which overrides the input tables, and ``a_on_f_20241106`` also passes the template a date.
"""

from __future__ import annotations

import re
from dataclasses import astuple
from datetime import date
from functools import cache
from pathlib import Path

from quartermill.period import CURRENT_PERIOD, PREVIOUS_PERIOD, Period

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)
_FRAMED_NAME_PATTERN = re.compile(r"(.+)_on_(\D+?)(?:_(\d{8}))?")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _get_sql(name: str) -> str:
    if match := _FRAMED_NAME_PATTERN.fullmatch(name):
        inner_name, template_name, day = match.groups()
        sql = inline_dependencies(_get_sql(template_name)).replace(
            "$day", str(day and date.fromisoformat(day))
        )
        return sql.replace("$statement", inline_dependencies(_get_sql(inner_name)))
    if name.startswith("previous_"):
        return build_job_sql(name.removeprefix("previous_"), PREVIOUS_PERIOD)
    return _load_sql_files()[name]


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive dependencies of ``sql`` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_get_sql(name)), name]
        )
    )


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_get_sql(name)})" for name in _resolve_dependencies(sql)
    )
    return _USES_PATTERN.sub(
        "", f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    )


def has_definition(name: str) -> bool:
    """Return whether ``NAME.sql`` exists."""
    return name in _load_sql_files()


def build_job_sql(name: str, period: Period = CURRENT_PERIOD) -> str:
    """Build a single query over the input tables that returns the expected output of job ``name`` for ``period``."""
    replacements = {
        f"'{default}'": f"'{value}'"
        for default, value in zip(astuple(CURRENT_PERIOD), astuple(period))
    }
    return re.sub(
        "|".join(replacements),
        lambda match: replacements[match[0]],
        inline_dependencies(_get_sql(name)),
    )
