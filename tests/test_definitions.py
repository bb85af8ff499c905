"""Compare jobs with their SQL definitions on sample data, messy data (auto-broadcast disabled) and empty inputs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from quartermill.definitions import build_job_sql, has_definition, inline_dependencies
from quartermill.jobs import discover_jobs
from tests.support import assert_matches_sql

JOBS = discover_jobs()

# These jobs report on a fixed set of items, so they return rows even for empty inputs.
EMPTY_INPUT_ROW_COUNTS = {
    "period_close": 9,
    "period_close_restart": 12,
    "report_table_refresh": 6,
    "input_profile": 33,
    "territory_indicators": 1,
    "landed_sheet_sizes": 7,
    "period_release": 66,
    "company_reach_roll_forward": 3,
}


def get_job_sql(job_name: str) -> str | None:
    if has_definition(job_name):
        return build_job_sql(job_name)
    module_sql = getattr(
        sys.modules[JOBS[job_name].__module__], f"{job_name.upper()}_SQL", None
    )
    return module_sql and inline_dependencies(module_sql)


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.fixture(scope="module")
def result_of(request, spark) -> Iterator[Callable[[str, str], pa.Table]]:
    """Run the selected jobs concurrently ahead of their tests, each in its own Spark session."""

    def run_job(name: str, data_dir: str, disable_broadcast: bool) -> pa.Table:
        session = spark.newSession()
        if disable_broadcast:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return JOBS[name](session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            (case["name"], case["data"]): pool.submit(
                run_job,
                case["name"],
                request.getfixturevalue(case["data"]),
                case["data"] == "messy_dir",
            )
            for case in selected_cases
        }
        yield lambda name, data: futures[name, data].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["small_dir", "messy_dir"])
def test_job_matches_sql_definition(request, result_of, name, data):
    assert_matches_sql(
        result_of(name, data), request.getfixturevalue(data), get_job_sql(name)
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_handles_empty_inputs(result_of, empty_dir, name, data):
    assert result_of(name, data).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_of(name, data), empty_dir, get_job_sql(name))
