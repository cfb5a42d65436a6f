"""Tests that each job with a reference SQL statement matches its results and has a scalable physical plan."""

import pytest

from panelcast.cli import get_jobs
from panelcast.statements import load_statement, load_all_statements
from tests.comparison import ExpectedResults, assert_same_rows
from tests.frames import get_physical_plan

JOBS_WITH_STATEMENTS = sorted(get_jobs().keys() & load_all_statements().keys())
CASES = [
    pytest.param(name, tables, marks=pytest.mark.job(name, tables))
    for name in JOBS_WITH_STATEMENTS
    for tables in ("data_dir", "odd_dir")
]


@pytest.fixture(scope="module")
def expected(data_dir, odd_dir):
    return {"data_dir": ExpectedResults(data_dir), "odd_dir": ExpectedResults(odd_dir)}


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_sql_and_avoids_expensive_operators(
    written_plans, job, expected, name, tables
):
    assert_same_rows(job.rows, expected[tables][name])
    # Jobs run concurrently, so materialized steps are reported by output path rather than by job.
    plans = {name: get_physical_plan(job.result)} | {
        path: written_plans.pop(path) for path in list(written_plans)
    }
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert [step for step, plan in plans.items() if operator in plan] == []


def test_loaded_statement_is_self_contained(odd_dir, expected):
    actual = ExpectedResults(odd_dir).query(load_statement("walk_in_report"))
    assert_same_rows(actual, expected["odd_dir"]["walk_in_report"])
