"""Tests that every job with a SQL equivalent matches the DuckDB result for that query."""

import pytest

from padron.cli import discover_jobs
from padron.plans.queries import roll_file_run
from tests.statements import SQL_BY_JOB
from tests.support import assert_same_rows, collect_dicts, run_sql

pytestmark = pytest.mark.side_by_side


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", list(jobs), ids=lambda job: job.__name__)


@parametrize_jobs(SQL_BY_JOB)
def test_job_matches_sql_on_sample_tables(spark, sample, job):
    expected = run_sql(sample, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(job(spark, sample), expected)


@parametrize_jobs(SQL_BY_JOB)
def test_large_table_code_paths_match_sql_on_edge_cases(as_if_huge, awkward, job):
    expected = run_sql(awkward, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(job(as_if_huge(task_rows=50), awkward), expected)


@parametrize_jobs(job for job in discover_jobs().values() if job is not roll_file_run)
def test_empty_input_returns_no_rows_or_default_rows(spark, empty, job):
    rows = collect_dicts(job(spark, empty))
    if job in SQL_BY_JOB:
        assert_same_rows(rows, run_sql(empty, SQL_BY_JOB[job]))
    else:
        assert all(row.get("farms", row.get("children")) == 0 for row in rows)
