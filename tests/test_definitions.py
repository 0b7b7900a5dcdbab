"""Check that every job with a SQL definition returns the same result as that query.

On the "hostile" dataset, which has skewed keys and ties, jobs use the query plans for large tables.
"""

import pytest

from strongroom.catalog import discover_jobs
from strongroom.definitions import has_definition, load_sql_definition
from tests.support import assert_same_rows, run_sql

FIXED_REPORT_ROW_COUNTS = {
    "anomaly_rule_backtest": 7,
    "raw_quality_tests": 7,
    "vault_catch_up_run": 9,
    "vault_integrity_tests": 8,
    "vault_refresh_run": 10,
}


@pytest.mark.parametrize("data", ["small", "hostile"])
@pytest.mark.parametrize("job", [job for job in discover_jobs() if has_definition(job)])
def test_job_matches_sql_definition(job, data, data_dir, result):
    expected = run_sql(data_dir, load_sql_definition(job))
    assert len(expected) > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", discover_jobs())
def test_job_handles_empty_tables(job, data, result):
    assert len(result) == FIXED_REPORT_ROW_COUNTS.get(job, 0)
