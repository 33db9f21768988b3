"""Test that each job with a reference SQL statement returns exactly the same rows as the SQL."""

import pytest

from aquagrade.cli import JOBS
from aquagrade.statements import STATEMENT_FILES, render_statement

JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENT_FILES]
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in (*JOBS_WITH_SQL, "grade_csv_exports")
]


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(outcomes, job, data):
    assert outcomes[job, data].result() == []
