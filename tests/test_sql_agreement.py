"""Tests that each job with a reference SQL query returns the same columns, types and rows as DuckDB."""

import pytest

from cartlake.jobs import JOBS
from cartlake.plans import sql as plans_sql
from cartlake.quality import sql as quality_sql
from cartlake.reports import sql as reports_sql
from cartlake.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql

REFERENCE_SQL = (
    vars(plans_sql) | vars(quality_sql) | vars(reports_sql) | vars(streaming_sql)
)
REFERENCE_SQL["REVENUE_BY_STATE"] = plans_sql.GOLD_REVENUE_BY_STATE


def get_reference_sql(job: str) -> str | None:
    return REFERENCE_SQL.get(job.removeprefix("stream_").upper())


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(job, result, data_dir):
    assert_matches_sql(result, get_reference_sql(job), data_dir)
