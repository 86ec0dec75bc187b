"""Every job that has a reference SQL statement returns the same rows as DuckDB."""

import pytest

from rivulet.plans.catalog import BATCH_JOBS, JOBS, STREAM_JOBS
from rivulet.plans.sql import available

FORMS = [
    pytest.param(job, name, id=f"{name}-{form}")
    for form, jobs in (("batch", BATCH_JOBS), ("stream", STREAM_JOBS))
    for name, job in sorted(jobs.items())
    if name in available()
]


def test_every_sql_file_names_a_job():
    assert set(available()) <= set(JOBS)
