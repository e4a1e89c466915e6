"""Every job must run on empty input tables, as it would before the first load."""

import pytest

from platerank.catalog import get_all_jobs
from tests.support import write_tables

JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if not job.__module__.endswith(".steps")
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == (
        19 if name == "quality_report" else 0
    )
