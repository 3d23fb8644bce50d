"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import functools
import os

import pytest

from compare import assert_same
from member_scan import member_tables
from stayline.plans.reference_sql import available_jobs, reads_lifecycle, reference_sql
from stayline.plans.registry import JOBS

lifecycle = functools.lru_cache(member_tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", available_jobs())
def test_job_matches_reference_sql(spark, data_root, job, folder):
    data_dir = os.path.join(data_root, folder)
    given = lifecycle(data_dir) if reads_lifecycle(job) else None
    assert_same(JOBS[job](spark, data_dir), data_dir, reference_sql(job), tables=given)
