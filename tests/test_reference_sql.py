"""Every job with a reference SQL statement returns the statement's rows,
on the smallest scale and on the table copy with NULLs, repeated rows and
repeated keys."""

import pytest

from compare import diff
from webtrail.plans import jobs
from webtrail.plans.reference_sql import REFERENCE_SQL

ORDERED = {"channels_by_sessions"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    problems = diff(getattr(jobs, name)(spark, data_dir), data_dir, REFERENCE_SQL[name], name in ORDERED)
    assert not problems, "\n".join(problems)
