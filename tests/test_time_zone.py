"""Results are defined in UTC whatever the session time zone is."""

import pytest

from compare import diff
from webtrail.plans import jobs
from webtrail.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", ["sessions_full_build", "channel_performance_full_build",
                                  "customer_profile_snapshot", "session_funnel_daily", "shard_anomalies"])
def test_same_rows_in_another_time_zone(spark, small_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        problems = diff(getattr(jobs, name)(spark, small_dir), small_dir, REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert not problems, "\n".join(problems)
