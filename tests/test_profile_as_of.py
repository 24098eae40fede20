"""The customer profile rebuilt for a past run day: built only from the shards
up to that day and measured against that day's clock."""

import datetime as dt

from pyspark.sql import functions as F

from compare import normalize
from webtrail.operators.customers import customer_profile
from webtrail.operators.identity import device_owner, identity_edges, identity_graph, stitch_sessions
from webtrail.plans import build, jobs
from webtrail.sources.shards import read_export
from webtrail.sources.tables import new_table_path

PAST = dt.date(2024, 1, 31)


def rows(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


def test_past_profile_equals_a_build_from_the_shards_up_to_that_day(spark, small_dir):
    past = jobs.customer_profile_as_of(spark, small_dir, PAST)
    # Brute force: drop every later shard from the export, then build the chain.
    raw = read_export(spark, small_dir).where(F.col("table_suffix") <= F.lit(PAST.strftime("%Y%m%d")))
    sessions = build.build_session_table(
        spark, raw, jobs.rules(spark, small_dir), new_table_path(spark, "sessions"), PAST
    )
    owners = device_owner(identity_edges(identity_graph(sessions)))
    expected = customer_profile(stitch_sessions(sessions, owners), PAST)
    got = rows(past)
    assert got
    assert got == rows(expected.select(*past.columns))


def test_past_profile_measures_recency_against_that_day(spark, small_dir):
    past = jobs.customer_profile_as_of(spark, small_dir, PAST)
    bad = past.where(
        (F.col("days_since_last_session") < 0)
        | (F.to_date("last_session_at") > F.lit(PAST))
        | (F.col("days_since_last_transaction") < 0)
    )
    assert bad.count() == 0
    assert past.agg(F.min("days_since_last_session")).first()[0] >= 0
