"""Partial session rows merge into exactly the rows a single build gives."""

from pyspark.sql import functions as F

from compare import normalize
from webtrail.operators.sessions import build_sessions, merge_sessions, session_inputs
from webtrail.plans import jobs
from webtrail.schemas import SESSION_COLUMNS
from webtrail.sources.tables import new_table_path
from webtrail.streaming import intraday as live


def rows(df):
    return sorted((normalize(r) for r in df.select(*SESSION_COLUMNS).collect()), key=repr)


def test_merge_of_three_parts_equals_one_build(spark, odd_dir):
    clauses = jobs.rules(spark, odd_dir)
    inputs = session_inputs(jobs.staged(spark, odd_dir))
    part = F.pmod(F.xxhash64("event_timestamp", "event_name"), F.lit(3))
    partials = [
        build_sessions(inputs.where(part == i), clauses, keep_touch_time=True) for i in range(3)
    ]
    union = partials[0].unionByName(partials[1]).unionByName(partials[2])
    assert rows(merge_sessions(union, clauses)) == rows(build_sessions(inputs, clauses))


def test_replayed_batch_changes_nothing(spark, odd_dir):
    clauses = jobs.rules(spark, odd_dir)
    from webtrail.sources.shards import INTRADAY_TABLE, read_shards, table_path
    from webtrail.operators.staging import stage_events

    intraday = read_shards(spark, table_path(odd_dir, INTRADAY_TABLE))
    cut = intraday.agg(F.percentile_approx("event_timestamp", 0.5)).first()[0]
    first = intraday.where(F.col("event_timestamp") <= cut)
    second = intraday.where(F.col("event_timestamp") > cut)
    tables = live.LiveTables(events=new_table_path(spark, "events"), sessions=new_table_path(spark, "sessions"))
    update = live.IntradayUpdater(spark, tables, clauses, new_table_path(spark, "scratch"))
    update(first, 0)
    update(second, 1)
    once = rows(spark.read.parquet(tables.sessions))
    update(second, 1)  # replay of the last batch, as after a failure before its commit
    update(first, 0)  # a stale replay of an older batch
    assert rows(spark.read.parquet(tables.sessions)) == once
    expected = build_sessions(session_inputs(stage_events(intraday)), clauses)
    assert once == rows(expected)


def test_session_moving_to_an_earlier_day_leaves_no_stale_copy(spark, small_dir):
    """A late event moves a session's start across midnight; its old day ends empty."""
    from events import event, frame

    clauses = jobs.rules(spark, small_dir)
    tables = live.LiveTables(events=new_table_path(spark, "events"), sessions=new_table_path(spark, "sessions"))
    update = live.IntradayUpdater(spark, tables, clauses, new_table_path(spark, "scratch"))
    update(frame(spark, [event("2024-02-05 00:10", "page_view", device="k1", session=7)]), 0)
    update(frame(spark, [event("2024-02-04 23:50", "page_view", device="k1", session=7)]), 1)
    got = [(r.session_id, r.session_date.isoformat()) for r in spark.read.parquet(tables.sessions).collect()]
    assert got == [("k1.7", "2024-02-04")]
