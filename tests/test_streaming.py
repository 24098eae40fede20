"""Intraday streams: exactly-once staging across a restart, de-duplication,
and live tables equal to batch builds over the same rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalize
from webtrail.operators.reports import channel_daily
from webtrail.operators.sessions import build_sessions, session_inputs
from webtrail.operators.staging import stage_events
from webtrail.plans import jobs
from webtrail.schemas import EVENT_COLUMNS, SESSION_COLUMNS
from webtrail.sources.shards import INTRADAY_TABLE, read_shards, table_path
from webtrail.sources.tables import new_table_path
from webtrail.streaming import intraday as live


def rows(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def intraday(spark, odd_dir):
    return read_shards(spark, table_path(odd_dir, INTRADAY_TABLE))


@pytest.fixture()
def split_source(spark, intraday):
    """The intraday rows as two files that arrive one after the other."""
    folder = tempfile.mkdtemp(prefix="intraday-src-")
    cut = intraday.agg(F.percentile_approx("event_timestamp", 0.5)).first()[0]
    first = intraday.where(F.col("event_timestamp") <= cut)
    second = intraday.where(F.col("event_timestamp") > cut)
    first.coalesce(1).write.parquet(f"{folder}/a")
    second.coalesce(1).write.parquet(f"{folder}/b")
    return folder


def _files(folder, name):
    import glob
    return sorted(glob.glob(f"{folder}/{name}/*.parquet"))


def test_staging_survives_a_restart(spark, intraday, split_source):
    import shutil
    source = tempfile.mkdtemp(prefix="intraday-live-")
    output = new_table_path(spark, "staged")
    checkpoint = new_table_path(spark, "staged-checkpoint")
    shutil.copy(_files(split_source, "a")[0], f"{source}/part-a.parquet")
    live.run_to_end(live.stream_staged_events(live.read_intraday_stream(spark, source), output, checkpoint))
    shutil.copy(_files(split_source, "b")[0], f"{source}/part-b.parquet")
    live.run_to_end(live.stream_staged_events(live.read_intraday_stream(spark, source), output, checkpoint))
    assert rows(spark.read.parquet(output)) == rows(stage_events(intraday))


def test_dedup_keeps_each_distinct_row_once(spark, intraday, split_source):
    import shutil
    source = tempfile.mkdtemp(prefix="intraday-live-")
    shutil.copy(_files(split_source, "a")[0], f"{source}/part-a.parquet")
    shutil.copy(_files(split_source, "b")[0], f"{source}/part-b.parquet")
    # the second copy repeats the first file: every row of it arrives twice
    shutil.copy(_files(split_source, "a")[0], f"{source}/part-c.parquet")
    output = new_table_path(spark, "dedup")
    stream = live.read_intraday_stream(spark, source, max_files_per_trigger=1)
    live.run_to_end(live.stream_event_dedup(stream, output, new_table_path(spark, "dedup-cp")))
    assert rows(spark.read.parquet(output).select(*EVENT_COLUMNS)) == rows(intraday.distinct())


def test_live_sessions_and_report_equal_batch_build(spark, intraday, split_source, odd_dir):
    import shutil
    source = tempfile.mkdtemp(prefix="intraday-live-")
    shutil.copy(_files(split_source, "a")[0], f"{source}/part-a.parquet")
    shutil.copy(_files(split_source, "b")[0], f"{source}/part-b.parquet")
    clauses = jobs.rules(spark, odd_dir)
    tables = live.LiveTables(
        events=new_table_path(spark, "events"),
        sessions=new_table_path(spark, "sessions"),
        channel_report=new_table_path(spark, "report"),
        hourly_revenue=new_table_path(spark, "revenue"),
    )
    stream = live.read_intraday_stream(spark, source, max_files_per_trigger=1)
    live.run_to_end(live.run_live_tables(spark, stream, tables, clauses, new_table_path(spark, "cp")))
    expected_sessions = build_sessions(session_inputs(stage_events(intraday)), clauses)
    got_sessions = spark.read.parquet(tables.sessions).select(*SESSION_COLUMNS)
    assert rows(got_sessions) == rows(expected_sessions.select(*SESSION_COLUMNS))
    got_report = spark.read.parquet(tables.channel_report).select(*channel_daily(got_sessions).columns)
    assert rows(got_report) == rows(channel_daily(expected_sessions))
    got_revenue = spark.read.parquet(tables.hourly_revenue).select("hour", "purchases", "revenue", "buyers")
    assert rows(got_revenue) == rows(live.hourly_revenue(stage_events(intraday)))
