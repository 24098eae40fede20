"""Daily runs, backfills, restarts and a day-by-day replay of the session
table, checked against builds from the same shards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalize
from events import event, frame
from webtrail.plans import build, jobs
from webtrail.sources.shards import read_export
from webtrail.sources.tables import RunScratch, new_table_path

SETUP = dt.date(2024, 1, 31)
RUN = dt.date(2024, 2, 5)


def rows(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_export(spark, small_dir), jobs.rules(spark, small_dir)


def sessions_from(spark, inputs, lo, hi, day_lo, day_hi):
    raw, clauses = inputs
    s = build.sessions_from_events(spark, raw, clauses, lo, hi)
    return s.where(F.col("session_date").between(F.lit(day_lo), F.lit(day_hi)))


def test_incremental_refresh_replaces_only_recent_days(spark, inputs):
    raw, clauses = inputs
    target = new_table_path(spark, "sessions")
    before = rows(build.build_session_table(spark, raw, clauses, target, SETUP))
    after = rows(build.refresh_session_table(spark, raw, clauses, target, RUN))
    lo, hi = SETUP, RUN - dt.timedelta(days=1)
    old_part = [r for r in before if r[-1] < lo]
    expected = old_part + rows(sessions_from(spark, inputs, lo - dt.timedelta(days=2), hi, lo, hi))
    assert after == sorted(expected, key=repr)
    again = build.refresh_session_table(spark, raw, clauses, target, RUN)
    assert rows(again) == after


def test_backfill_replaces_one_day(spark, inputs):
    raw, clauses = inputs
    day = dt.date(2024, 1, 20)
    target = new_table_path(spark, "sessions")
    before = rows(build.build_session_table(spark, raw, clauses, target, RUN))
    after = build.refresh_session_table(spark, raw, clauses, target, RUN, backfill_day=day)
    rebuilt = rows(sessions_from(spark, inputs, day - dt.timedelta(days=2), day + dt.timedelta(days=2), day, day))
    assert rows(after) == sorted([r for r in before if r[-1] != day] + rebuilt, key=repr)


def test_backfill_replaces_a_range_of_days(spark, inputs):
    raw, clauses = inputs
    lo, hi = dt.date(2024, 1, 18), dt.date(2024, 1, 21)
    target = new_table_path(spark, "sessions")
    before = rows(build.build_session_table(spark, raw, clauses, target, RUN))
    after = rows(build.refresh_session_table(spark, raw, clauses, target, RUN, backfill_day=lo, backfill_until=hi))
    rebuilt = rows(sessions_from(spark, inputs, lo - dt.timedelta(days=2), hi + dt.timedelta(days=2), lo, hi))
    assert rebuilt
    assert after == sorted([r for r in before if not lo <= r[-1] <= hi] + rebuilt, key=repr)
    again = build.refresh_session_table(spark, raw, clauses, target, RUN, backfill_day=lo, backfill_until=hi)
    assert rows(again) == after


def test_backfill_range_must_not_end_before_it_starts(spark, inputs):
    raw, clauses = inputs
    target = new_table_path(spark, "sessions")
    with pytest.raises(ValueError):
        build.refresh_session_table(
            spark, raw, clauses, target, RUN, backfill_day=dt.date(2024, 1, 21), backfill_until=dt.date(2024, 1, 18)
        )


def test_restart_after_stop_equals_one_run(spark, inputs):
    raw, clauses = inputs
    one = new_table_path(spark, "sessions")
    build.build_session_table(spark, raw, clauses, one, SETUP)
    expected = rows(build.refresh_session_table(spark, raw, clauses, one, RUN))

    stopped = new_table_path(spark, "sessions")
    build.build_session_table(spark, raw, clauses, stopped, SETUP)
    real = build.replace_partitions

    class Stop(Exception):
        pass

    def write_newest_two_then_stop(spark_, df, path, column, days=None, cluster_by=None):
        part = sorted(days)[-2:]
        real(spark_, df.where(F.col(column).isin(part)), path, column, part, cluster_by)
        raise Stop()

    build.replace_partitions = write_newest_two_then_stop
    try:
        with pytest.raises(Stop):
            build.refresh_session_table(spark, raw, clauses, stopped, RUN)
    finally:
        build.replace_partitions = real
    assert rows(build.refresh_session_table(spark, raw, clauses, stopped, RUN)) == expected


def test_missing_target_means_full_build(spark, inputs):
    raw, clauses = inputs
    a = build.refresh_session_table(spark, raw, clauses, new_table_path(spark, "s"), RUN)
    b = build.build_session_table(spark, raw, clauses, new_table_path(spark, "s"), RUN)
    assert rows(a) == rows(b)


def test_day_by_day_replay_matches_full_build(spark, inputs):
    raw, clauses = inputs
    target = new_table_path(spark, "replay")
    replayed = build.replay_session_table(spark, raw, clauses, target, dt.date(2024, 1, 9), RUN)
    full = build.build_session_table(spark, raw, clauses, new_table_path(spark, "s"), dt.date(2024, 2, 4))
    # Sessions with a row more than a day after their start day in a later shard follow the run rules.
    from webtrail.operators.staging import staged_events
    from webtrail.functions.timeutil import utc_date
    events = staged_events(raw, as_of=RUN)
    firsts = events.groupBy("fpc_id", "session_id").agg(
        utc_date(F.min("event_timestamp")).alias("d"),
        F.max(F.to_date("table_suffix", "yyyyMMdd")).alias("last_shard"),
    )
    exempt = {
        (r.fpc_id, r.session_id)
        for r in firsts.where(F.datediff("last_shard", "d") > 1).collect()
    }

    def keep(df):
        return [r for r in rows(df) if r[1] is not None and (r[0], r[1]) not in exempt]

    assert keep(replayed) == keep(full)


def test_merged_session_parts_equal_sessions_of_events(spark, inputs):
    raw, clauses = inputs
    last = dt.date(2024, 1, 14)
    with RunScratch(spark) as scratch:
        parts = build.session_parts(spark, raw, clauses, last, scratch)
        merged = build.build_session_table(spark, raw, clauses, new_table_path(spark, "s"), last, parts=parts)
    assert rows(merged) == rows(build.build_session_table(spark, raw, clauses, new_table_path(spark, "s"), last))


def test_successive_runs_read_the_events_once(spark, small_dir, inputs, monkeypatch):
    raw, clauses = inputs
    reads, real = [], build.stage_events
    monkeypatch.setattr(build, "stage_events", lambda events: reads.append(1) or real(events))
    build.replay_session_table(spark, raw, clauses, new_table_path(spark, "replay"), "2024-01-09", "2024-01-11")
    assert len(reads) == 1
    jobs.customer_profile_history(spark, small_dir, ["2024-01-09", "2024-01-11"])
    assert len(reads) == 2


def test_channel_report_incremental_equals_full_build(spark, inputs):
    raw, clauses = inputs
    sessions_path = new_table_path(spark, "sessions")
    sessions = build.build_session_table(spark, raw, clauses, sessions_path, SETUP)
    report_path = new_table_path(spark, "report")
    build.build_channel_report(spark, sessions, report_path)
    refreshed = build.refresh_session_table(spark, raw, clauses, sessions_path, RUN)
    report = build.refresh_channel_report(spark, refreshed, report_path)
    full = build.build_channel_report(spark, refreshed, new_table_path(spark, "report"))
    assert rows(report) == rows(full)


def test_channel_report_rerun_after_stop_covers_the_stopped_days(spark, inputs):
    raw, clauses = inputs
    sessions_path = new_table_path(spark, "sessions")
    sessions = build.build_session_table(spark, raw, clauses, sessions_path, SETUP)
    report_path = new_table_path(spark, "report")
    build.build_channel_report(spark, sessions, report_path)
    refreshed = build.refresh_session_table(spark, raw, clauses, sessions_path, RUN)
    real = build.replace_partitions

    class Stop(Exception):
        pass

    def write_newest_day_then_stop(spark_, df, path, column, days=None, cluster_by=None):
        part = sorted(days)[-1:]
        real(spark_, df.where(F.col(column).isin(part)), path, column, part, cluster_by)
        raise Stop()

    build.replace_partitions = write_newest_day_then_stop
    try:
        with pytest.raises(Stop):
            build.refresh_channel_report(spark, refreshed, report_path)
    finally:
        build.replace_partitions = real
    report = rows(build.refresh_channel_report(spark, refreshed, report_path))
    full = rows(build.build_channel_report(spark, refreshed, new_table_path(spark, "report")))
    assert report == full


def test_channel_report_backfill_equals_full_build(spark, inputs):
    raw, clauses = inputs
    day = dt.date(2024, 1, 20)
    sessions_path = new_table_path(spark, "sessions")
    sessions = build.build_session_table(spark, raw, clauses, sessions_path, RUN)
    report_path = new_table_path(spark, "report")
    before = rows(build.build_channel_report(spark, sessions, report_path))
    backfilled = build.refresh_session_table(spark, raw, clauses, sessions_path, RUN, backfill_day=day)
    report = rows(build.refresh_channel_report(spark, backfilled, report_path, backfill_day=day))
    full = rows(build.build_channel_report(spark, backfilled, new_table_path(spark, "report")))
    assert report == full
    assert [r for r in report if r[0] != day] == [r for r in before if r[0] != day]


def test_channel_report_range_backfill_equals_full_build(spark, inputs):
    raw, clauses = inputs
    lo, hi = dt.date(2024, 1, 18), dt.date(2024, 1, 21)
    sessions_path = new_table_path(spark, "sessions")
    sessions = build.build_session_table(spark, raw, clauses, sessions_path, RUN)
    report_path = new_table_path(spark, "report")
    before = rows(build.build_channel_report(spark, sessions, report_path))
    backfilled = build.refresh_session_table(
        spark, raw, clauses, sessions_path, RUN, backfill_day=lo, backfill_until=hi
    )
    report = rows(
        build.refresh_channel_report(spark, backfilled, report_path, backfill_day=lo, backfill_until=hi)
    )
    full = rows(build.build_channel_report(spark, backfilled, new_table_path(spark, "report")))
    assert report == full
    assert [r for r in report if not lo <= r[0] <= hi] == [r for r in before if not lo <= r[0] <= hi]


def test_rerun_of_an_older_day_changes_nothing(spark, tmp_path):
    """A session over midnight keeps its purchase when yesterday's run is repeated."""
    rows = [
        event("2024-01-05 22:50:00", "page_view", device="d1", session=1, suffix="20240105"),
        event("2024-01-05 23:10:00", "purchase", device="d1", session=1, suffix="20240106"),
        event("2024-01-05 12:00:00", "page_view", device="d2", session=None, suffix="20240105"),
    ]
    raw, target = frame(spark, rows), str(tmp_path / "sessions")
    for as_of in ("2024-01-06", "2024-01-07"):
        before = build.refresh_session_table(spark, raw, [], target, as_of).collect()
    for as_of in ("2024-01-06", "2024-01-07"):
        after = build.refresh_session_table(spark, raw, [], target, as_of).collect()
        assert sorted(map(str, after)) == sorted(map(str, before))
