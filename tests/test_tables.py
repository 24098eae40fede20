"""Replacing whole tables: readers see the old or the new version, never a part."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from events import event, frame
from webtrail.plans import build
from webtrail.sources.tables import current_version, folder_names, new_version, old_versions, read_table, table_exists, write_snapshot

DAY = dt.date(2024, 1, 6)


def test_a_failed_snapshot_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_snapshot(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(spark.range(9).where(F.raise_error(F.lit("stopped")).isNull()), path)
    assert read_table(spark, path).count() == 3
    assert folder_names(spark, str(tmp_path)) == ["numbers"] and old_versions(spark, path) == []


def test_a_snapshot_may_read_the_table_it_replaces(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_snapshot(spark.range(3), path)
    before = read_table(spark, path)
    write_snapshot(before.where("id > 0"), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [1, 2]
    # A reader of the old version is not disturbed.
    (old,) = old_versions(spark, path)
    assert before.count() == spark.read.parquet(old).count() == 3


def test_the_old_version_is_read_until_the_new_one_is_published(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(5).write.parquet(path)  # a plain folder, kept before there were versions
    with new_version(spark, path) as folder:
        spark.range(3).write.parquet(folder)
        assert read_table(spark, path).count() == 5
    assert read_table(spark, path).count() == 3


def test_partitioned_snapshot_writes_one_file_per_small_day(spark, tmp_path):
    path = tmp_path / "days"
    rows = spark.range(400).select("id", F.date_add(F.lit(DAY), (F.col("id") % 4).cast("int")).alias("day"))
    write_snapshot(rows.repartition(8), str(path), "day", ["id"])
    assert read_table(spark, str(path)).count() == 400
    current = Path(current_version(spark, str(path)))
    assert [len(list(folder.glob("*.parquet"))) for folder in current.glob("day=*")] == [1] * 4


def test_a_first_session_run_that_stops_is_started_afresh(spark, tmp_path, monkeypatch):
    raw = frame(spark, [
        event("2024-01-05 12:00", "page_view", session=None, suffix="20240105"),
        event("2024-01-05 13:00", "page_view", session=1, suffix="20240105"),
    ])
    target = str(tmp_path / "sessions")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(build, "finish_run", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            build.refresh_session_table(spark, raw, [], target, DAY)
    assert not table_exists(spark, target)
    for _ in range(2):
        assert build.refresh_session_table(spark, raw, [], target, DAY).count() == 2


def test_identity_and_profile_are_refreshed_in_place(spark, tmp_path):
    identity_path, profile_path = str(tmp_path / "identity"), str(tmp_path / "profile")
    rows = [event("2024-01-05 12:00", "page_view", login="A")]
    for extra in ([], [event("2024-01-05 13:00", "page_view", device="d2", session=2, login="B")]):
        rows += extra
        sessions = build.sessions_from_events(spark, frame(spark, rows), [], "2024-01-01", DAY)
        identity = build.refresh_identity(spark, sessions, identity_path)
        build.refresh_profile(spark, sessions, identity, profile_path, DAY)
    assert {r.customer_id for r in read_table(spark, profile_path).collect()} == {"A", "B"}
