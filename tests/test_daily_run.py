"""The daily run over all four kept tables: repeats, stops after every step, odd inputs."""

import datetime as dt

import pytest

from events import event, frame
from webtrail.plans import build
from webtrail.sources.tables import read_table, table_exists

STEPS = ["refresh_session_table", "refresh_channel_report", "refresh_identity", "refresh_profile", "finish_run"]


def contents(spark, tables):
    return {name: sorted(map(str, read_table(spark, path).collect())) for name, path in vars(tables).items()}


@pytest.fixture
def tables(tmp_path):
    return build.KeptTables(*(str(tmp_path / name) for name in ("sessions", "report", "identity", "profile")))


@pytest.fixture(scope="module")
def raw(spark):
    return frame(spark, [
        event("2024-01-05 12:00", "page_view", login="A"),
        event("2024-01-06 12:00", "page_view", device="d2", session=2, login="B"),
        event("2024-01-06 22:50", "page_view", session=3),
        event("2024-01-06 23:10", "purchase", session=3, transaction=("t1", 5.0)),
        event("2024-01-07 10:00", "page_view", device="d2", session=4, login="C"),
    ]).cache()


def test_a_run_that_is_repeated_changes_nothing(spark, raw, tables):
    for day in ("2024-01-07", "2024-01-08"):
        profile = build.refresh_all(spark, raw, [], tables, day)
    before = contents(spark, tables)
    assert {r.customer_id: r.days_since_last_session for r in profile.collect()} == {"A": 2, "C": 1}
    for day in ("2024-01-07", "2024-01-08"):
        build.refresh_all(spark, raw, [], tables, day)
        assert contents(spark, tables) == before


@pytest.mark.parametrize("step", STEPS)
def test_the_next_run_completes_a_stopped_one(spark, raw, tables, monkeypatch, tmp_path, step):
    build.refresh_all(spark, raw, [], tables, "2024-01-07")
    before = contents(spark, tables)
    real = getattr(build, step)

    def stop(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(build, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            build.refresh_all(spark, raw, [], tables, "2024-01-08")
    during = contents(spark, tables)
    build.refresh_all(spark, raw, [], tables, "2024-01-08")
    after = contents(spark, tables)
    assert all(during[name] in (before[name], after[name]) for name in ("identity", "profile"))
    fresh = build.KeptTables(*(str(tmp_path / f"fresh-{name}") for name in vars(tables)))
    for day in ("2024-01-07", "2024-01-08"):
        build.refresh_all(spark, raw, [], fresh, day)
    assert after == contents(spark, fresh)


def test_a_customer_table_that_fails_its_checks_stops_the_run(spark, raw, tables, monkeypatch):
    twice = lambda sessions: build_graph(sessions).unionByName(build_graph(sessions))
    build_graph = build.identity_graph
    monkeypatch.setattr(build, "identity_graph", twice)
    with pytest.raises(ValueError, match="unique"):
        build.refresh_all(spark, raw, [], tables, dt.date(2024, 1, 7))
    assert not table_exists(spark, tables.identity) and not table_exists(spark, tables.profile)
