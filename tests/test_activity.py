"""Active devices from kept daily summaries, and unusual days of a channel."""

import datetime as dt

import pytest

from webtrail.operators import activity, reports
from webtrail.plans import build

DAY = 86_400_000_000
FIRST = dt.date(2024, 3, 1)
START = (FIRST - dt.date(1970, 1, 1)).days * DAY


def events(spark, seen):
    """Made-up events: (day from 0, device)."""
    return spark.createDataFrame([(d, START + n * DAY + 5) for n, d in seen], "fpc_id string, event_timestamp long")


def test_summaries_grow_day_by_day_and_answer_any_span(spark, tmp_path):
    target = str(tmp_path / "days")
    seen = [(n, f"d{k}") for n in (0, 1, 2, 5, 40) for k in range(n * 300, n * 300 + 3000)] + [(3, None)]
    build.add_device_days(spark, events(spark, [s for s in seen if s[0] < 3]), target)
    before = {r.date: bytes(r.devices) for r in build.read_table(spark, target).collect()}
    late = [s for s in seen if s[0] > 2] + [(2, "late")]
    for _ in range(2):  # adding the same events again changes no count
        kept = build.add_device_days(spark, events(spark, late), target)
        after = {r.date: bytes(r.devices) for r in kept.collect()}
        assert all(after[FIRST + dt.timedelta(days=n)] == before[FIRST + dt.timedelta(days=n)] for n in (0, 1))
        rows = activity.rolling_active_devices(kept).collect()
        assert len(rows) == 41 * 3 == len({(r.date, r.window_days) for r in rows})
        for r in rows:
            last = (r.date - FIRST).days
            exact = len({d for n, d in [*seen, *late] if d and last - r.window_days < n <= last})
            assert abs(r.active_devices - exact) <= max(1, 0.03 * exact)
    span = activity.devices_between(kept, FIRST + dt.timedelta(days=1), FIRST + dt.timedelta(days=5)).first()
    assert span.active_devices == pytest.approx(4201, rel=0.03)
    assert activity.devices_between(kept, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first().active_devices == 0


def test_no_events_give_no_days(spark, tmp_path):
    kept = build.add_device_days(spark, events(spark, []), str(tmp_path / "days"))
    assert activity.rolling_active_devices(kept).count() == 0


def unusual(spark, sessions):
    """Made-up report: per channel, its sessions on successive days (None: no row)."""
    rows = [(FIRST + dt.timedelta(days=n), c, k) for c, days in sessions.items() for n, k in enumerate(days) if k is not None]
    report = spark.createDataFrame(rows, "date date, session_channel_grouping string, sessions long")
    return {(r.session_channel_grouping, (r.date - FIRST).days): r for r in reports.unusual_channel_days(report).collect()}


def test_a_stopped_campaign_stands_out_and_a_steady_channel_does_not(spark):
    paid = [100 + n % 7 * 10 + n % 3 for n in range(36)]
    paid[17] = None
    found = unusual(spark, {"paid": paid, "steady": [5] * 36, None: [None] * 3 + [4] + [None] * 32})
    assert len(found) == 3 * 34
    assert {key for key, r in found.items() if r.unusual} == {("paid", 17), (None, 3)}
    assert found["paid", 17].sessions == 0 and found["paid", 17].score < -3


def test_a_weekday_seen_once_has_no_expectation(spark):
    found = unusual(spark, {"paid": [9, 1, 50, 9]})
    assert [(r.expected, r.score, r.unusual) for r in found.values()] == [(None, None, False)] * 2
    assert unusual(spark, {"paid": [9, 9]}) == {} == unusual(spark, {})
