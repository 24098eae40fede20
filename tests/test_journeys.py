"""Attribution and removal effects over journeys worked out by hand."""

import datetime as dt

import pytest

from webtrail.operators import journeys
from webtrail.sources.tables import RunScratch

SCHEMA = (
    "customer_id string, session_date date, session_start_at timestamp, session_id string, fpc_id string, "
    "session_channel_grouping string, transactions long, transaction_value double"
)


def stitched(spark, paths):
    """Made-up sessions: per customer, (channel, value of its purchase or None), two a day."""
    rows = []
    for customer, path in paths.items():
        for n, (channel, value) in enumerate(path):
            at = dt.datetime(2024, 3, 1, 8) + dt.timedelta(days=n // 2, hours=n % 2)
            rows.append((customer, at.date(), at, f"s{n}", "d", channel, 0 if value is None else 1, value))
    return spark.createDataFrame(rows, SCHEMA)


def attribution(spark, paths):
    with RunScratch(spark) as scratch:
        rows = journeys.channel_attribution(stitched(spark, paths), scratch).collect()
    return {(r.model, r.channel): (pytest.approx(r.conversions), pytest.approx(r.revenue)) for r in rows}


def test_four_models_side_by_side(spark):
    found = attribution(spark, {
        "A": [("email", None), ("search", None), ("direct", 30.0), ("direct", 10.0)],
        "B": [("direct", 5.0)],
        "C": [("social", None)],
    })
    assert found == {
        ("first", "email"): (2, 40), ("first", "direct"): (1, 5),
        ("last", "direct"): (3, 45),
        ("last_non_direct", "search"): (2, 40), ("last_non_direct", "direct"): (1, 5),
        ("linear", "email"): (1 / 3 + 1 / 4, 12.5), ("linear", "search"): (1 / 3 + 1 / 4, 12.5),
        ("linear", "direct"): (1 / 3 + 2 / 4 + 1, 10 + 5 + 5),
    }


def test_credits_add_up_on_a_very_long_path(spark):
    path = [("abc"[n % 3], 2.0 if n % 5 == 4 else None) for n in range(3000)]
    found = attribution(spark, {"A": path})
    for model in ("first", "last", "last_non_direct", "linear"):
        credits = [v for (m, _), v in found.items() if m == model]
        assert sum(c.expected for c, _ in credits) == pytest.approx(600)
        assert sum(r.expected for _, r in credits) == pytest.approx(1200)


def test_removal_effects_of_known_journeys(spark):
    # start -> a -> b -> conversion; start -> a -> none; start -> b -> none; start -> b -> conversion
    rows = journeys.channel_removal_effects(stitched(spark, {
        "A": [("a", None), ("b", 1.0), ("a", None)], "B": [("b", None)], "C": [("b", 1.0)],
    })).collect()
    # b converts 2 of 3 times; half of the journeys start with b, half with a, which goes on to b half the time.
    whole, without_a = 0.5 * 2 / 3 + 0.5 * 0.5 * 2 / 3, 0.5 * 2 / 3
    effects = {"a": 1 - without_a / whole, "b": 1.0}
    total = sum(effects.values())
    assert {r.channel: r.sessions for r in rows} == {"a": 2, "b": 3}
    for r in rows:
        assert r.removal_effect == pytest.approx(effects[r.channel])
        assert (r.attribution_share, r.conversions) == pytest.approx((effects[r.channel] / total, 2 * effects[r.channel] / total))


def test_without_conversions_nothing_is_credited(spark):
    sessions = {"A": [("a", None), ("b", None)]}
    assert attribution(spark, sessions) == {}
    rows = journeys.channel_removal_effects(stitched(spark, sessions)).collect()
    assert [tuple(r) for r in rows] == [("a", 1, None, None, 0.0), ("b", 1, None, None, 0.0)]
    assert journeys.channel_removal_effects(stitched(spark, {})).count() == 0
