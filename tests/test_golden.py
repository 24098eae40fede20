"""A small hand-worked journey through every table: sessions, identity,
customer profile and the daily channel report (all rows are made up)."""

import datetime as dt

import pytest

from events import event, frame, micros
from webtrail.functions.channels import load_channel_rules
from webtrail.operators.customers import customer_profile
from webtrail.operators.identity import device_owner, identity_edges, identity_graph, stitch_sessions
from webtrail.operators.reports import channel_daily
from webtrail.operators.sessions import build_sessions, session_inputs
from webtrail.operators.staging import staged_events
from webtrail.sources.shards import read_channel_rules

AS_OF = dt.date(2024, 3, 10)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


@pytest.fixture(scope="module")
def journey(spark, small_dir):
    rows = [
        event("2024-03-01 10:00", "page_view", params={"source": "pay", "medium": "referral",
              "ignore_referrer": 1, "engagement_time_msec": 5000}),
        event("2024-03-01 10:01", "page_view", login="A", params={"source": "Google", "medium": "CPC",
              "campaign": "Spring", "gclid": "g1", "session_engaged": "1", "engagement_time_msec": 12000}),
        event("2024-03-01 10:02", "view_item", login="B", params={"gclid": "g2"},
              items=[("i1", "shoes"), ("i9", "hats")]),
        event("2024-03-01 10:03", "purchase", login="A", transaction=("t1", 20.0)),
        event("2024-03-01 10:04", "purchase", transaction=("t1", 20.0)),
        event("2024-03-01 10:05", "page_view", login="C", params={"traffic_type": "internal"}),
        event("2024-03-09 09:00", "page_view", session=2, params={"engagement_time_msec": 4000}),
        event("2024-03-09 09:01", "view_item", session=2, items=[("i2", "bags")]),
        event("2024-03-09 09:02", "view_item", session=2, items=[("i1", "shoes")]),
        event("2024-03-09 12:00", "page_view", device="d2", session=3),
    ]
    clauses = load_channel_rules(read_channel_rules(spark, small_dir))
    staged = staged_events(frame(spark, rows), as_of=AS_OF)
    sessions = build_sessions(session_inputs(staged), clauses)
    identity = identity_graph(sessions)
    stitched = stitch_sessions(sessions, device_owner(identity_edges(identity)))
    return {
        "sessions": {r.session_id: r for r in sessions.collect()},
        "identity": identity.collect(),
        "profile": customer_profile(stitched, AS_OF).collect(),
        "daily": sorted(channel_daily(sessions).collect(), key=lambda r: r.date),
    }


def test_sessions(journey):
    s = journey["sessions"]
    assert set(s) == {"d1.1", "d1.2", "d2.3"}
    one = s["d1.1"]
    assert [(e.timestamp, e.id) for e in one.customer_id] == [
        (ts("2024-03-01 10:03"), "A"), (ts("2024-03-01 10:02"), "B")]
    assert [(e.timestamp, e.id) for e in one.gclid] == [(ts("2024-03-01 10:01"), "g1")]
    assert [(e.timestamp, e.id) for e in one.transaction_id] == [(ts("2024-03-01 10:04"), "t1")]
    assert (one.session_engaged, one.session_engagement_time) == (1, 12.0)
    assert (one.session_source, one.session_medium, one.session_campaign) == ("google", "cpc", "spring")
    assert one.session_channel_grouping == "search_paid"
    assert (one.transactions, one.transaction_value) == (2, 40.0)
    assert [tuple(e) for e in one.item_interactions] == [
        (micros("2024-03-01 10:02"), "view_item", "i1", "shoes")]
    two = s["d1.2"]
    assert (two.customer_id, two.gclid, two.transaction_id) == (None, None, None)
    assert (two.session_engaged, two.session_engagement_time) == (0, 4.0)
    assert two.session_channel_grouping == "direct"
    assert (two.transactions, two.transaction_value) == (0, None)
    assert [e.item_id for e in two.item_interactions] == ["i1", "i2"]
    three = s["d2.3"]
    assert (three.session_engagement_time, three.item_interactions) == (None, None)
    assert three.session_date == dt.date(2024, 3, 9)


def test_identity(journey):
    (row,) = journey["identity"]
    assert row.customer_id == "A"
    assert row.last_session_at == ts("2024-03-01 10:00")
    assert [(e.timestamp, e.id) for e in row.fpc_id] == [(ts("2024-03-01 10:00"), "d1")]
    assert [e.id for e in row.gclid] == ["g1"]
    assert [e.id for e in row.transaction_id] == ["t1"]


def test_profile(journey):
    (p,) = journey["profile"]
    assert p.customer_id == "A"
    assert (p.sessions, p.sessions_1d_7d, p.sessions_7d_30d, p.sessions_30d_90d) == (2, 1, 1, 0)
    assert (p.sessions_engaged, p.engagement_time_avg) == (1, 16.0)
    assert (p.total_transactions, p.total_transaction_value) == (2, 40.0)
    assert (p.devices, p.channels) == (0, 2)
    assert (p.days_since_last_session, p.days_since_last_transaction) == (1, 9)
    assert (p.channel_grouping_first, p.channel_grouping_last) == ("search_paid", "direct")
    assert p.user_channel_grouping == "direct"
    assert (p.last_viewed_items, p.most_viewed_items, p.most_viewed_categories) == ("i1|i2", "i1|i2", "shoes|bags")
    assert p.first_session_at == ts("2024-03-01 10:00")
    assert p.device_most_freq is None


def test_daily_channels(journey):
    first, second = journey["daily"]
    assert (first.date, first.session_source, first.session_medium, first.session_channel_grouping) == (
        dt.date(2024, 3, 1), "google", "cpc", "search_paid")
    assert (first.users, first.sessions, first.sessions_engaged_10s, first.sessions_engaged_30s) == (1, 1, 1, 0)
    assert (first.transactions, first.total_transaction_value) == (2, 40.0)
    assert (second.session_source, second.session_medium, second.session_channel_grouping) == (None, None, "direct")
    assert (second.users, second.sessions, second.total_transaction_value) == (2, 2, None)
