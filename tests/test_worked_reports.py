"""Reports over three made-up sessions, with every expected row worked out by hand."""

import datetime as dt

import pytest

from events import event, frame
from webtrail.operators import identity as ids
from webtrail.operators import reports
from webtrail.operators.sessions import build_sessions, session_inputs
from webtrail.operators.staging import staged_events


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def staged(spark):
    return staged_events(frame(spark, [
        event("2024-03-01 10:00", "page_view", login="A", params={"gclid": "g1"}),
        event("2024-03-01 12:30", "purchase", transaction=("t1", 20.0), items=[("i1", "shoes", 2)]),
        event("2024-03-01 13:00", "purchase", transaction=("t1", 20.0)),
        event("2024-03-02 09:00", "page_view", device="d2", session=2, login="A", params={"gclid": "g2"}),
        event("2024-03-02 09:01", "view_item", device="d2", session=2, items=[("i1", "shoes"), ("i9", "hats")]),
        event("2024-03-03 08:00", "page_view", device="d2", session=3, login="B", params={"gclid": "g1"}),
        event("2024-03-03 08:01", "add_to_cart", device="d2", session=3, items=[("i1", "shoes")]),
    ]), as_of=dt.date(2024, 3, 5))


@pytest.fixture(scope="module")
def identity(staged):
    return ids.identity_graph(build_sessions(session_inputs(staged), []))


def test_a_click_is_paired_with_later_orders_only(identity):
    pairs = ids.ad_click_conversions(identity).select("customer_id", "gclid", "transaction_id", "hours_between")
    assert rows(pairs) == [("A", "g1", "t1", 3.0)]


def test_customers_on_several_devices(identity):
    assert rows(ids.cross_device_customers(ids.identity_edges(identity))) == [("A", 2, 1)]


def test_shared_ids_resolve_to_the_latest_customer(identity):
    owners = ids.device_owner(ids.identity_edges(identity))
    assert rows(ids.customer_lookup_by_device(identity, owners)) == [
        ("device", "d1", "A", 1), ("device", "d2", "B", 2), ("gclid", "g1", "B", 2), ("gclid", "g2", "A", 1),
    ]


def test_item_interactions(staged):
    day = lambda n: dt.date(2024, 3, n)
    assert rows(reports.item_interactions_daily(staged)) == [
        (day(1), "i1", 0, 0, 2, 1), (day(2), "i1", 1, 0, 0, 1), (day(2), "i9", 1, 0, 0, 1), (day(3), "i1", 0, 1, 0, 1),
    ]


def test_an_order_logged_twice_is_one_transaction(staged):
    assert rows(reports.purchase_transactions(staged)) == [("t1", dt.datetime(2024, 3, 1, 12, 30), 2, 20.0, 1)]
