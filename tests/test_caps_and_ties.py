"""Caps of 100 ids / 100 items / 200 sessions / 5 ranked values, tie orders, and
the three-customers-per-device limit, on made-up rows that reach them."""

import datetime as dt


from events import event, frame
from webtrail.functions.idlists import most_frequent
from webtrail.operators.customers import customer_item_history, customer_item_rankings
from webtrail.operators.identity import device_owner
from webtrail.operators.sessions import (
    capped_sessions,
    session_identifier_lists,
    session_inputs,
    session_recent_items,
)
from webtrail.operators.staging import stage_events


def minute(i):
    base = dt.datetime(2024, 1, 10, 8, 0)
    return (base + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M")


def test_login_list_keeps_newest_hundred_distinct(spark):
    rows = [event(minute(i), "page_view", login=f"u{i:03d}") for i in range(150)]
    rows += [event(minute(0), "page_view", login="u149")]  # older sighting of the newest id
    rows += [event(minute(149), "page_view", login="u999")]  # tie on time with u149
    inputs = session_inputs(stage_events(frame(spark, rows)))
    (row,) = session_identifier_lists(inputs).collect()
    ids = [e.id for e in row.customer_id]
    assert len(ids) == 100
    assert ids[:3] == ["u999", "u149", "u148"]  # equal times: larger id first
    assert "u050" not in ids and "u051" in ids
    (capped,) = capped_sessions(inputs).collect()
    assert (capped.login_ids, capped.click_ids, capped.item_events) == (151, 0, 0)


def test_item_list_keeps_newest_hundred_with_repeats(spark):
    rows = [event(minute(i), "view_item", items=[(f"i{i}", "c")]) for i in range(120)]
    rows += [event(minute(119), "add_to_cart", items=[("i119", "c")])]
    rows += [event(minute(119), "view_item", items=[("i119", "c")])]  # repeated row
    rows += [event(minute(119), "view_item", items=[])]  # empty items: NULL id and category
    inputs = session_inputs(stage_events(frame(spark, rows)))
    (row,) = session_recent_items(inputs).collect()
    entries = [(e.event_name, e.item_id) for e in row.item_interactions]
    assert len(entries) == 100
    assert entries[:4] == [("view_item", "i119"), ("view_item", "i119"), ("view_item", None),
                           ("add_to_cart", "i119")]


def test_device_owner_limit(spark):
    t = dt.datetime(2024, 1, 1)
    edges = spark.createDataFrame(
        [("a", "d3", t), ("b", "d3", t + dt.timedelta(hours=1)), ("c", "d3", t),
         ("a", "d4", t), ("b", "d4", t), ("c", "d4", t), ("e", "d4", t),
         ("x", "tie", t), ("y", "tie", t), ("z", None, t)],
        "customer_id string, fpc_id string, last_seen_at timestamp",
    )
    owners = {r.fpc_id: (r.customers, r.owner_customer_id) for r in device_owner(edges).collect()}
    assert owners == {"d3": (3, "b"), "tie": (2, "y")}


def test_history_keeps_newest_two_hundred_sessions(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [
        ("c1", f"s{i:03d}", start + dt.timedelta(hours=i),
         [(int((start + dt.timedelta(hours=i)).timestamp() * 1e6), "view_item", f"i{i % 7}", "k")])
        for i in range(230)
    ]
    rows.append(("c1", "s_none", start, None))
    stitched = spark.createDataFrame(
        rows,
        "customer_id string, session_id string, session_start_at timestamp, "
        "item_interactions array<struct<event_timestamp:bigint,event_name:string,item_id:string,item_category:string>>",
    )
    history = customer_item_history(stitched)
    kept = {r.session_id for r in history.select("session_id").distinct().collect()}
    assert len(kept) == 200 and "s029" not in kept and "s030" in kept
    (rank,) = customer_item_rankings(history).collect()
    assert rank.last_viewed_items == "i5|i4|i3|i2|i1"
    assert rank.most_viewed_items.split("|")[0] in {"i2", "i3", "i4", "i5", "i6", "i0", "i1"}
    assert rank.most_viewed_categories == "k"


def test_most_frequent_counts_null_and_breaks_ties_low(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", "x"), ("b", "y"), ("b", "x"), ("c", None), ("c", "z")],
        "k string, v string",
    )
    got = {r.k: r.m for r in df.groupBy("k").agg(most_frequent("v").alias("m")).collect()}
    assert got == {"a": None, "b": "x", "c": None}
