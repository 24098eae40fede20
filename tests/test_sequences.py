"""Shared orders of steps, against a count of all of them."""

import random
from itertools import product

import pytest

from webtrail.operators.sequences import frequent_event_sequences, session_trails
from webtrail.sources.tables import RunScratch

SCHEMA = "session_id string, event_timestamp long, event_name string"


def found(spark, rows, percent):
    with RunScratch(spark) as scratch:
        table = frequent_event_sequences(spark.createDataFrame(rows, SCHEMA), scratch, percent).collect()
    assert len({tuple(r.sequence) for r in table}) == len(table)
    return {tuple(r.sequence): (r.sessions, r.then_purchase) for r in table}


def end(events, sequence):
    """The earliest time at which the sequence is complete, None if it never is."""
    at = -1
    for name in sequence:
        at = min((t for t, n in events if n == name and t > at), default=None)
        if at is None:
            return None
    return at


def expected(rows, percent):
    """Counts every order of up to six names in every session."""
    sessions = {}
    for session, at, name in rows:
        if session is not None:
            sessions.setdefault(session, set()).add((at, name))
    names = {n for _, _, n in rows if n is not None}
    result = {}
    for length in range(2, 7):
        for sequence in product(names, repeat=length):
            if length > 2 and (sequence[:-1] not in result or sequence[1:] not in result):
                continue
            ends = [(events, end(events, sequence)) for events in sessions.values()]
            ends = [(events, at) for events, at in ends if at is not None]
            if ends and 100 * len(ends) >= percent * len(sessions):
                result[sequence] = (len(ends), sum(any(n == "purchase" and t > at for t, n in e) for e, at in ends))
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_count_of_all_orders(spark, seed):
    # Made-up sessions over several hours, with events at the same time, repeated rows and rows without keys.
    rng = random.Random(seed)
    rows = [
        (f"s{s}", rng.randrange(8) * 1_500_000_000, rng.choice(["view", "cart", "scroll", "purchase"]))
        for s in range(40) for _ in range(rng.randrange(1, 7))
    ]
    rows += rows[:20] + [(None, 5, "view"), ("s1", 7, None)]
    assert found(spark, rows, 15) == expected(rows, 15)


def test_a_share_is_reached_exactly(spark):
    # 7 of 140 made-up sessions are 5 %, 6 are not.
    rows = [(f"s{s}", t, n) for s in range(7) for t, n in enumerate("ab")]
    rows += [(f"t{s}", t, n) for s in range(6) for t, n in enumerate("ca")]
    rows += [(f"u{s}", 0, "x") for s in range(127)]
    assert found(spark, rows, 5) == {("a", "b"): (7, 0)}


def test_without_events_there_are_none(spark):
    assert found(spark, [], 5) == {}


def test_sessions_that_did_the_same_are_kept_once(spark):
    # Made-up sessions: 50 with the same two moments, at different times; one with a third an hour later.
    rows = [(f"s{s}", s + 10 * t, n) for s in range(50) for t, n in ((0, "view"), (0, "cart"), (1, "view"))]
    rows += [("long", at, "view") for at in (0, 1, 4_000_000_000)]
    letters = spark.createDataFrame([("view", "v"), ("cart", "c")], "event_name string, letter string")
    trails = session_trails(spark.createDataFrame(rows, SCHEMA), letters).collect()
    assert {r.rest: r.sessions for r in trails} == {" cv v": 50, " v v v": 1}
