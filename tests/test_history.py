"""Periods of validity from successive snapshots, and scores learned from an earlier one."""

import datetime as dt

import pytest

from webtrail.operators import propensity
from webtrail.operators.history import TRACKED
from webtrail.plans import build

SCHEMA = "customer_id string, " + ", ".join(f"{c} {'long' if 's' == c[-1] or 'sub' in c else 'string'}" for c in TRACKED)
DAYS = [dt.date(2024, 1, n) for n in (1, 8, 15, 22)]


def merge(spark, target, day, devices):
    """Merge a made-up profile in which only the last device differs."""
    rows = [(customer, None, "direct", device, None, 0) for customer, device in devices.items()]
    return build.merge_profile_history(spark, spark.createDataFrame(rows, SCHEMA), target, day)


def periods(history):
    return sorted((r.customer_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.device_last) for r in history.collect())


def test_periods_end_and_start_with_the_values(spark, tmp_path):
    target = str(tmp_path / "history")
    merge(spark, target, DAYS[0], {"A": "phone", "B": None, "C": "tv"})
    merge(spark, target, DAYS[1], {"A": "phone", "B": None})
    merge(spark, target, DAYS[2], {"A": "desktop", "B": "phone", "C": "tv"})
    expected = [
        ("A", 1, 15, "phone"), ("A", 15, None, "desktop"), ("B", 1, 15, None), ("B", 15, None, "phone"),
        ("C", 1, 8, "tv"), ("C", 15, None, "tv"),
    ]
    for _ in range(2):  # merging the newest day again changes nothing
        assert periods(merge(spark, target, DAYS[2], {"A": "desktop", "B": "phone", "C": "tv"})) == expected
    # A corrected profile of the same day replaces the first one.
    corrected = merge(spark, target, DAYS[2], {"A": "phone", "B": "phone"})
    assert periods(corrected) == [("A", 1, None, "phone"), ("B", 1, 15, None), ("B", 15, None, "phone"), ("C", 1, 8, "tv")]
    with pytest.raises(ValueError, match="already holds"):
        merge(spark, target, DAYS[1], {})


def profile(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, " + ", ".join(f"{name} long" for name in propensity.BANDS))


def test_scores_rank_likely_buyers_first_and_are_the_same_again(spark):
    # Made-up customers: recent ones buy more often.
    earlier = profile(spark, [(f"c{n}", n % 20, None, 1 + n % 7, 1) for n in range(400)])
    bought = spark.createDataFrame([(f"c{n}",) for n in range(400) if n % 20 < 4 and n % 3], "customer_id string")
    now = profile(spark, [("recent", 1, 1, 5, 2), ("old", 19, None, 5, 2), ("unknown", None, None, None, None)])
    runs = [{r.customer_id: r.score for r in propensity.score_customers(now, earlier.repartition(n), bought).collect()} for n in (1, 5)]
    assert runs[0] == runs[1] and all(0 < s < 1 for s in runs[0].values())
    assert runs[0]["recent"] > 0.4 > 0.1 > runs[0]["old"]


def test_scores_without_both_outcomes_are_the_share(spark):
    some = profile(spark, [("a", 1, 1, 1, 1), ("b", 2, 2, 2, 2)])
    scores = lambda earlier, bought: {r.score for r in propensity.score_customers(some, earlier, bought).collect()}
    everybody = some.select("customer_id")
    assert scores(some, everybody) == {1.0}
    assert scores(some, everybody.limit(0)) == {0.0}
    assert scores(some.limit(0), everybody) == {0.0}
