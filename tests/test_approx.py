"""Estimated reports stay within their stated error against exact answers."""

import collections

from pyspark.sql import functions as F
from webtrail.plans import jobs


def test_heavy_hitters(spark, odd_dir):
    staged = jobs.staged(spark, odd_dir)
    views = collections.Counter(
        r.item_id for r in staged.where(F.col("event_name") == "view_item")
        .select(F.explode("items.item_id").alias("item_id")).collect() if r.item_id is not None)
    total = sum(views.values())
    got = {r.item_id: r.est_views for r in jobs.top_viewed_items_approx(spark, odd_dir).collect()}
    for item, n in views.items():
        if n >= 0.01 * total:
            assert item in got
        if n < 0.009 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - views[item]) <= 0.001 * total
