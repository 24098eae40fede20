"""Periods of validity: the history of a table that every run replaces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Profile columns whose changes are kept.
TRACKED = ["user_channel_grouping", "channel_grouping_last", "device_last", "newsletter_subscription", "total_transactions"]


def merge_snapshot(history: DataFrame | None, snapshot: DataFrame, day: dt.date, key: str, tracked: list[str]) -> DataFrame:
    """The history after the snapshot of the run day `day`: key, valid_from, valid_to and the tracked values.

    A row whose values have changed, or whose key is gone, ends at `day`; new keys and new
    values start there. Two NULLs are equal. `valid_to` is NULL while a row holds.
    What an earlier merge of the same day did is undone first, so merging a day again
    changes nothing, and a corrected snapshot replaces the first one. `day` must not be
    older than the newest merged day.
    """
    columns = [key, "valid_from", "valid_to", *tracked]
    fresh = snapshot.select(key, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *tracked)
    if history is None:
        return fresh
    before = history.where(F.col("valid_from") < F.lit(day))
    ended = before.where(F.col("valid_to") < F.lit(day))
    held = before.where(F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
    same = held[key] == fresh[key]
    for column in tracked:
        same &= held[column].eqNullSafe(fresh[column])
    both = held.select(F.struct(*columns).alias("old"), key, *tracked).join(
        fresh.select(F.struct(*columns).alias("new"), key, *tracked).alias("fresh"), same, "full_outer"
    )
    changed = both.select(
        F.when(F.col("old").isNull(), F.col("new"))
        .otherwise(F.col("old").withField("valid_to", F.when(F.col("new").isNull(), F.lit(day))))
        .alias("row")
    )
    return ended.select(*columns).unionByName(changed.select("row.*"))
