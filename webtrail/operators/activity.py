"""How many devices are active, and whether they come back.

Active devices are counted from one summary per day, a sketch of the devices seen on it.
Sketches merge without counting a device twice, so the summaries answer any span of days
after the events are gone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.functions.timeutil import iso_week_monday, utc_date

#: Size (log2 of registers) of a day's sketch: merged sketches have a standard error of
#: 1.04 / sqrt(2^15) = 0.6 %, and take 32 KB. Small counts come out exact.
DEVICE_DAYS_LG_K = 15
ROLLING_DAYS = (1, 7, 28)


def device_days(staged: DataFrame) -> DataFrame:
    """One summary per UTC day with events: date, devices (sketch)."""
    return staged.groupBy(utc_date(F.col("event_timestamp")).alias("date")).agg(
        F.hll_sketch_agg("fpc_id", DEVICE_DAYS_LG_K).alias("devices")
    )


def merge_device_days(kept: DataFrame, new: DataFrame) -> DataFrame:
    """Kept and new summaries as one per day; those of days with nothing new stay as they are."""
    merged = F.when(F.count(F.lit(1)) == 1, F.max("devices")).otherwise(F.hll_union_agg("devices"))
    return kept.select("date", "devices").unionByName(new).groupBy("date").agg(merged.alias("devices"))


def devices_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated number of devices active on any day from `first` to `last`, as one row."""
    days = summaries.where(F.col("date").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("devices")), F.lit(0)).alias("active_devices"))


def rolling_active_devices(summaries: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS) -> DataFrame:
    """Estimated active devices of the last `window_days` days, for every day from the first to the last.

    A day's summary is handed to the windows it belongs to and merged there; a window that
    starts before the first day counts the days there are.
    """
    lengths = F.explode(F.array(*[F.lit(n) for n in window_days])).alias("window_days")
    ends = F.explode(F.sequence("date", F.date_add("date", F.col("window_days") - 1))).alias("date")
    merged = (
        summaries.select("date", "devices", lengths)
        .select("window_days", "devices", ends)
        .groupBy("date", "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("active_devices"))
    )
    span = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("date")).select("date", lengths)
    return days.join(merged, ["date", "window_days"], "left").fillna(0, ["active_devices"])


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Per week and channel of a device's first session: how many devices are active in later weeks.

    Weeks start on Monday. The first session is the earliest, of several the one with the
    smallest id (NULL first). Every cohort has a row per week up to the newest one.
    """
    known = sessions.where(F.col("fpc_id").isNotNull())
    start = F.struct("session_start_at", "session_id", F.col("user_channel_grouping").alias("channel"), "week")
    weeks = known.withColumn("week", iso_week_monday(F.col("session_date"))).groupBy("fpc_id", "week").agg(
        F.min(start).alias("first")
    )
    devices = weeks.groupBy("fpc_id").agg(F.min("first").alias("first"), F.collect_list("week").alias("weeks"))
    since = lambda week, cohort: F.floor(F.datediff(week, cohort) / 7).cast("int")
    active = (
        devices.select(F.col("first.week").alias("cohort_week"), "first.channel", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "channel", since(F.col("week"), F.col("cohort_week")).alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    newest = known.agg(F.max("session_date").alias("day")).first()["day"]
    # One entry per week of a cohort, so these maps stay small.
    cohorts = active.groupBy("cohort_week", "channel").agg(
        F.map_from_entries(F.collect_list(F.struct("weeks_since", "active"))).alias("by_week")
    )
    last = since(F.lit(newest).cast("date"), F.col("cohort_week"))
    return cohorts.select(
        "cohort_week", "channel", "by_week", F.explode(F.sequence(F.lit(0), last)).alias("weeks_since")
    ).select(
        "cohort_week", "channel", "weeks_since",
        F.col("by_week")[0].alias("devices"),
        F.coalesce(F.col("by_week")[F.col("weeks_since")], F.lit(0)).alias("active"),
    ).withColumn("retention", F.col("active") / F.col("devices"))
