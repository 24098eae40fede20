"""Customer profile from stitched sessions.

Every per-customer measure is a bounded aggregate (min, max, counts, sums,
first/last by struct ordering, a mode whose buffer holds one counter per
distinct value, a set of a small domain), so the whole profile is one
aggregation with one shuffle. Product interest comes from a per-customer item
history capped at 200 sessions; the history is partitioned by customer once
and the three top-5 rankings and their assembly reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtrail.functions.idlists import first_value, last_value, most_frequent
from webtrail.functions.timeutil import as_date, iso_week_monday, utc_wall_time

HISTORY_SESSIONS = 200
RANKED_ITEMS = 5


def _wall(ts: Column) -> Column:
    return utc_wall_time(F.unix_micros(ts))


def _age(as_of: dt.date) -> Column:
    return F.datediff(F.lit(as_date(as_of)), F.col("session_date"))


def milestone_aggs() -> dict[str, Column]:
    bought = F.col("transactions") > 0
    return {
        "user_first_touch_at": _wall(F.min("user_first_touch_at")),
        "first_session_at": _wall(F.min("session_start_at")),
        "last_session_at": _wall(F.max("session_start_at")),
        "last_transaction_at": _wall(F.max(F.when(bought, F.col("session_start_at")))),
    }


def activity_aggs(as_of: dt.date) -> dict[str, Column]:
    age = _age(as_of)
    return {
        "sessions": F.count("session_id"),
        "sessions_1d_7d": F.count_if(age.between(0, 7)),
        "sessions_7d_30d": F.count_if(age.between(8, 30)),
        "sessions_30d_90d": F.count_if(age.between(31, 90)),
    }


def engagement_aggs() -> dict[str, Column]:
    engaged = F.count_if(F.col("session_engaged") == 1)
    return {
        "sessions_engaged": engaged,
        "engagement_time_avg": F.try_divide(F.sum("session_engagement_time"), engaged),
    }


def newsletter_value_aggs() -> dict[str, Column]:
    single = F.col("newsletter_subscription") == 1
    return {
        "newsletter_subscription": F.max("newsletter_subscription"),
        "newsletter_subscription_at": F.max(F.when(single, F.col("session_start_at"))),
        "total_transactions": F.sum("transactions").cast("long"),
        "total_transaction_value": F.coalesce(F.sum("transaction_value"), F.lit(0.0)),
    }


def diversity_recency_aggs(as_of: dt.date) -> dict[str, Column]:
    bought = F.col("transactions") > 0
    day = F.lit(as_date(as_of))
    return {
        "devices": F.size(F.collect_set("device")).cast("long"),
        "channels": F.size(F.collect_set("session_channel_grouping")).cast("long"),
        "days_since_last_session": F.datediff(day, F.max("session_date")).cast("long"),
        "days_since_last_transaction": F.datediff(
            day, F.max(F.when(bought, F.col("session_date")))
        ).cast("long"),
    }


def first_last_aggs() -> dict[str, Column]:
    start = "session_start_at"
    return {
        "device_first": first_value("device", start),
        "device_last": last_value("device", start),
        "os_last": last_value("os", start),
        "browser_last": last_value("browser", start),
        "channel_grouping_first": first_value("session_channel_grouping", start),
        "channel_grouping_last": last_value("session_channel_grouping", start),
    }


def mode_aggs() -> dict[str, Column]:
    return {
        "device_most_freq": most_frequent("device"),
        "os_most_freq": most_frequent("os"),
        "browser_most_freq": most_frequent("browser"),
    }


def acquisition_aggs() -> dict[str, Column]:
    return {
        c: F.max(c)
        for c in ("user_source", "user_medium", "user_campaign", "user_channel_grouping")
    }


def aggregate_customers(stitched: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    return stitched.groupBy("customer_id").agg(*[c.alias(n) for n, c in aggs.items()])


# Column order of the customer profile.
PROFILE_COLUMNS = [
    "customer_id",
    "user_first_touch_at",
    "first_session_at",
    "last_session_at",
    "last_transaction_at",
    "sessions",
    "sessions_1d_7d",
    "sessions_7d_30d",
    "sessions_30d_90d",
    "sessions_engaged",
    "engagement_time_avg",
    "newsletter_subscription",
    "newsletter_subscription_at",
    "total_transactions",
    "total_transaction_value",
    "devices",
    "channels",
    "days_since_last_session",
    "days_since_last_transaction",
    "device_first",
    "device_last",
    "device_most_freq",
    "os_last",
    "os_most_freq",
    "browser_last",
    "browser_most_freq",
    "user_source",
    "user_medium",
    "user_campaign",
    "user_channel_grouping",
    "channel_grouping_first",
    "channel_grouping_last",
    "last_viewed_items",
    "most_viewed_items",
    "most_viewed_categories",
]


def customer_item_history(stitched: DataFrame, max_sessions: int = HISTORY_SESSIONS) -> DataFrame:
    """Item interactions of each customer's newest sessions that have any, one row each.

    Sessions are ranked by start descending, ties by session id descending
    (NULL last); the window limit runs partially before the shuffle, so a
    customer with very many sessions sends at most `max_sessions` per task.
    """
    newest = Window.partitionBy("customer_id").orderBy(
        F.col("session_start_at").desc(), F.col("session_id").desc_nulls_last()
    )
    kept = (
        stitched.where(F.col("item_interactions").isNotNull())
        .select("customer_id", "session_id", "session_start_at", "item_interactions")
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= max_sessions)
    )
    return kept.select("customer_id", "session_id", F.inline("item_interactions"))


def _ranked(
    counts: DataFrame, value: str, order: list[Column], kind: str, k: int
) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy(*order)
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("customer_id", F.lit(kind).alias("_kind"), "_rank", F.col(value).alias("_value"))
    )


def _joined(kind: str) -> Column:
    picked = F.collect_list(
        F.when(F.col("_kind") == kind, F.struct(F.col("_rank"), F.col("_value")))
    )
    values = F.transform(F.sort_array(picked), lambda e: e["_value"])
    return F.coalesce(F.array_join(values, "|"), F.lit(""))


def customer_item_rankings(history: DataFrame, k: int = RANKED_ITEMS) -> DataFrame:
    """Last viewed items, most viewed items and categories, `k` each, pipe-joined.

    NULL ids or categories take a place in the ranking and are then left out
    of the text. Only customers with views get a row; others get '' when
    joined to the profile.
    """
    views = history.where(F.col("event_name") == "view_item").repartition("customer_id")
    by_item = views.groupBy("customer_id", "item_id").agg(
        F.max("event_timestamp").alias("_last"), F.count(F.lit(1)).alias("_views")
    )
    by_category = views.groupBy("customer_id", "item_category").agg(
        F.count(F.lit(1)).alias("_views")
    )
    ranked = (
        _ranked(by_item, "item_id", [F.col("_last").desc(), F.col("item_id").desc_nulls_last()],
                "last_viewed_items", k)
        .unionByName(
            _ranked(by_item, "item_id", [F.col("_views").desc(), F.col("item_id").asc_nulls_first()],
                    "most_viewed_items", k)
        )
        .unionByName(
            _ranked(by_category, "item_category",
                    [F.col("_views").desc(), F.col("item_category").asc_nulls_first()],
                    "most_viewed_categories", k)
        )
    )
    return ranked.groupBy("customer_id").agg(
        _joined("last_viewed_items").alias("last_viewed_items"),
        _joined("most_viewed_items").alias("most_viewed_items"),
        _joined("most_viewed_categories").alias("most_viewed_categories"),
    )


def customer_profile(stitched: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per device-owning customer: the 35-column profile."""
    as_of = as_date(as_of)
    aggs = {
        **milestone_aggs(),
        **activity_aggs(as_of),
        **engagement_aggs(),
        **newsletter_value_aggs(),
        **diversity_recency_aggs(as_of),
        **first_last_aggs(),
        **mode_aggs(),
        **acquisition_aggs(),
    }
    profile = aggregate_customers(stitched, aggs)
    rankings = customer_item_rankings(customer_item_history(stitched))
    ranking_columns = ["last_viewed_items", "most_viewed_items", "most_viewed_categories"]
    return (
        profile.join(rankings, "customer_id", "left")
        .fillna("", subset=ranking_columns)
        .select(*PROFILE_COLUMNS)
    )


def customer_channel_paths(stitched: DataFrame) -> DataFrame:
    """Per customer, the session channels in start order joined with ' > ' (repeats kept).

    Sessions are ordered by start, ties by session id ascending with NULL
    first. The path is assembled per (customer, day) first and the day paths
    are then joined in day order, so the final step handles one entry per
    active day rather than one per session.
    """
    entry = F.struct(
        F.col("session_start_at"),
        F.col("session_id"),
        F.coalesce(F.col("session_channel_grouping"), F.lit("")).alias("channel"),
        F.col("session_channel_grouping").isNull().alias("_missing"),
    )
    daily = stitched.groupBy("customer_id", "session_date").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.sort_array(F.collect_list(entry)).alias("_entries"),
    )
    daily = daily.select(
        "customer_id",
        "session_date",
        "_sessions",
        F.transform(
            F.col("_entries"),
            lambda e: F.when(~e["_missing"], e["channel"]),
        ).alias("_channels"),
    )
    per_customer = daily.groupBy("customer_id").agg(
        F.sum("_sessions").cast("long").alias("sessions"),
        F.sort_array(F.collect_list(F.struct("session_date", "_channels"))).alias("_days"),
    )
    return per_customer.select(
        "customer_id",
        "sessions",
        F.array_join(F.flatten(F.transform("_days", lambda d: d["_channels"])), " > ").alias(
            "channel_path"
        ),
    )


def customer_value_by_acquisition_channel(profile: DataFrame) -> DataFrame:
    """Customers, buyers and revenue per acquisition channel."""
    return (
        profile.groupBy("user_channel_grouping")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("total_transactions") > 0).alias("buyers"),
            F.sum("total_transaction_value").alias("revenue"),
        )
        .withColumn("revenue_per_customer", F.col("revenue") / F.col("customers"))
    )


def customer_cohorts(profile: DataFrame) -> DataFrame:
    """Customers by the ISO week of their first session: size, buyers, revenue, recent activity."""
    week = iso_week_monday(F.to_date(F.col("first_session_at")))
    return (
        profile.withColumn("cohort_week", week)
        .groupBy("cohort_week")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("total_transactions") > 0).alias("buyers"),
            F.sum("total_transaction_value").alias("revenue"),
            F.count_if(F.col("sessions_1d_7d") > 0).alias("active_last_7d"),
        )
    )
