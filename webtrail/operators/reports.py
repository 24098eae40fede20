"""Day- and week-grain reports over sessions and staged events.

All of these are single grouped aggregations with partial (map-side)
aggregation; exact distinct counts are planned by Spark as a grouping on
(keys, value) first, so a heavy group is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtrail.functions.params import STRING_SLOT, param
from webtrail.functions.timeutil import iso_week_monday, utc_date, utc_date_of_timestamp, utc_timestamp
from webtrail.schemas import CHANNEL_REPORT_COLUMNS, CHANNEL_REPORT_KEYS


def channel_daily(sessions: DataFrame) -> DataFrame:
    """Daily channel performance: per UTC start day, session source, medium and channel.

    NULL source or medium form their own groups; revenue stays NULL when no
    session of the group has any.
    """
    return (
        sessions.withColumn("date", utc_date_of_timestamp(F.col("session_start_at")))
        .groupBy(*CHANNEL_REPORT_KEYS)
        .agg(
            F.count_distinct("fpc_id").alias("users"),
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("session_engagement_time") > 10).alias("sessions_engaged_10s"),
            F.count_if(F.col("session_engagement_time") > 30).alias("sessions_engaged_30s"),
            F.sum("newsletter_subscription").cast("long").alias("newsletter_subscriptions"),
            F.sum("transactions").cast("long").alias("transactions"),
            F.sum("transaction_value").alias("total_transaction_value"),
        )
        .select(*CHANNEL_REPORT_COLUMNS)
    )


def channels_by_sessions(report: DataFrame) -> DataFrame:
    """The daily report as analysts read it: most sessions first, keys ascending on ties."""
    return report.orderBy(
        F.col("sessions").desc(),
        *[F.col(k).asc_nulls_first() for k in CHANNEL_REPORT_KEYS],
    )


def channel_conversion_rates(report: DataFrame) -> DataFrame:
    """Per day and channel: sessions, purchases, conversion rate and revenue per session."""
    return (
        report.groupBy("date", "session_channel_grouping")
        .agg(
            F.sum("sessions").cast("long").alias("sessions"),
            F.sum("transactions").cast("long").alias("transactions"),
            F.sum("total_transaction_value").alias("total_transaction_value"),
        )
        .withColumns(
            {
                "conversion_rate": F.try_divide(F.col("transactions"), F.col("sessions")),
                "revenue_per_session": F.try_divide(
                    F.col("total_transaction_value"), F.col("sessions")
                ),
            }
        )
    )


def channel_performance_weekly(sessions: DataFrame) -> DataFrame:
    """Weekly (ISO, Monday-start) channel measures with distinct devices per week."""
    week = iso_week_monday(utc_date_of_timestamp(F.col("session_start_at")))
    return (
        sessions.withColumn("week", week)
        .groupBy("week", "session_channel_grouping")
        .agg(
            F.count_distinct("fpc_id").alias("users"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum("transactions").cast("long").alias("transactions"),
            F.sum("transaction_value").alias("total_transaction_value"),
        )
    )


def geo_performance_daily(sessions: DataFrame) -> DataFrame:
    """Sessions, devices, purchases and revenue per session day and country."""
    return (
        sessions.withColumn("date", F.col("session_date"))
        .withColumn("country", F.lower("country"))
        .groupBy("date", "country")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("fpc_id").alias("users"),
            F.sum("transactions").cast("long").alias("transactions"),
            F.sum("transaction_value").alias("total_transaction_value"),
        )
    )


def device_mix_daily(sessions: DataFrame) -> DataFrame:
    """Sessions, engaged sessions and purchases per day, device category and browser."""
    return (
        sessions.withColumn("date", F.col("session_date"))
        .groupBy("date", "device", "browser")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("session_engaged") == 1).alias("engaged_sessions"),
            F.sum("transactions").cast("long").alias("transactions"),
        )
    )


def session_funnel_daily(staged: DataFrame) -> DataFrame:
    """Per session day: sessions reaching product view, cart addition and purchase."""
    name = F.col("event_name")
    per_session = staged.groupBy("fpc_id", "session_id").agg(
        F.min("event_timestamp").alias("_start"),
        F.max(name == "view_item").alias("_view"),
        F.max(name == "add_to_cart").alias("_cart"),
        F.max(name == "purchase").alias("_purchase"),
    )
    return (
        per_session.withColumn("session_date", utc_date(F.col("_start")))
        .groupBy("session_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("_view")).alias("with_view"),
            F.count_if(F.col("_cart")).alias("with_cart"),
            F.count_if(F.col("_purchase")).alias("with_purchase"),
        )
    )


def item_interactions_daily(staged: DataFrame) -> DataFrame:
    """Per UTC day and product: views, cart additions, units bought and sessions involved.

    Every element of `items` counts, not only the first.
    """
    name = F.col("event_name")
    items = (
        staged.where(name.isin("view_item", "add_to_cart", "purchase"))
        .select(
            utc_date(F.col("event_timestamp")).alias("date"),
            "event_name",
            "session_id",
            F.explode("items").alias("item"),
        )
    )
    return items.groupBy("date", F.col("item.item_id").alias("item_id")).agg(
        F.count_if(name == "view_item").alias("view_item_events"),
        F.count_if(name == "add_to_cart").alias("add_to_cart_events"),
        F.coalesce(
            F.sum(F.when(name == "purchase", F.coalesce(F.col("item.quantity"), F.lit(0)))),
            F.lit(0),
        )
        .cast("long")
        .alias("purchased_quantity"),
        F.count_distinct("session_id").alias("sessions"),
    )


def purchase_transactions(staged: DataFrame) -> DataFrame:
    """One row per transaction id: first purchase time, times logged, order value, sessions."""
    purchases = staged.where(
        (F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull()
    )
    return purchases.groupBy(F.col("ecommerce.transaction_id").alias("transaction_id")).agg(
        utc_timestamp(F.min("event_timestamp")).alias("purchased_at"),
        F.count(F.lit(1)).alias("purchase_events"),
        F.max("ecommerce.purchase_revenue").alias("revenue"),
        F.count_distinct("session_id").alias("sessions"),
    )


def landing_page(page_location: Column) -> Column:
    """The page address without its query string or fragment (all text before the first '?' or '#')."""
    return F.get(F.split(page_location, "[?#]", 2), 0)


def landing_page_performance(staged: DataFrame) -> DataFrame:
    """Per session day and landing page: sessions, engaged sessions, purchases and revenue.

    A session's landing page is the address of its earliest page view (ties
    by the smaller address); sessions without a page view have a NULL
    landing page. Engagement, purchases and revenue follow the session table.
    """
    name = F.col("event_name")
    page = landing_page(param("page_location", STRING_SLOT))
    engaged = F.coalesce(param("session_engaged", STRING_SLOT).try_cast("long"), F.lit(0))
    first_view = F.min(F.when(name == "page_view", F.struct(F.col("event_timestamp"), page.alias("page"))))
    per_session = staged.groupBy("fpc_id", "session_id").agg(
        F.min("event_timestamp").alias("_start"),
        first_view["page"].alias("landing_page"),
        F.max(engaged).alias("_engaged"),
        F.count_if(name == "purchase").alias("_purchases"),
        F.sum("ecommerce.purchase_revenue").alias("_revenue"),
    )
    return (
        per_session.withColumn("date", utc_date(F.col("_start")))
        .groupBy("date", "landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("_engaged") == 1).alias("engaged_sessions"),
            F.sum("_purchases").cast("long").alias("transactions"),
            F.sum("_revenue").alias("total_transaction_value"),
        )
    )


def unusual_channel_days(report: DataFrame, limit: float = 3.0) -> DataFrame:
    """Days on which a channel brought far more or fewer sessions than is normal for that weekday.

    Takes the daily channel report without its first and last date, which may be partial, and
    gives each channel in it a row per date, with 0 sessions where it has none. `expected` is
    the median of the channel's other dates of the same weekday, NULL without any. `score` is
    the distance from it in units of the channel's usual distance (1.4826 times the median, as
    a standard deviation; at least 1 session). A day is unusual beyond `limit`.
    """
    channel = "session_channel_grouping"
    span = report.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    inner = report.where((F.col("date") > F.lit(span["first"])) & (F.col("date") < F.lit(span["last"])))
    # Lists and maps below hold one entry per date, so they stay small.
    by_date = inner.groupBy(channel, "date").agg(F.sum("sessions").alias("sessions")).groupBy(channel).agg(
        F.map_from_entries(F.collect_list(F.struct("date", "sessions"))).alias("by_date")
    )
    one_day = dt.timedelta(days=1)
    dates = [F.lit(span["first"] + one_day), F.lit(span["last"] - one_day)] if span["first"] else [F.lit(None).cast("date")] * 2
    days = by_date.select(channel, "by_date", F.explode(F.sequence(*dates)).alias("date")).select(
        channel, "date", F.coalesce(F.col("by_date")[F.col("date")], F.lit(0)).alias("sessions")
    )
    weekdays = days.groupBy(channel, F.dayofweek("date")).agg(
        F.array_sort(F.collect_list(F.struct("sessions", "date"))).alias("ranked")
    )
    placed = weekdays.select(channel, "ranked", F.posexplode("ranked").alias("place", "day"))
    others = F.size("ranked") - 1

    def other(n: Column) -> Column:
        """The n-th smallest of the other dates' sessions, from 0."""
        n = F.floor(n).cast("int")
        return F.get("ranked", F.when(n < F.col("place"), n).otherwise(n + 1))["sessions"]

    expected = F.when(others > 0, (other((others - 1) / 2) + other(others / 2)) / 2)
    compared = placed.select(channel, "day.date", "day.sessions", expected.alias("expected"))
    away = F.col("sessions") - F.col("expected")
    spread = F.greatest(1.4826 * F.median(F.abs(away)).over(Window.partitionBy(channel)), F.lit(1.0))
    return compared.withColumn("score", away / spread).withColumn(
        "unusual", F.coalesce(F.abs("score") > limit, F.lit(False))
    )
