"""Runnable jobs over an export folder.

Each job takes a Spark session and the folder holding the export tables
(`ga_events`, `ga_events_intraday`, `channel_rules`) and returns a DataFrame.
The run day (`as_of`) defaults to the day of the newest shard in the export —
the day the export is filling, which is today on a live export — so a rerun on
an archived export gives the same answer. Jobs that build tables keep them in
a fresh folder under the shared work folder and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.channels import classify_channels as label_channels
from webtrail.functions.channels import load_channel_rules
from webtrail.functions.params import SESSION_PARAM_SLOTS, extract_event_params
from webtrail.operators import activity
from webtrail.operators import approx as approx_ops
from webtrail.operators import customers as customer_ops
from webtrail.operators import history as history_ops
from webtrail.operators import identity as identity_ops
from webtrail.operators import journeys
from webtrail.operators import propensity
from webtrail.operators import products as product_ops
from webtrail.operators import quality as quality_ops
from webtrail.operators import reports
from webtrail.operators import sequences
from webtrail.operators import shards as shard_ops
from webtrail.operators import staging as staging_ops
from webtrail.operators import sessions as session_ops
from webtrail.operators import visits
from webtrail.operators.staging import staged_events as stage_window
from webtrail.functions.timeutil import as_date
from webtrail.plans import build
from webtrail.sources.shards import (
    DEFAULT_START_DATE,
    read_channel_rules,
    read_export,
    read_mixed_shards,
    read_shards,
    resolve_as_of,
    table_path,
    DAILY_TABLE,
    INTRADAY_TABLE,
)
from webtrail.schemas import CHANNEL_REPORT_COLUMNS, EVENT_COLUMNS, SESSION_COLUMNS
from webtrail.sources.tables import RunScratch, new_table_path, newest_partition, read_table
from webtrail.streaming import intraday as live


# --- shared inputs -----------------------------------------------------------


def rules(spark: SparkSession, data_dir: str):
    return load_channel_rules(read_channel_rules(spark, data_dir))


def staged(
    spark: SparkSession,
    data_dir: str,
    as_of: str | dt.date | None = None,
    start_date: str | dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    as_of = resolve_as_of(spark, data_dir, as_of)
    return stage_window(read_export(spark, data_dir, first=start_date, last=as_of), start_date, as_of)


def session_table(
    spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Full build of the session table into a fresh folder; returns the table read back."""
    as_of = resolve_as_of(spark, data_dir, as_of)
    target = new_table_path(spark, "sessions")
    raw = read_export(spark, data_dir, first=DEFAULT_START_DATE, last=as_of)
    return build.build_session_table(spark, raw, rules(spark, data_dir), target, as_of)


def channel_report_table(
    spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    sessions = session_table(spark, data_dir, as_of)
    return build.build_channel_report(spark, sessions, new_table_path(spark, "channel-report"))


# --- staging -----------------------------------------------------------------


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production events of the reporting window, with device and session keys.

    Also published as the temporary view `staged_events` for SQL users.
    """
    df = staged(spark, data_dir)
    df.createOrReplaceTempView("staged_events")
    return df


def staged_events_mixed_layouts(
    spark: SparkSession, paths: list[str], as_of: str | dt.date, start_date: str | dt.date = DEFAULT_START_DATE
) -> DataFrame:
    """Staged events of shards with different columns; those beyond the declared ones come last."""
    events = stage_window(read_mixed_shards(spark, paths), start_date, as_of)
    keys = ["fpc_id", "session_id", "traffic_type"]
    return events.select(*EVENT_COLUMNS, *keys, *[c for c in events.columns if c not in EVENT_COLUMNS + keys])


def event_params_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameters the session jobs read, lifted into typed columns."""
    df = extract_event_params(staged(spark, data_dir), SESSION_PARAM_SLOTS)
    return df.select(
        "event_timestamp", "event_name", "fpc_id", "session_id", *SESSION_PARAM_SLOTS.keys()
    )


def classify_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel of every distinct lower-cased acquisition triple of the daily export."""
    raw = read_shards(spark, table_path(data_dir, DAILY_TABLE))
    triples = raw.select(
        F.lower("traffic_source.source").alias("source"),
        F.lower("traffic_source.medium").alias("medium"),
        F.lower("traffic_source.name").alias("campaign"),
    ).distinct()
    return label_channels(triples, rules(spark, data_dir))


# --- sessions ----------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_inputs(staged(spark, data_dir))


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_rollup(_inputs(spark, data_dir))


def session_identifier_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_identifier_lists(_inputs(spark, data_dir))


def session_user_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_user_acquisition(_inputs(spark, data_dir), rules(spark, data_dir))


def session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_first_touch(_inputs(spark, data_dir), rules(spark, data_dir))


def session_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_conversions(_inputs(spark, data_dir))


def session_recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_recent_items(_inputs(spark, data_dir))


def sessions_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session fact table built in one run, stored partitioned by session start day."""
    return session_table(spark, data_dir)


# --- channel report ----------------------------------------------------------


def channel_performance_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily channel report from all sessions, stored partitioned by day."""
    return channel_report_table(spark, data_dir)


def channels_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channels_by_sessions(channel_report_table(spark, data_dir))


def channel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_conversion_rates(channel_report_table(spark, data_dir))


def channel_performance_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_performance_weekly(session_table(spark, data_dir))


def geo_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_performance_daily(session_table(spark, data_dir))


def device_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_mix_daily(session_table(spark, data_dir))


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_funnel_daily(staged(spark, data_dir))


def item_interactions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_interactions_daily(staged(spark, data_dir))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engagement and revenue per day and landing page."""
    return reports.landing_page_performance(staged(spark, data_dir))


def purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchase_transactions(staged(spark, data_dir))


def unusual_channel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that broken tracking or a stopped campaign may explain."""
    return reports.unusual_channel_days(channel_report_table(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which acquisition channels bring visitors who come back."""
    return activity.weekly_retention(session_table(spark, data_dir))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices of the last 1, 7 and 28 days, from stored daily summaries."""
    summaries = build.add_device_days(spark, staged(spark, data_dir), new_table_path(spark, "device-days"))
    return activity.rolling_active_devices(summaries)


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of steps that at least 5% of the sessions share, and how often a purchase follows."""
    return sequences.frequent_event_sequences(staged(spark, data_dir), RunScratch(spark))


# --- identity ----------------------------------------------------------------


def identity_table(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """Identity graph snapshot, rebuilt in full from all sessions and read back."""
    return build.refresh_identity(spark, sessions, new_table_path(spark, "customer-identity"))


def _identity(
    spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None
) -> tuple[DataFrame, DataFrame]:
    sessions = session_table(spark, data_dir, as_of)
    return sessions, identity_table(spark, sessions)


def _stitched(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    sessions, identity = _identity(spark, data_dir, as_of)
    owners = identity_ops.device_owner(identity_ops.identity_edges(identity))
    return identity_ops.stitch_sessions(sessions, owners)


def customer_identity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: devices, ad click ids and transaction ids."""
    return _identity(spark, data_dir)[1]


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_ops.identity_edges(_identity(spark, data_dir)[1])


def device_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_ops.device_owner(identity_ops.identity_edges(_identity(spark, data_dir)[1]))


def stitched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stitched(spark, data_dir)


def cross_device_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_ops.cross_device_customers(
        identity_ops.identity_edges(_identity(spark, data_dir)[1])
    )


def customer_lookup_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    identity = _identity(spark, data_dir)[1]
    owners = identity_ops.device_owner(identity_ops.identity_edges(identity))
    return identity_ops.customer_lookup_by_device(identity, owners)


def ad_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_ops.ad_click_conversions(_identity(spark, data_dir)[1])


def device_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_ops.device_login_history(staged(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of devices and login ids, over any number of hops."""
    return identity_ops.identity_components(staged(spark, data_dir), RunScratch(spark))


# --- customers ---------------------------------------------------------------


def _customer_measures(
    spark: SparkSession, data_dir: str, aggs, as_of: str | dt.date | None = None
) -> DataFrame:
    return customer_ops.aggregate_customers(_stitched(spark, data_dir, as_of), aggs)


def customer_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_measures(spark, data_dir, customer_ops.milestone_aggs())


def customer_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = resolve_as_of(spark, data_dir, None)
    return _customer_measures(spark, data_dir, customer_ops.activity_aggs(as_of), as_of)


def customer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_measures(spark, data_dir, customer_ops.engagement_aggs())


def customer_newsletter_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_measures(spark, data_dir, customer_ops.newsletter_value_aggs())


def customer_diversity_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = resolve_as_of(spark, data_dir, None)
    return _customer_measures(spark, data_dir, customer_ops.diversity_recency_aggs(as_of), as_of)


def customer_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_measures(spark, data_dir, customer_ops.first_last_aggs())


def customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_measures(spark, data_dir, customer_ops.mode_aggs())


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customer_measures(spark, data_dir, customer_ops.acquisition_aggs())


def customer_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.customer_item_history(_stitched(spark, data_dir))


def customer_item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rankings for every profile customer ('' when the customer viewed nothing)."""
    stitched = _stitched(spark, data_dir)
    rankings = customer_ops.customer_item_rankings(customer_ops.customer_item_history(stitched))
    columns = ["last_viewed_items", "most_viewed_items", "most_viewed_categories"]
    customers = stitched.select("customer_id").distinct()
    return customers.join(rankings, "customer_id", "left").fillna("", subset=columns)


def profile_table(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, data_dir, as_of)
    sessions, identity = _identity(spark, data_dir, as_of)
    return build.refresh_profile(spark, sessions, identity, new_table_path(spark, "customer-profile"), as_of)


def customer_profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile table, rebuilt in full."""
    return profile_table(spark, data_dir)


def customer_profile_as_of(spark: SparkSession, data_dir: str, as_of: str | dt.date) -> DataFrame:
    """The customer profile as a run on the past day `as_of` built it.

    Sessions, identity graph and device owners come from the shards up to
    that day only, and recency and activity bands are measured against it,
    so a past profile can be rebuilt and audited against a known clock.
    """
    return profile_table(spark, data_dir, as_of)


def customer_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.customer_channel_paths(_stitched(spark, data_dir))


def customer_value_by_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.customer_value_by_acquisition_channel(profile_table(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ops.customer_cohorts(profile_table(spark, data_dir))


def customer_profile_history(spark: SparkSession, data_dir: str, run_days: list[str | dt.date]) -> DataFrame:
    """Periods of validity per customer, from the profiles of successive run days.

    The events are read and aggregated once. Every run day merges the sessions of its shards.
    """
    target, clauses = new_table_path(spark, "customer-history"), rules(spark, data_dir)
    days = [as_date(day) for day in run_days]
    raw = read_export(spark, data_dir, first=DEFAULT_START_DATE, last=max(days))
    with RunScratch(spark) as scratch:
        parts = build.session_parts(spark, raw, clauses, max(days), scratch)
        for day in days:
            sessions = build.build_session_table(spark, raw, clauses, new_table_path(spark, "sessions"), day, parts=parts)
            identity = identity_table(spark, sessions)
            profile = build.refresh_profile(spark, sessions, identity, new_table_path(spark, "customer-profile"), day)
            build.merge_profile_history(spark, profile, target, day)
    return read_table(spark, target).select("customer_id", "valid_from", "valid_to", *history_ops.TRACKED)


def channel_attribution_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue credited to channels under four attribution models."""
    return journeys.channel_attribution(_stitched(spark, data_dir), RunScratch(spark))


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What conversions would be lost without each channel."""
    return journeys.channel_removal_effects(_stitched(spark, data_dir))


def purchase_propensity(
    spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None, days: int = 7
) -> DataFrame:
    """Every profile customer's chance of buying within `days` days after `as_of`.

    The model learns from the profile `days` days earlier and the purchases since then.
    """
    as_of = resolve_as_of(spark, data_dir, as_of)
    earlier_day = as_of - dt.timedelta(days=days)
    sessions, identity = _identity(spark, data_dir, earlier_day)
    earlier = build.refresh_profile(spark, sessions, identity, new_table_path(spark, "customer-profile"), earlier_day)
    owners = identity_ops.device_owner(identity_ops.identity_edges(identity))
    since = staged(spark, data_dir, as_of, earlier_day + dt.timedelta(days=1))
    return propensity.score_customers(profile_table(spark, data_dir, as_of), earlier, propensity.buyers(since, owners))


# --- products ------------------------------------------------------------------


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in each customer's cart, for reminder campaigns."""
    owners = identity_ops.device_owner(identity_ops.identity_edges(_identity(spark, data_dir)[1]))
    return product_ops.abandoned_carts(staged(spark, data_dir), owners)


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products viewed in the same sessions, for recommendations."""
    views = RunScratch(spark).materialize(product_ops.session_views(staged(spark, data_dir)), "session-views")
    return product_ops.products_viewed_together(views, views.select("session_id").distinct().count())


# --- session diagnostics -------------------------------------------------------


def channel_touch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.channel_touch_events(staged(spark, data_dir))


def sessions_crossing_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.sessions_crossing_shards(staged(spark, data_dir))


def capped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.capped_sessions(_inputs(spark, data_dir))


def quarantine_unkeyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events without a real session, written apart from the session input."""
    target = new_table_path(spark, "quarantined-events")
    staging_ops.quarantine_unkeyed_events(staged(spark, data_dir)).write.parquet(target)
    return read_table(spark, target)


def restore_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived without a session number, with the session they belong to.

    `operators.visits.restore_session_ids` hands on all other events too.
    """
    restored = visits.restore_session_ids(staged(spark, data_dir), RunScratch(spark))
    return restored.where(F.col("origin").isNotNull()).select(
        "fpc_id", "event_timestamp", "event_name", "session_id", "origin"
    )


# --- shard diagnostics -----------------------------------------------------------


def shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_ops.shard_profile(read_export(spark, data_dir))


def shard_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_ops.shard_anomalies(read_export(spark, data_dir))


def internal_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_ops.internal_traffic_report(read_shards(spark, table_path(data_dir, DAILY_TABLE)))


def intraday_daily_reconciliation(
    spark: SparkSession, data_dir: str, day: str | dt.date | None = None
) -> DataFrame:
    """Leftover intraday shard against the daily shard of the same day.

    The day defaults to the newest daily shard, whose intraday copy is the one
    not yet cleared.
    """
    daily = read_shards(spark, table_path(data_dir, DAILY_TABLE))
    intraday = read_shards(spark, table_path(data_dir, INTRADAY_TABLE))
    if day is None:
        day = daily.agg(F.max("table_suffix").alias("s")).first()["s"]
    return shard_ops.intraday_daily_reconciliation(intraday, daily, day)


def source_freshness_check(
    spark: SparkSession, data_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    """Age of the newest loaded shard against the warn and error limits."""
    now = dt.datetime.now(dt.timezone.utc) if now is None else now
    return shard_ops.source_freshness(read_export(spark, data_dir), now)


def shards_to_refresh(
    spark: SparkSession, data_dir: str, target: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Shards a daily session run over `target` reads, with their staged row counts."""
    as_of = resolve_as_of(spark, data_dir, as_of)
    hwm = newest_partition(spark, target, build.SESSION_PARTITION)
    if hwm is None:
        raise ValueError(f"no session table at {target}; a first run reads every shard")
    return shard_ops.shards_to_refresh(staged(spark, data_dir, as_of), hwm, as_of)


# --- data quality ----------------------------------------------------------------


def output_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four output tables, built from the export."""
    as_of = resolve_as_of(spark, data_dir, None)
    sessions = session_table(spark, data_dir, as_of)
    identity = identity_table(spark, sessions)
    profile = build.refresh_profile(spark, sessions, identity, new_table_path(spark, "customer-profile"), as_of)
    report = build.build_channel_report(spark, sessions, new_table_path(spark, "channel-report"))
    return {
        "sessions_full_build": sessions,
        "customer_identity_snapshot": identity,
        "customer_profile_snapshot": profile,
        "channel_performance_full_build": report,
    }


def data_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The not-NULL and uniqueness assertions on the four output tables.

    One summary row per assertion; `operators.quality.offending_rows` gives the
    offending rows of each failing one.
    """
    return quality_ops.assertion_report(
        output_tables(spark, data_dir), quality_ops.OUTPUT_TABLE_ASSERTIONS
    )


# --- approximate reports ---------------------------------------------------------


def channel_daily_approx_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ops.channel_daily_approx_users(session_table(spark, data_dir))


def engagement_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ops.engagement_time_quantiles(session_table(spark, data_dir))


def daily_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ops.daily_devices_approx(staged(spark, data_dir))


def top_viewed_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of all product views."""
    counts = RunScratch(spark).materialize(approx_ops.item_view_counts(staged(spark, data_dir)), "item-views")
    total = counts.agg(F.sum("est_views").alias("v")).first()["v"] or 0
    return approx_ops.top_viewed_items(counts, total)


# --- intraday streams --------------------------------------------------------------


def _intraday_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.read_intraday_stream(spark, table_path(data_dir, INTRADAY_TABLE))


def stream_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the intraday stream continuously into an append-only table."""
    output = new_table_path(spark, "intraday-staged")
    checkpoint = new_table_path(spark, "intraday-staged-checkpoint")
    live.run_to_end(live.stream_staged_events(_intraday_stream(spark, data_dir), output, checkpoint))
    return read_table(spark, output)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct intraday row once, however far apart its copies arrive."""
    output = new_table_path(spark, "intraday-deduplicated")
    checkpoint = new_table_path(spark, "intraday-dedup-checkpoint")
    live.run_to_end(live.stream_event_dedup(_intraday_stream(spark, data_dir), output, checkpoint))
    return read_table(spark, output).select(*EVENT_COLUMNS)


def _live(spark: SparkSession, data_dir: str, **targets: bool) -> live.LiveTables:
    tables = live.LiveTables(
        events=new_table_path(spark, "intraday-events"),
        sessions=new_table_path(spark, "live-sessions") if targets.get("sessions") else None,
        channel_report=new_table_path(spark, "live-channel-report") if targets.get("report") else None,
        hourly_revenue=new_table_path(spark, "live-hourly-revenue") if targets.get("revenue") else None,
    )
    checkpoint = new_table_path(spark, "live-checkpoint")
    query = live.run_live_tables(
        spark, _intraday_stream(spark, data_dir), tables, rules(spark, data_dir), checkpoint
    )
    live.run_to_end(query)
    return tables


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live session table kept from the intraday stream by merging sessions by key."""
    tables = _live(spark, data_dir, sessions=True)
    return read_table(spark, tables.sessions).select(*SESSION_COLUMNS)


def stream_channel_performance_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily channel report over the streamed session table."""
    tables = _live(spark, data_dir, sessions=True, report=True)
    return read_table(spark, tables.channel_report).select(*CHANNEL_REPORT_COLUMNS)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live purchases, revenue and buyers per hour from the intraday stream."""
    tables = _live(spark, data_dir, revenue=True)
    return read_table(spark, tables.hourly_revenue).select("hour", "purchases", "revenue", "buyers")
