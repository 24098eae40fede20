"""Applying changed channel rules to the kept tables, without the raw events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.channels import ChannelClause, channel_expression
from webtrail.plans import build
from webtrail.schemas import SESSION_COLUMNS
from webtrail.sources.tables import (
    RunScratch, current_version, file_names, new_version, read_table, read_text, write_new, write_text,
)


def relabel_sessions(sessions: DataFrame, clauses: list[ChannelClause]) -> DataFrame:
    """Sessions with both channels set anew from their stored source, medium and campaign."""
    return sessions.withColumns({
        f"{who}_channel_grouping": channel_expression(clauses, f"{who}_source", f"{who}_medium", f"{who}_campaign")
        for who in ("session", "user")
    })


def channel_moves(sessions: DataFrame, clauses: list[ChannelClause]) -> DataFrame:
    """Sessions, purchases and revenue per pair of present channel and channel under `clauses`."""
    moved = channel_expression(clauses, "session_source", "session_medium", "session_campaign")
    return sessions.groupBy(F.col("session_channel_grouping").alias("old_channel"), moved.alias("new_channel")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("transaction_value"), F.lit(0.0)).alias("revenue"),
    )


def apply_channel_rules(
    spark: SparkSession, clauses: list[ChannelClause], tables: build.KeptTables, as_of: dt.date | str
) -> DataFrame:
    """Bring sessions, channel report and profile in line with changed rules; returns `channel_moves`.

    `as_of` is the run day of the kept profile. Each table gets a new version at once. After a stop
    the same call completes the work, but then the moves of a relabelled session table are none.
    Daily runs go on as before and must be given the changed rules too.
    """
    current = current_version(spark, tables.sessions)
    sessions = spark.read.parquet(current).select(*SESSION_COLUMNS)
    moves = RunScratch(spark).materialize(channel_moves(sessions, clauses), "channel-moves")
    with new_version(spark, tables.sessions) as folder:
        write_new(relabel_sessions(sessions, clauses), folder, build.SESSION_PARTITION, build.SESSION_CLUSTER)
        # The records of daily runs lie with the version they were made on.
        for name in file_names(spark, f"{current}/_runs"):
            write_text(spark, f"{folder}/_runs/{name}", read_text(spark, f"{current}/_runs/{name}"))
    relabelled = read_table(spark, tables.sessions).select(*SESSION_COLUMNS)
    build.build_channel_report(spark, relabelled, tables.channel_report)
    build.refresh_profile(spark, relabelled, read_table(spark, tables.identity), tables.profile, as_of)
    return moves
