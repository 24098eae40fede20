"""Staging: production events with device and session keys.

Staging is a narrow transformation (no shuffle). It stays lazy so the shard
window filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrail.functions.params import INT_SLOT, STRING_SLOT, param
from webtrail.sources.shards import DEFAULT_START_DATE, scan_date_window

EXCLUDED_TRAFFIC_TYPES = ("development", "internal")


def traffic_type() -> Column:
    """String slot of the first `traffic_type` entry, `production` when absent."""
    return F.coalesce(param("traffic_type", STRING_SLOT), F.lit("production"))


def session_key(events: DataFrame) -> DataFrame:
    """`fpc_id` is the device cookie; `session_id` is `<cookie>.<ga_session_id>`.

    Either part being NULL makes the session id NULL (plain `concat`).
    """
    ga_session_id = param("ga_session_id", INT_SLOT)
    return events.withColumns(
        {
            "fpc_id": F.col("user_pseudo_id"),
            "session_id": F.concat(
                F.col("user_pseudo_id"), F.lit("."), ga_session_id.cast("string")
            ),
        }
    )


def exclude_internal_traffic(
    events: DataFrame, excluded: tuple[str, ...] = EXCLUDED_TRAFFIC_TYPES
) -> DataFrame:
    """Tag `traffic_type` and drop the excluded types (exact, case-sensitive)."""
    tagged = events.withColumn("traffic_type", traffic_type())
    return tagged.where(~F.col("traffic_type").isin(list(excluded)))


def stage_events(events: DataFrame) -> DataFrame:
    """Staging rules without the date window: keys added, internal traffic dropped."""
    return exclude_internal_traffic(session_key(events))


def staged_events(
    raw: DataFrame,
    start_date: str | dt.date = DEFAULT_START_DATE,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Production events of the reporting window with `fpc_id`, `session_id`, `traffic_type`."""
    return stage_events(scan_date_window(raw, start_date, as_of))


def quarantine_unkeyed_events(staged: DataFrame) -> DataFrame:
    """Staged events that cannot belong to a real session, with the reason."""
    return staged.where(F.col("session_id").isNull()).select(
        "table_suffix",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "user_id",
        F.when(F.col("user_pseudo_id").isNull(), F.lit("no_device"))
        .otherwise(F.lit("no_session_id"))
        .alias("reason"),
    )


def split_unkeyed_events(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keyed events, quarantined events) — two filters over the same staged input."""
    keyed = staged.where(F.col("session_id").isNotNull())
    return keyed, quarantine_unkeyed_events(staged)
