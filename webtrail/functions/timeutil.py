"""Time helpers that do not depend on the session time zone.

Event times are epoch microseconds in UTC. Every date and wall-clock value the
jobs produce is defined in UTC, so these helpers compute them with integer
arithmetic instead of casts that would follow `spark.sql.session.timeZone`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Accept a date, a datetime, or an ISO or yyyyMMdd string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def suffix_of(day: str | dt.date) -> str:
    """The yyyyMMdd shard suffix of a day."""
    return as_date(day).strftime("%Y%m%d")


def utc_timestamp(micros: Column) -> Column:
    """Epoch microseconds as a TIMESTAMP (an instant)."""
    return F.timestamp_micros(micros)


def utc_date(micros: Column) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return utc_date(F.unix_micros(ts))


def utc_wall_time(micros: Column) -> Column:
    """Epoch microseconds as a TIMESTAMP_NTZ holding the UTC wall time."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_hour(micros: Column) -> Column:
    """Start of the UTC hour holding the given epoch microseconds."""
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def iso_week_monday(day: Column) -> Column:
    """Monday of the ISO week of a DATE column (dayofweek: Sunday=1 .. Saturday=7)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def shard_day(suffix: Column) -> Column:
    """Date named by the last 8 characters of a shard suffix, NULL if they are not a date."""
    tail = F.substring(suffix, -8, 8)
    return F.when(tail.rlike("^[0-9]{8}$"), F.try_to_date(tail, "yyyyMMdd"))
