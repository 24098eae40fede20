"""Full builds, daily incremental runs and backfills of the time-series tables.

* The session table is partitioned by `session_date` (UTC start day).
* The channel report is partitioned by `date`.

A daily run reads the target's newest partition (its high-water mark, one
small action), selects only the shards it needs with a literal suffix filter
(pushed to the scan), rebuilds, and replaces exactly the rebuilt partitions.
Sessions can cross midnight and shard days and rows can arrive a day or two
late, so a rebuild of days [lo, hi] reads shards from `lo - pad` and keeps only
sessions that start within [lo, hi]; the session that started the day before
is then never re-created from its tail alone.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.channels import ChannelClause
from webtrail.functions.timeutil import as_date
from webtrail.operators.activity import device_days, merge_device_days
from webtrail.operators.customers import customer_profile
from webtrail.operators.history import TRACKED, merge_snapshot
from webtrail.operators.identity import device_owner, identity_edges, identity_graph, stitch_sessions
from webtrail.operators.quality import Assertion, assertion_report
from webtrail.operators.reports import channel_daily
from webtrail.operators.sessions import build_sessions, merge_sessions, session_inputs, sessions_by_shard
from webtrail.operators.staging import stage_events
from webtrail.schemas import CHANNEL_REPORT_COLUMNS, SESSION_COLUMNS
from webtrail.sources.shards import DEFAULT_START_DATE, scan_suffix_range
from webtrail.sources.tables import (
    RunScratch,
    current_version,
    new_version,
    newest_partition,
    read_table,
    read_text,
    replace_partitions,
    table_exists,
    write_new,
    write_snapshot,
    write_text,
)

SESSION_PARTITION = "session_date"
REPORT_PARTITION = "date"
# Order of rows within a session day: by device, then session (unique per row).
SESSION_CLUSTER = ["fpc_id", "session_id"]
REPORT_CLUSTER = ["session_channel_grouping", "session_source", "session_medium"]
# Days of shards read before the first rebuilt day: sessions cross midnight
# and shard days, and rows can land in a shard up to two days late.
SHARD_PAD_DAYS = 2


@dataclass(frozen=True)
class RunWindow:
    """Session days to rebuild and the shard suffix range to read for them."""

    lo: dt.date | None
    hi: dt.date | None
    shard_lo: dt.date
    shard_hi: dt.date

    def days(self) -> list[dt.date]:
        if self.lo is None or self.hi is None or self.hi < self.lo:
            return []
        return [self.lo + dt.timedelta(days=i) for i in range((self.hi - self.lo).days + 1)]


# Record of the daily session run that wrote last, under whatever run day.
OPEN_RUN = "sessions-daily-last"


def _daily_run(as_of: dt.date) -> str:
    return f"sessions-daily-{as_of.isoformat()}"


def _record_path(spark: SparkSession, target: str, run: str) -> str:
    # Folders starting with '_' are invisible to Parquet readers of the table.
    return f"{current_version(spark, target)}/_runs/{run}.json"


def recorded_window(spark: SparkSession, target: str, run: str) -> RunWindow | None:
    """The window an earlier attempt of `run` recorded, if any.

    A run moves the table's high-water mark as soon as it writes a newer
    partition. Computing the window afresh on a rerun would therefore narrow
    it — after a stop part-way, or after a finished run — and sessions
    without a length bound (NULL session ids) would come out differently.
    The window is recorded before the first write, and a rerun of the same
    run reads the same shards and replaces the same days.
    """
    text = read_text(spark, _record_path(spark, target, run))
    if not text:
        return None
    record = json.loads(text)
    return RunWindow(
        *(as_date(record[k]) if record[k] else None for k in ("lo", "hi", "shard_lo", "shard_hi"))
    )


def record_window(spark: SparkSession, target: str, run: str, window: RunWindow) -> None:
    write_text(spark, _record_path(spark, target, run), json.dumps(_window_record(window, False)))


def _window_record(window: RunWindow, finished: bool) -> dict:
    def iso(d):
        return d.isoformat() if d else None

    return {
        "lo": iso(window.lo),
        "hi": iso(window.hi),
        "shard_lo": iso(window.shard_lo),
        "shard_hi": iso(window.shard_hi),
        "finished": finished,
    }


def finish_run(spark: SparkSession, target: str, run: str, window: RunWindow) -> None:
    write_text(spark, _record_path(spark, target, run), json.dumps(_window_record(window, True)))


def sessions_from_events(
    spark: SparkSession,
    raw: DataFrame,
    clauses: list[ChannelClause],
    shard_lo: dt.date | str,
    shard_hi: dt.date | str,
    scratch: RunScratch | None = None,
) -> DataFrame:
    """Session rows built from the staged shards in [shard_lo, shard_hi].

    With `scratch`, the compact per-event projection is written once and the
    session aggregation's three consumers of it read that copy instead of
    the wide raw rows.
    """
    staged = stage_events(scan_suffix_range(raw, shard_lo, shard_hi))
    inputs = session_inputs(staged)
    if scratch is not None:
        inputs = scratch.materialize(inputs, "session-inputs")
    return build_sessions(inputs, clauses)


def session_parts(
    spark: SparkSession,
    raw: DataFrame,
    clauses: list[ChannelClause],
    last_day: dt.date | str,
    scratch: RunScratch,
    start_date: dt.date | str = DEFAULT_START_DATE,
) -> DataFrame:
    """Sessions of each shard by itself, stored by shard.

    Several runs over the same export can merge these small parts instead of
    reading and aggregating its events again.
    """
    staged = stage_events(scan_suffix_range(raw, start_date, last_day))
    return scratch.materialize(sessions_by_shard(staged, clauses), "session-parts", "table_suffix")


def _window_sessions(
    spark: SparkSession,
    raw: DataFrame,
    clauses: list[ChannelClause],
    shard_lo: dt.date,
    shard_hi: dt.date,
    scratch: RunScratch,
    parts: DataFrame | None,
) -> DataFrame:
    if parts is None:
        return sessions_from_events(spark, raw, clauses, shard_lo, shard_hi, scratch)
    return merge_sessions(scan_suffix_range(parts, shard_lo, shard_hi), clauses).select(*SESSION_COLUMNS)


def full_build_window(as_of: dt.date, start_date: dt.date = DEFAULT_START_DATE) -> RunWindow:
    """A first run reads every shard from the start date through the run day."""
    return RunWindow(None, None, as_date(start_date), as_of)


def incremental_window(hwm: dt.date, as_of: dt.date, pad: int = SHARD_PAD_DAYS) -> RunWindow:
    """Daily run: rebuild from the newest stored day through yesterday."""
    hi = as_of - dt.timedelta(days=1)
    return RunWindow(hwm, hi, hwm - dt.timedelta(days=pad), hi)


def backfill_window(day: dt.date, pad: int = SHARD_PAD_DAYS, last_day: dt.date | None = None) -> RunWindow:
    """Backfill of session days `day` through `last_day` (default: `day` alone):
    shards from `pad` days before the first to `pad` days after the last."""
    last = last_day or day
    if last < day:
        raise ValueError(f"backfill range ends ({last}) before it starts ({day})")
    return RunWindow(day, last, day - dt.timedelta(days=pad), last + dt.timedelta(days=pad))


def build_session_table(
    spark: SparkSession,
    raw: DataFrame,
    clauses: list[ChannelClause],
    target: str,
    as_of: dt.date | str,
    start_date: dt.date | str = DEFAULT_START_DATE,
    parts: DataFrame | None = None,
) -> DataFrame:
    """First run: build every session from all shards of the window and replace the table.

    With `parts`, the `session_parts` of those shards are merged instead of reading `raw`.

    The table appears together with the record that the daily run of `as_of` has
    finished, so a stop at any point leaves either neither or both.
    """
    as_of = as_date(as_of)
    window = full_build_window(as_of, as_date(start_date))
    with RunScratch(spark) as scratch, new_version(spark, target) as folder:
        sessions = _window_sessions(spark, raw, clauses, window.shard_lo, window.shard_hi, scratch, parts)
        write_new(sessions, folder, SESSION_PARTITION, SESSION_CLUSTER)
        finish_run(spark, folder, _daily_run(as_of), window)
    return read_table(spark, target).select(*SESSION_COLUMNS)


def _widened(window: RunWindow, other: RunWindow | None) -> RunWindow:
    """The smallest window that covers both."""
    if other is None or other.lo is None:
        return window
    return RunWindow(
        min(window.lo, other.lo), max(window.hi, other.hi),
        min(window.shard_lo, other.shard_lo), max(window.shard_hi, other.shard_hi),
    )


def refresh_session_table(
    spark: SparkSession,
    raw: DataFrame,
    clauses: list[ChannelClause],
    target: str,
    as_of: dt.date | str,
    backfill_day: dt.date | str | None = None,
    start_date: dt.date | str = DEFAULT_START_DATE,
    pad: int = SHARD_PAD_DAYS,
    backfill_until: dt.date | str | None = None,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Daily run or backfill of the session table; a missing target means a full build.

    With `parts`, the `session_parts` of the shards are merged instead of reading `raw`.

    A daily run that has finished changes nothing when it is run again, also
    after newer runs. One that stopped part-way is completed by the next daily
    run of any day, which widens its window to cover it.

    A backfill rebuilds `backfill_day`, or the days from `backfill_day` through
    `backfill_until` in one run (several late shards at once), and takes
    priority over the incremental window. Rerunning with
    the same arguments gives the same table, which is also the recovery after
    a run that stopped part-way.
    """
    as_of = as_date(as_of)
    if backfill_day is not None:
        until = as_date(backfill_until) if backfill_until is not None else None
        window = backfill_window(as_date(backfill_day), pad, until)
        run = f"sessions-backfill-{window.lo.isoformat()}"
        if window.hi != window.lo:
            run += f"-{window.hi.isoformat()}"
    else:
        run = _daily_run(as_of)
        if _finished(spark, target, run):
            return read_table(spark, target).select(*SESSION_COLUMNS)
        window = recorded_window(spark, target, run)
        if window is None:
            hwm = newest_partition(spark, target, SESSION_PARTITION)
            if hwm is None:
                return build_session_table(spark, raw, clauses, target, as_of, start_date, parts)
            window = incremental_window(hwm, as_of, pad)
        if not _finished(spark, target, OPEN_RUN):
            window = _widened(window, recorded_window(spark, target, OPEN_RUN))
        record_window(spark, target, OPEN_RUN, window)
    record_window(spark, target, run, window)
    days = window.days()
    if days:
        shard_lo = max(window.shard_lo, as_date(start_date))
        with RunScratch(spark) as scratch:
            sessions = _window_sessions(spark, raw, clauses, shard_lo, window.shard_hi, scratch, parts)
            rebuilt = sessions.where(F.col(SESSION_PARTITION).between(F.lit(days[0]), F.lit(days[-1])))
            replace_partitions(spark, rebuilt, target, SESSION_PARTITION, days, SESSION_CLUSTER)
    finish_run(spark, target, run, window)
    if backfill_day is None:
        finish_run(spark, target, OPEN_RUN, window)
    return read_table(spark, target).select(*SESSION_COLUMNS)


def replay_session_table(
    spark: SparkSession,
    raw: DataFrame,
    clauses: list[ChannelClause],
    target: str,
    first_as_of: dt.date | str,
    last_as_of: dt.date | str,
) -> DataFrame:
    """Load history one day at a time, as a sequence of daily runs would.

    Every shard is needed by several runs, so its events are read and aggregated once for all.
    """
    day = as_date(first_as_of)
    with RunScratch(spark) as scratch:
        parts = session_parts(spark, raw, clauses, last_as_of, scratch)
        while day <= as_date(last_as_of):
            refresh_session_table(spark, raw, clauses, target, day, parts=parts)
            day += dt.timedelta(days=1)
    return read_table(spark, target).select(*SESSION_COLUMNS)


def build_channel_report(spark: SparkSession, sessions: DataFrame, target: str) -> DataFrame:
    """First run of the daily channel report: all session days, whole table replaced."""
    write_snapshot(channel_daily(sessions), target, partition_by=REPORT_PARTITION, cluster_by=REPORT_CLUSTER)
    return read_table(spark, target).select(*CHANNEL_REPORT_COLUMNS)


def refresh_channel_report(
    spark: SparkSession,
    sessions: DataFrame,
    target: str,
    backfill_day: dt.date | str | None = None,
    lookback_days: int = 1,
    backfill_until: dt.date | str | None = None,
) -> DataFrame:
    """Daily run or backfill of the channel report from the session table.

    A daily run recomputes every day from the day before the report's newest
    partition onward; a backfill recomputes `backfill_day`, or the days from it
    through `backfill_until`. Only those partitions are
    replaced. The session table's partition column makes the day filter a
    partition filter. The days of a run are recorded before writing; a run
    that finds an unfinished record widens its days to cover it, so a rerun
    after a stop part-way refreshes everything the stopped run meant to.
    """
    run = "report-run"
    pending = recorded_window(spark, target, run)
    if pending is not None and _finished(spark, target, run):
        pending = None
    if backfill_day is not None:
        lo = as_date(backfill_day)
        hi = as_date(backfill_until) if backfill_until is not None else lo
        if hi < lo:
            raise ValueError(f"backfill range ends ({hi}) before it starts ({lo})")
    else:
        hwm = newest_partition(spark, target, REPORT_PARTITION)
        if hwm is None and pending is None:
            return build_channel_report(spark, sessions, target)
        lo = (hwm or pending.lo) - dt.timedelta(days=lookback_days)
        newest = sessions.where(F.col(SESSION_PARTITION) >= F.lit(lo)).agg(
            F.max(SESSION_PARTITION).alias("m")
        ).first()["m"]
        hi = max(as_date(newest), hwm or lo) if newest is not None else (hwm or lo)
    if pending is not None:
        lo, hi = min(lo, pending.lo), max(hi, pending.hi)
    window = RunWindow(lo, hi, lo, hi)
    record_window(spark, target, run, window)
    rows = sessions.where(F.col(SESSION_PARTITION).between(F.lit(lo), F.lit(hi)))
    report = channel_daily(rows).where(F.col(REPORT_PARTITION).between(F.lit(lo), F.lit(hi)))
    replace_partitions(spark, report, target, REPORT_PARTITION, window.days(), REPORT_CLUSTER)
    finish_run(spark, target, run, window)
    return read_table(spark, target).select(*CHANNEL_REPORT_COLUMNS)


def _check_customers(table: DataFrame) -> None:
    """Raise if a customer id is missing or comes twice."""
    checks = [Assertion("customers", "customer_id", test) for test in ("not_null", "unique")]
    failed = [r.test for r in assertion_report({"customers": table}, checks).where("failures > 0").collect()]
    if failed:
        raise ValueError(f"customer_id fails {', '.join(failed)}; the new version is not published")


def refresh_identity(spark: SparkSession, sessions: DataFrame, target: str) -> DataFrame:
    """Rebuild the identity graph at `target` from a session table."""
    write_snapshot(identity_graph(sessions), target, check=_check_customers)
    return read_table(spark, target)


def refresh_profile(
    spark: SparkSession, sessions: DataFrame, identity: DataFrame, target: str, as_of: dt.date | str
) -> DataFrame:
    """Rebuild the customer profile at `target` from a session table and its identity graph.

    Recency and activity are measured against the run day `as_of`.
    """
    stitched = stitch_sessions(sessions, device_owner(identity_edges(identity)))
    write_snapshot(customer_profile(stitched, as_date(as_of)), target, check=_check_customers)
    return read_table(spark, target)


@dataclass(frozen=True)
class KeptTables:
    """Paths of the four tables that a daily run keeps up to date."""

    sessions: str
    channel_report: str
    identity: str
    profile: str


def refresh_all(
    spark: SparkSession,
    raw: DataFrame,
    clauses: list[ChannelClause],
    tables: KeptTables,
    as_of: dt.date | str,
    start_date: dt.date | str = DEFAULT_START_DATE,
) -> DataFrame:
    """The whole daily run: sessions, channel report, identity graph and customer profile.

    Returns the profile. Missing tables are built in full. A run that has finished
    changes nothing when it is run again; the run is recorded with the session
    table. After a stop at any point the next run, of this day or a later one,
    completes all four tables. Until then identity and profile are those of the run
    before, each as a whole.
    """
    run = f"all-tables-{as_date(as_of).isoformat()}"
    tables_exist = all(table_exists(spark, path) for path in (tables.channel_report, tables.identity, tables.profile))
    if not (tables_exist and _finished(spark, tables.sessions, run)):
        sessions = refresh_session_table(spark, raw, clauses, tables.sessions, as_of, start_date=start_date)
        refresh_channel_report(spark, sessions, tables.channel_report)
        identity = refresh_identity(spark, sessions, tables.identity)
        refresh_profile(spark, sessions, identity, tables.profile, as_of)
        finish_run(spark, tables.sessions, run, RunWindow(None, None, as_date(start_date), as_date(as_of)))
    return read_table(spark, tables.profile)


def merge_profile_history(spark: SparkSession, profile: DataFrame, target: str, day: dt.date | str) -> DataFrame:
    """Merge the profile of a run day into the history kept at `target`, which may not exist yet.

    Profiles must come in the order of their days; merging the newest day again is allowed.
    """
    day = as_date(day)
    history = read_table(spark, target) if table_exists(spark, target) else None
    if history is not None:
        newest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("day")).first()["day"]
        if newest is not None and day < newest:
            raise ValueError(f"the history already holds {newest}, which is after {day}")
    write_snapshot(merge_snapshot(history, profile, day, "customer_id", TRACKED), target)
    return read_table(spark, target)


def _finished(spark: SparkSession, target: str, run: str) -> bool:
    text = read_text(spark, _record_path(spark, target, run))
    return bool(text) and bool(json.loads(text).get("finished"))


def add_device_days(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """Add events to the kept daily device summaries at `target`; returns the table.

    Adding the same events again changes no count, so a run that stopped is simply repeated.
    The table holds one small row per day and gets a new version each time.
    """
    days = device_days(staged)
    if table_exists(spark, target):
        days = merge_device_days(read_table(spark, target), days)
    write_snapshot(days, target)
    return read_table(spark, target)
