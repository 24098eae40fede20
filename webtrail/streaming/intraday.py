"""Live tables from the intraday export, with Structured Streaming.

The intraday export is read as a stream of appended files with the declared
event schema. Progress lives in a checkpoint folder, so a stopped stream
restarted with the same checkpoint neither loses nor repeats rows:

* staging and de-duplication write through the file sink, whose commit log
  makes the output exactly-once;
* the live session table, channel report and hourly revenue are maintained
  in `foreachBatch`. A micro-batch builds partial session rows from its own
  events and merges them into the live rows of the same sessions (every
  session measure is mergeable), so a batch reads only the sessions it
  touches, never the earlier events. Each live row records the last batch
  merged into it, which makes a replayed batch exact. The days whose
  sessions changed are then recomputed in the channel report; hourly revenue
  (distinct buyers do not merge) is recomputed for the touched days from the
  stored purchase events, a small fraction of all events.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webtrail.functions.channels import ChannelClause
from webtrail.functions.timeutil import as_date, utc_date, utc_date_of_timestamp, utc_hour
from webtrail.operators.reports import channel_daily
from webtrail.operators.sessions import build_sessions, merge_sessions, session_inputs
from webtrail.operators.shards import row_digest
from webtrail.operators.staging import stage_events
from webtrail.schemas import EVENT_COLUMNS, EVENT_SCHEMA, SESSION_KEYS
from webtrail.sources.tables import _hadoop_path, new_table_path, read_table, read_text, table_exists, write_text

# Column of a live session row: the last micro-batch merged into it.
LAST_BATCH = "_last_batch"
# Day folder, always empty, that shows the columns of a live table without rows.
NO_DAY = "1970-01-01"


def read_intraday_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The intraday export as a stream of appended files, with the declared schema.

    `path` is the export folder; a single file is watched through its folder
    with a file-name filter, since a file stream source lists a folder.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path).select(*EVENT_COLUMNS)


def stream_staged_events(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Stage intraday rows (keys added, internal traffic dropped) and append them to `output`."""
    writer = (
        stage_events(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def stream_event_dedup(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Keep the first copy of each distinct row (all columns equal, NULL equal to NULL).

    The state holds the digests of all rows seen, so no copy comes too late and
    no late first copy is lost. It grows by a digest per row; keep it in the
    RocksDB state store for long-running streams.
    """
    deduped = stream.withColumn("_row", row_digest()).dropDuplicates(["_row"]).drop("_row")
    writer = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


@dataclass
class LiveTables:
    """Folders of the tables kept live from the intraday stream."""

    events: str
    sessions: str | None = None
    channel_report: str | None = None
    hourly_revenue: str | None = None


def _replace_partitions_from(spark: SparkSession, rows: DataFrame, target: str, column: str,
                             scratch_root: str, days: list | None = None) -> None:
    """Replace the day partitions in `days` (or those present in `rows`) with `rows`.

    `rows` may be computed from `target` itself. Spark cannot overwrite a
    folder it is reading in the same job, so the new partitions are written
    to a scratch folder of this run first and copied over from there with a
    dynamic partition overwrite. A listed day without rows is overwritten
    with an empty partition, so it does not keep stale rows.
    """
    scratch = f"{scratch_root}/merge-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").partitionBy(column).parquet(scratch)
    staged = spark.read.schema(rows.schema).parquet(scratch)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(target)
    )
    if days:
        written = _dates(staged.select(column))
        fs, _ = _hadoop_path(spark, target)
        for day in sorted(set(days) - set(written)):
            folder = f"{target.rstrip('/')}/{column}={day.isoformat()}"
            _, hfolder = _hadoop_path(spark, folder)
            if fs.exists(hfolder):
                spark.createDataFrame([], rows.drop(column).schema).write.mode("overwrite").parquet(folder)
    fs, hpath = _hadoop_path(spark, scratch)
    fs.delete(hpath, True)


def _dates(df: DataFrame) -> list:
    """The distinct days of a one-column frame (a handful per micro-batch)."""
    return sorted({r[0] for r in df.distinct().collect() if r[0] is not None})


class IntradayUpdater:
    """`foreachBatch` handler keeping the live tables up to date."""

    def __init__(self, spark: SparkSession, tables: LiveTables, clauses: list[ChannelClause], scratch_root: str):
        self.spark = spark
        self.tables = tables
        self.clauses = clauses
        self.scratch_root = scratch_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        inputs = session_inputs(stage_events(batch))
        if self.tables.sessions:
            self._update_sessions(inputs, batch_id)
        if self.tables.hourly_revenue:
            self._update_hourly_revenue(inputs, batch_id)

    def _stored(self, df: DataFrame, kind: str, batch_id: int) -> DataFrame:
        """Write a batch's values under its batch id (a replay overwrites them) and read them back."""
        path = f"{self.tables.events}/{kind}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _update_sessions(self, inputs: DataFrame, batch_id: int) -> None:
        """Merge the batch's partial sessions into the live rows of the same sessions.

        Each live row records the last batch merged into it, so a replayed
        batch skips the rows that already hold it and the merge is exact.
        """
        spark = self.spark
        target = self.tables.sessions
        # The merged rows and their days are stored before the target changes. A
        # replay after a stop copies them again instead of merging again.
        plan = f"{self.tables.events}/merged/plan-{batch_id}.json"
        planned = json.loads(read_text(spark, plan) or "{}")
        if not planned.get("days"):
            rows, days = self._merged_sessions(inputs, batch_id)
            if not days:
                return
            rows = self._stored(rows, "merged", batch_id)
            write_text(spark, plan, json.dumps({"days": [d.isoformat() for d in days], "schema": rows.schema.json()}))
        else:
            schema = StructType.fromJson(json.loads(planned["schema"]))
            rows = spark.read.schema(schema).parquet(f"{self.tables.events}/merged/batch_id={batch_id}")
            days = [as_date(d) for d in planned["days"]]
        _replace_partitions_from(spark, rows, target, "session_date", self.scratch_root, days)
        if self.tables.channel_report:
            self._update_channel_report(days)
        write_text(spark, plan, "{}")

    def _merged_sessions(self, inputs: DataFrame, batch_id: int) -> tuple[DataFrame, list]:
        """The new content of every day that the batch's sessions are or were on."""
        spark = self.spark
        partial = self._stored(build_sessions(inputs, self.clauses, keep_touch_time=True), "sessions", batch_id)
        touched = partial.select(*SESSION_KEYS)
        target = self.tables.sessions
        if table_exists(spark, target):
            current = read_table(spark, target)
            old = current.join(touched, _same_session(current, touched), "left_semi")
            applied = old.where(F.col(LAST_BATCH) >= batch_id)
            pending = old.where(F.col(LAST_BATCH) < batch_id).drop(LAST_BATCH)
            fresh = partial.join(applied, _same_session(partial, applied), "left_anti")
            merged = merge_sessions(pending.unionByName(fresh), self.clauses)
            rows = merged.withColumn(LAST_BATCH, F.lit(batch_id)).unionByName(applied)
            days = _dates(old.select("session_date").unionByName(rows.select("session_date")))
            kept = current.where(F.col("session_date").isin(days)).join(
                touched, _same_session(current, touched), "left_anti"
            )
            rows = kept.unionByName(rows)
        else:
            rows = merge_sessions(partial, self.clauses).withColumn(LAST_BATCH, F.lit(batch_id))
            days = _dates(partial.select("session_date"))
        return rows, days

    def _update_channel_report(self, days: list) -> None:
        spark = self.spark
        sessions = read_table(spark, self.tables.sessions)
        affected = sessions.where(F.col("session_date").isin(days))
        report = channel_daily(affected)
        _replace_partitions_from(spark, report, self.tables.channel_report, "date", self.scratch_root, days)

    def _update_hourly_revenue(self, inputs: DataFrame, batch_id: int) -> None:
        """Recompute the days the batch's purchases fall in from all stored purchases.

        Only purchase events are stored, with the three values the report reads.
        """
        fresh = self._stored(
            inputs.where(F.col("event_name") == "purchase").select(
                "event_name", "event_timestamp", "fpc_id", "revenue"
            ),
            "purchases",
            batch_id,
        )
        days = fresh.select(utc_date(F.col("event_timestamp")).alias("_day")).distinct()
        purchases = self.spark.read.schema(fresh.schema).parquet(f"{self.tables.events}/purchases")
        affected = purchases.withColumn("_day", utc_date(F.col("event_timestamp"))).join(days, "_day", "left_semi")
        report = hourly_revenue(affected, revenue="revenue").withColumn(
            "_day", utc_date_of_timestamp(F.col("hour"))
        )
        _replace_partitions_from(self.spark, report, self.tables.hourly_revenue, "_day", self.scratch_root)


def _same_session(left: DataFrame, right: DataFrame) -> list:
    return [left[k].eqNullSafe(right[k]) for k in SESSION_KEYS]


def hourly_revenue(staged: DataFrame, revenue: str = "ecommerce.purchase_revenue") -> DataFrame:
    """Purchases, revenue and distinct buyers per UTC hour."""
    purchases = staged.where(F.col("event_name") == "purchase")
    return purchases.groupBy(utc_hour(F.col("event_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(revenue).alias("revenue"),
        F.count_distinct("fpc_id").alias("buyers"),
    )


def _create(spark: SparkSession, rows: DataFrame, target: str, column: str) -> None:
    """Create a live table without rows, so that readers find its columns before anything happens."""
    if not table_exists(spark, target):
        empty = spark.createDataFrame([], rows.drop(column).schema)
        empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{column}={NO_DAY}")


def create_live_tables(spark: SparkSession, tables: LiveTables, clauses: list[ChannelClause]) -> None:
    """Create the live tables that do not exist yet, with all their columns."""
    inputs = session_inputs(stage_events(spark.createDataFrame([], EVENT_SCHEMA)))
    sessions = merge_sessions(build_sessions(inputs, clauses, keep_touch_time=True), clauses)
    if tables.sessions:
        _create(spark, sessions.withColumn(LAST_BATCH, F.lit(0)), tables.sessions, "session_date")
    if tables.channel_report:
        _create(spark, channel_daily(sessions), tables.channel_report, "date")
    if tables.hourly_revenue:
        _create(spark, hourly_revenue(inputs, revenue="revenue"), tables.hourly_revenue, "_day")


def run_live_tables(
    spark: SparkSession,
    stream: DataFrame,
    tables: LiveTables,
    clauses: list[ChannelClause],
    checkpoint: str,
    available_now: bool = True,
):
    """Start the `foreachBatch` stream maintaining `tables`; returns the streaming query.

    The tables can be read from then on, also before the first event.
    """
    create_live_tables(spark, tables, clauses)
    scratch_root = new_table_path(spark, "live-scratch")
    updater = IntradayUpdater(spark, tables, clauses, scratch_root)
    writer = stream.writeStream.foreachBatch(updater).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")

