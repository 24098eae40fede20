"""Reading the daily and intraday event export.

The export arrives as shards, one per property day (`yyyyMMdd`) plus intraday
shards (`intraday_yyyyMMdd`) for the open day. Shards may be stored as Parquet
with a `table_suffix` column, as folders partitioned by `table_suffix=...`,
or as one folder per shard table named `events_<suffix>` (the suffix then
comes from each file's path). The declared schema types the suffix as a
string, so a numeric-looking suffix is never read as an integer, and a filter
on it prunes partitions or row groups at the scan. Of folders named
`events_<suffix>`, `read_export` opens only those of the wanted days.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webtrail.functions.timeutil import as_date, shard_day, suffix_of
from webtrail.schemas import CHANNEL_RULES_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from webtrail.sources.tables import file_names, folder_names, publish_text, read_text

DAILY_TABLE = "ga_events"
INTRADAY_TABLE = "ga_events_intraday"
CHANNEL_RULES_TABLE = "channel_rules"

DEFAULT_START_DATE = dt.date(2021, 1, 1)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (`<dir>/<name>.parquet`)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Folder of one shard: `events_`, or the partition column's name, and the suffix, in
# which signs that folder names cannot hold are written as % and two digits.
SHARD_FOLDER = re.compile("(?:events_|table_suffix=)(.+)")
#: Dated suffixes, of daily and intraday shards.
DATED = re.compile("(?:intraday_)?([0-9]{8})")


#: Folder names that file paths show as they are.
PLAIN_NAME = re.compile("[A-Za-z0-9_=.-]+")


def _suffix_from_path(encoded: bool) -> Column:
    """The suffix of the shard folder that a row's file lies in, empty outside such folders.

    Decoding costs far more than reading the row, so it is left out unless names may be `encoded`.
    """
    suffix = F.regexp_extract("_metadata.file_path", f"{SHARD_FOLDER.pattern.replace('.+', '[^/]+')}/[^/]*$", 1)
    if not encoded:
        return suffix
    # Paths come as addresses, so what the name writes with % is encoded once more. A + is no blank here.
    plain = lambda name: F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(suffix, F.lit("%")), plain(plain(suffix))).otherwise(suffix)


def read_shards(
    spark: SparkSession, paths: str | Iterable[str], suffix_from_path: bool = False
) -> DataFrame:
    """Read export shards with the declared event schema, in export column order.

    With `suffix_from_path`, files without a `table_suffix` value take it from
    the shard folder they sit in.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # A path that is no shard folder itself may hold some with any names.
    names = [path.rstrip("/").rsplit("/", 1)[-1] for path in paths]
    encoded = not all(SHARD_FOLDER.fullmatch(name) and PLAIN_NAME.fullmatch(name) for name in names)
    df = spark.read.schema(EVENT_SCHEMA).parquet(*paths)
    if suffix_from_path:
        df = df.withColumn("table_suffix", F.coalesce(F.col("table_suffix"), F.nullif(_suffix_from_path(encoded), F.lit(""))))
    return df.select(*EVENT_COLUMNS)


def read_mixed_shards(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read shards whose columns changed over time, as one table with every column that any of them has.

    Columns and fields are matched by name. What a file lacks is NULL there. The declared columns
    come first, in export order and with their declared types, then all others.
    """
    paths = list(paths)
    stored = spark.read.option("mergeSchema", "true").parquet(*paths).schema
    others = [field for field in stored.fields if field.name not in EVENT_COLUMNS]
    return spark.read.schema(StructType(EVENT_SCHEMA.fields + others)).parquet(*paths)


def _replacements(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/_replaced"


def replaced_shards(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Shards of an export that were rewritten: where each now lies, None if nothing is left of it."""
    lists = [name for name in file_names(spark, _replacements(data_dir)) if name.endswith(".json")]
    return json.loads(read_text(spark, f"{_replacements(data_dir)}/{max(lists)}")) if lists else {}


#: Shard folders that one writing task keeps open, and the bytes each may hold back for a row group.
OPEN_SHARDS, ROW_GROUP_BYTES = 32, 16 << 20


def write_shards(rows: DataFrame, folder: str, file_rows: int = 0) -> None:
    """Write export rows to one folder per shard, files of at most `file_rows` rows if given.

    The tasks that read the rows write them, each to several open folders at once. Sorting
    them by shard, as Spark does otherwise, holds whole rows that take many times the memory
    of their files. Only a task that meets more than `OPEN_SHARDS` shards sorts the rest.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_SHARDS)
    try:
        writer = rows.write.option("maxRecordsPerFile", file_rows).option("parquet.block.size", ROW_GROUP_BYTES)
        writer.partitionBy("table_suffix").parquet(folder)
    finally:
        conf.set(setting, before)


def replace_shards(spark: SparkSession, data_dir: str, rows: DataFrame, suffixes: list[str]) -> list[str]:
    """Put `rows` in the place of the shards `suffixes`; returns the folders that are no longer read.

    All shards change at once, when the new list of replacements appears. The old folders
    stay, and with them the rows they hold, until their owner removes them.
    """
    before = shard_folders(spark, data_dir)
    number = 1 + len(file_names(spark, _replacements(data_dir)))
    folder = f"{_replacements(data_dir)}/{number:010d}-{uuid.uuid4().hex[:12]}"
    write_shards(rows.select(*EVENT_COLUMNS), folder)
    written = {unquote(SHARD_FOLDER.fullmatch(n)[1]): f"{folder}/{n}" for n in folder_names(spark, folder) if not n.startswith("_")}
    changed = replaced_shards(spark, data_dir) | {suffix: written.get(suffix) for suffix in suffixes}
    publish_text(spark, f"{folder}.json", json.dumps(changed))
    return [before[suffix] for suffix in suffixes if suffix in before]


def shard_folders(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The shard folders of an export, by suffix; rewritten shards where they now lie."""
    named = ((SHARD_FOLDER.fullmatch(name), name) for name in folder_names(spark, data_dir))
    found = {unquote(match[1]): f"{data_dir.rstrip('/')}/{name}" for match, name in named if match}
    if not found:
        return {}
    return {suffix: path for suffix, path in (found | replaced_shards(spark, data_dir)).items() if path}


def read_export(
    spark: SparkSession,
    data_dir: str,
    intraday: bool = True,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """The daily export, plus the intraday export when asked, as one set of shards.

    `first` and `last` name the days of daily shards that the caller is going to keep.
    When the export is a set of shard folders, no other folder is opened, so it may
    even be unreadable; in the other layouts the caller's filter on `table_suffix`
    prunes the scan by itself.
    """
    folders = shard_folders(spark, data_dir)
    if folders:
        lo = suffix_of(first) if first else ""
        hi = suffix_of(last) if last else "99991231"
        # Suffixes compare as text, as in `scan_date_window`: those of intraday shards lie outside all days.
        if first or last:
            wanted = [path for suffix, path in folders.items() if lo <= suffix <= hi]
        else:
            wanted = [path for suffix, path in folders.items() if intraday or not suffix.startswith("intraday_")]
        if not wanted:
            return spark.createDataFrame([], EVENT_SCHEMA).select(*EVENT_COLUMNS)
        return read_shards(spark, wanted, suffix_from_path=True)
    daily = read_shards(spark, table_path(data_dir, DAILY_TABLE))
    if not intraday:
        return daily
    return daily.unionByName(read_shards(spark, table_path(data_dir, INTRADAY_TABLE)))


def read_channel_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CHANNEL_RULES_SCHEMA).parquet(table_path(data_dir, CHANNEL_RULES_TABLE))


def scan_date_window(
    events: DataFrame,
    start_date: str | dt.date = DEFAULT_START_DATE,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Keep shards whose suffix lies between the yyyyMMdd forms of the two days.

    The comparison is on strings, so intraday suffixes (starting with a letter)
    fall outside any window of plain days.
    """
    lo = suffix_of(start_date)
    if as_of is None:
        return events.where(F.col("table_suffix") >= F.lit(lo))
    return events.where(F.col("table_suffix").between(F.lit(lo), F.lit(suffix_of(as_of))))


def scan_suffix_range(events: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Keep shards from day `lo` through day `hi`, inclusive."""
    return events.where(F.col("table_suffix").between(F.lit(suffix_of(lo)), F.lit(suffix_of(hi))))


def newest_shard_day(spark: SparkSession, data_dir: str) -> dt.date:
    """Day of the newest shard in the export, daily or intraday.

    This is the day the export is filling, i.e. what the current date is when
    a daily job runs against a live export; it is the default run day so that
    reruns over an archived export are reproducible.
    """
    folders = shard_folders(spark, data_dir)
    if folders:
        return max(dt.datetime.strptime(m[1], "%Y%m%d").date() for m in map(DATED.fullmatch, folders) if m)
    # One column is read, and only its few distinct values are parsed.
    suffixes = read_export(spark, data_dir).select("table_suffix").distinct()
    row = suffixes.agg(F.max(shard_day(F.col("table_suffix"))).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError(f"no dated shard found under {data_dir}")
    return row["d"]


def resolve_as_of(spark: SparkSession, data_dir: str, as_of: str | dt.date | None) -> dt.date:
    return newest_shard_day(spark, data_dir) if as_of is None else as_date(as_of)
