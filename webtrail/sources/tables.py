"""Writing and reading the tables the jobs build.

Tables are Parquet folders. Time-series tables are partitioned by a DATE
column and refreshed by replacing whole day partitions through Spark's dynamic
overwrite; snapshot tables get a new version in a folder of its own. A version
counts from the moment its name appears among the published ones, which is one
small file, so readers find a whole table at every moment. A rerun with the
same arguments is the recovery after a failed run.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.functions.timeutil import as_date


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and job-owned tables.

    This is the cluster's `spark.checkpoint.dir`. Only a local-mode session
    without one gets a fresh folder of its own (a local session has no other
    machine to share with).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs keep their tables there"
            )
        root = tempfile.mkdtemp(prefix="webtrail-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for a table this run creates."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class RunScratch:
    """Intermediate tables one run writes under the shared work folder.

    `materialize` writes a DataFrame and reads it back, which cuts lineage and
    lets several consumers share one computation; the copy survives the loss
    of executors. `discard` and leaving a `with` block delete only folders
    this object created.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []
        # The tables themselves are kept, so that their ids stay theirs.
        self.folders: dict[int, tuple[DataFrame, str]] = {}

    def materialize(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        path = new_table_path(self.spark, name)
        write_new(df, path, partition_by)
        self.paths.append(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.folders[id(table)] = (table, path)
        return table

    def discard(self, table: str | DataFrame) -> None:
        """Delete a folder of this run, named by its path or by the table read from it."""
        path = table if isinstance(table, str) else self.folders.pop(id(table), (None, None))[1]
        if path in self.paths:
            fs, hpath = _hadoop_path(self.spark, path)
            fs.delete(hpath, True)
            self.paths.remove(path)

    def keep(self, path: str) -> None:
        """Leave a folder in place when the run ends (its DataFrame is returned)."""
        if path in self.paths:
            self.paths.remove(path)

    def close(self) -> None:
        for path in list(self.paths):
            self.discard(path)

    def __enter__(self) -> "RunScratch":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def _published(spark: SparkSession, path: str) -> list[str]:
    """Names of a table's published versions, oldest first."""
    return file_names(spark, f"{path.rstrip('/')}/_published")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder with a table's newest published version; `path` itself for a plain Parquet folder."""
    names = _published(spark, path)
    return f"{path.rstrip('/')}/_versions/{names[-1]}" if names else path.rstrip("/")


def old_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of versions that are not current: replaced ones, and those of runs that stopped.

    The library leaves them in place, because readers may still use them and an
    unpublished one may belong to a run in progress. Their owner removes them.
    """
    current = current_version(spark, path)
    folders = [f"{path.rstrip('/')}/_versions/{name}" for name in folder_names(spark, f"{path.rstrip('/')}/_versions")]
    return [folder for folder in folders if folder != current]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one data file.

    Only a missing or empty folder counts as no table; a failed read is raised.
    """
    fs, hpath = _hadoop_path(spark, current_version(spark, path))
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        inside = files.next().getPath().toUri().getPath().removeprefix(hpath.toUri().getPath())
        if not any(part.startswith(("_", ".")) for part in inside.split("/")):
            return True
    return False


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below `path`, in order; none when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in `path`, in order; none when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile() and not st.getPath().getName().startswith(".")
    )


def newest_partition(spark: SparkSession, path: str, column: str) -> dt.date | None:
    """Largest value of a DATE partition column (reads only footers), None if empty."""
    if not table_exists(spark, path):
        return None
    row = read_table(spark, path).agg(F.max(column).alias("m")).first()
    return None if row is None or row["m"] is None else as_date(row["m"])


def clustered(df: DataFrame, partition_by: str, cluster_by: list[str] | None) -> DataFrame:
    """Bring the rows of a partition value together before a partitioned write.

    Each write task then covers one or a few day folders instead of every day
    (tasks x days small files otherwise). The rebalance needs no sample of the
    rows, which would compute them twice, and adaptive execution splits a large
    day over several tasks. Each file is ordered by the cluster columns.
    """
    return df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *(cluster_by or []))


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder for a new version of the table at `path`, published when the block ends.

    Until then, and after an error or a stop, readers find the version before it.
    """
    names = _published(spark, path)
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
    fs, new = _hadoop_path(spark, f"{path.rstrip('/')}/_versions/{name}")
    try:
        yield new.toString()
    except BaseException:
        fs.delete(new, True)
        raise
    fs.create(_hadoop_path(spark, f"{path.rstrip('/')}/_published/{name}")[1], False).close()


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: list[str] | None = None,
    check: Callable[[DataFrame], object] | None = None,
) -> None:
    """Publish a new version of the whole table; `df` may read the version before it.

    `check` gets the written rows first. If it raises, the version is not published.
    """
    with new_version(df.sparkSession, path) as folder:
        write_new(df, folder, partition_by, cluster_by)
        if check:
            check(df.sparkSession.read.parquet(folder))


def write_new(
    df: DataFrame, folder: str, partition_by: str | None = None, cluster_by: list[str] | None = None
) -> None:
    """Write a table to a folder that does not exist yet."""
    if partition_by:
        clustered(df, partition_by, cluster_by).write.partitionBy(partition_by).parquet(folder)
    else:
        df.write.parquet(folder)


def _partition_files(spark: SparkSession, path: str, column: str, day: dt.date) -> frozenset[str]:
    """Names of the data files in one day partition (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, f"{path.rstrip('/')}/{column}={day.isoformat()}")
    if not fs.exists(hpath):
        return frozenset()
    return frozenset(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if not st.getPath().getName().startswith(("_", "."))
    )


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    column: str,
    days: list[dt.date] | None = None,
    cluster_by: list[str] | None = None,
) -> None:
    """Replace exactly the day partitions in `days` with the rows of `df`.

    `df` must only hold rows of those days. Days with rows are replaced by a
    dynamic partition overwrite. A listed day that gets no new rows keeps its
    old files through that overwrite, so it is then overwritten with an empty
    partition and ends empty instead of keeping stale rows. Which days got
    rows is read from the partition folders' file listings, so `df` is
    computed once.
    """
    path = current_version(spark, path)
    days = sorted(set(days or []))
    before = {day: _partition_files(spark, path, column, day) for day in days}
    (
        clustered(df, column, cluster_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    empty_schema = df.drop(column).schema
    for day in days:
        files = _partition_files(spark, path, column, day)
        if files and files == before[day]:
            empty = spark.createDataFrame([], empty_schema)
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={day.isoformat()}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a run record) through the cluster file system."""
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see only when it is complete."""
    folder, name = path.rsplit("/", 1)
    write_text(spark, f"{folder}/.{name}", text)
    fs, hidden = _hadoop_path(spark, f"{folder}/.{name}")
    if not fs.rename(hidden, _hadoop_path(spark, path)[1]):
        raise OSError(f"cannot publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, None when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest published version of a table, or a plain Parquet folder."""
    return spark.read.parquet(current_version(spark, path))
