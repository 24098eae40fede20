"""Shard layouts: a suffix column, suffix partition folders, or events_<suffix> folders."""

import datetime as dt
import glob
import tempfile
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from events import event, frame
from webtrail.sources.shards import DAILY_TABLE, newest_shard_day, read_export, read_shards, table_path, write_shards


def test_three_layouts_read_the_same_rows(spark, small_dir):
    rows = read_shards(spark, table_path(small_dir, DAILY_TABLE)).where(
        F.col("table_suffix").isin("20240110", "20240111")
    )
    expected = sorted(map(repr, rows.collect()))
    root = tempfile.mkdtemp(prefix="shards-")
    rows.write.partitionBy("table_suffix").parquet(f"{root}/by_partition")
    for suffix in ("20240110", "20240111"):
        rows.where(F.col("table_suffix") == suffix).drop("table_suffix").write.parquet(
            f"{root}/by_table/events_{suffix}"
        )
    partitioned = read_shards(spark, f"{root}/by_partition")
    assert dict(partitioned.dtypes)["table_suffix"] == "string"
    assert sorted(map(repr, partitioned.collect())) == expected
    named = read_shards(spark, [f"{root}/by_table/events_20240110", f"{root}/by_table/events_20240111"],
                        suffix_from_path=True)
    assert sorted(map(repr, named.collect())) == expected


def test_only_the_wanted_shard_folders_are_opened(spark, tmp_path):
    """The folder of another day holds no Parquet (made up here), so opening it would fail."""
    for day in ("20240110", "20240111"):
        rows = frame(spark, [event(f"2024-01-{day[-2:]} 10:00", "page_view")])
        rows.drop("table_suffix").write.parquet(str(tmp_path / f"events_{day}"))
    broken = tmp_path / "events_20240109"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a table")
    export = read_export(spark, str(tmp_path), first="2024-01-10", last="2024-01-11")
    assert sorted(r.table_suffix for r in export.collect()) == ["20240110", "20240111"]
    assert read_export(spark, str(tmp_path), first="2024-02-01").count() == 0
    assert newest_shard_day(spark, str(tmp_path)) == dt.date(2024, 1, 11)


def test_shard_names_are_read_back_exactly(spark, tmp_path):
    """Suffixes with signs that folder names cannot hold; several files per shard; rows repeated."""
    names = ["20240110", "intraday_20240110", "20240110/b c", "x%25y", "p+q", "ü=1"]
    rows = frame(spark, [event("2024-01-10 10:00", "page_view", suffix=name) for name in names for _ in range(6)])
    rows.repartition(3).write.partitionBy("table_suffix").parquet(str(tmp_path / "shards"))
    for folder in list((tmp_path / "shards").glob("table_suffix=*")):
        folder.rename(folder.with_name(folder.name.replace("table_suffix=", "events_")))
    read = lambda **days: sorted(r.table_suffix for r in read_export(spark, str(tmp_path / "shards"), **days).collect())
    assert read() == sorted(names * 6)
    assert read(first="2024-01-10", last="2024-01-11") == ["20240110"] * 6 + ["20240110/b c"] * 6


def test_plain_shard_names_are_not_decoded(spark, tmp_path, capsys):
    """Decoding the name for every row takes many times as long as reading the row."""
    for suffix, decoded in (("20240110", False), ("20240110 b", True)):
        root = tmp_path / suffix
        frame(spark, [event("2024-01-10 10:00", "page_view")]).drop("table_suffix").write.parquet(str(root / f"events_{suffix}"))
        export = read_export(spark, str(root))
        assert [r.table_suffix for r in export.collect()] == [suffix]
        export.explain()
        assert ("decode" in capsys.readouterr().out) == decoded


def test_an_unreadable_file_counts_only_inside_the_window(spark, tmp_path):
    for day in ("20240110", "20240111"):
        frame(spark, [event("2024-01-10 10:00", "page_view")]).drop("table_suffix").write.parquet(str(tmp_path / f"events_{day}"))
    (tmp_path / "events_20240111" / "part-9.parquet").write_text("made up, not a table")
    assert read_export(spark, str(tmp_path), first="2024-01-09", last="2024-01-10").count() == 1
    with pytest.raises(Exception, match="part-9"):
        read_export(spark, str(tmp_path), first="2024-01-10", last="2024-01-11").collect()


def test_shards_are_written_while_their_rows_are_read(spark, tmp_path):
    folder = str(tmp_path / "shards")

    def made_up(_):
        yield pd.DataFrame({"table_suffix": ["20240102", "20240101"] * 500, "text": "x" * 1000})
        # A task that sorts its rows first opens no file before it has all of them.
        end = time.monotonic() + 20
        while not (files := glob.glob(f"{folder}/**/*.parquet", recursive=True)) and time.monotonic() < end:
            time.sleep(0.1)
        yield pd.DataFrame({"table_suffix": ["20240103"], "text": [str(len(files))]})

    rows = spark.range(1).coalesce(1).mapInPandas(made_up, "table_suffix string, text string")
    write_shards(rows, folder, 300)
    written = spark.read.schema("text string, table_suffix string").parquet(folder)
    assert {r[0]: r[1] for r in written.groupBy("table_suffix").count().collect()} == {"20240101": 500, "20240102": 500, "20240103": 1}
    assert int(written.where("table_suffix = '20240103'").first()["text"]) > 0
    assert len(glob.glob(f"{folder}/table_suffix=20240101/*.parquet")) == 2
