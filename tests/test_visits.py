"""Sessions restored for events that lack one."""

import random

from pyspark.sql import functions as F

from webtrail.functions import neighbours
from webtrail.operators.visits import restore_session_ids
from webtrail.sources.tables import RunScratch

SCHEMA = "fpc_id string, event_timestamp long, session_id string, event_name string"
MINUTE = 60_000_000


def restored(spark, rows):
    with RunScratch(spark) as scratch:
        table = restore_session_ids(spark.createDataFrame(rows, SCHEMA), scratch)
        return sorted((tuple(r) for r in table.select("fpc_id", "event_timestamp", "event_name", "session_id", "origin").collect()), key=repr)


def expected(rows):
    """Every device's events one after the other."""
    result = []
    for device in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == device), key=lambda r: r[1])
        visits = []
        for row in mine:
            if not visits or row[1] - visits[-1][-1][1] > 30 * MINUTE:
                visits.append([])
            visits[-1].append(row)
        for visit in visits:
            known = [(t, s) for _, t, s, _ in visit if s is not None]
            for _, at, session, name in visit:
                origin = None
                if session is None and device is not None:
                    before, after = [k for k in known if k[0] <= at], [k for k in known if k[0] > at]
                    time = max(before)[0] if before else min(after)[0] if after else None
                    origin = "earlier" if before else "later" if after else "new"
                    session = min(s for t, s in known if t == time) if known else f"{device}.{visit[0][1] // 1_000_000}"
                result.append((device, at, name, session, origin))
    return sorted(result, key=repr)


def test_equals_a_walk_through_each_device(spark):
    # Made-up devices: pauses on both sides of 30 minutes, visits over hours, repeated rows and equal times.
    rng = random.Random(4)
    rows = []
    for device in ["a", "b", "c", None]:
        at = 1_704_000_000_500_000
        for n in range(150):
            at += rng.choice([0, 1, MINUTE, 29 * MINUTE, 30 * MINUTE, 30 * MINUTE + 1, 90 * MINUTE])
            session = None if device is None or rng.random() < 0.8 else f"{device}.{rng.randrange(5)}"
            rows.append((device, at, session, f"e{n % 3}"))
    rows += rows[::7]
    assert restored(spark, rows) == expected(rows)
    assert {origin for *_, origin in restored(spark, rows)} == {None, "earlier", "later", "new"}


def test_an_empty_export_stays_empty(spark):
    assert restored(spark, []) == []


def test_a_long_history_is_put_in_order_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_TASK", 1000)
    with RunScratch(spark) as scratch:
        rows = scratch.materialize(spark.range(20_000).select(F.lit("a").alias("device"), (F.col("id") * MINUTE).alias("at")), "rows")
        found = neighbours.add_nearest(rows, "device", "at", {"previous": F.col("at")}, {"next": F.col("at")})
        per_task = found.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum(F.col("next") - F.col("previous")).alias("span")
        ).collect()
    assert sum(r["span"] for r in per_task) == 2 * MINUTE * 19_998
    assert max(r["rows"] for r in per_task) < 3000
