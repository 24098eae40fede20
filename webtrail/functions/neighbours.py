"""What comes before and after a row in a long history, without one task reading all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtrail.functions.timeutil import MICROS_PER_HOUR

#: Rows that a task keeps in memory to put them in order, for each direction of time.
ROWS_PER_TASK = 250_000


def add_nearest(
    rows: DataFrame, key: str, at: str, before: dict[str, Column] | None = None, after: dict[str, Column] | None = None
) -> DataFrame:
    """Add the nearest values before and after each row in its key's order of time.

    A key has at most one row per time `at` (epoch microseconds). Every value is NULL or grows
    with time: it is the time itself, or a struct that begins with it. `before` names the
    latest value of earlier rows and `after` the first value of later rows. They are found
    per hour of a key and then carried over its hours, so that a key with very many rows is
    shared by many tasks, whose number grows with the rows. `rows` is read several times and
    should be a stored table.
    """
    before, after = before or {}, after or {}
    slices = [key, "_hour"]
    sliced = rows.withColumn("_hour", F.floor(F.col(at) / F.lit(MICROS_PER_HOUR)))
    # Later rows are reached by the opposite order: a frame that only grows is computed in one pass.
    grows = lambda window, order: window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    nearest = lambda keys, time, columns: {
        name: (F.max if name in before else F.min)(value).over(
            grows(Window.partitionBy(*keys), F.col(time) if name in before else F.col(time).desc())
        )
        for name, value in columns.items()
    }
    values = before | after
    hours = sliced.groupBy(*slices).agg(
        *[(F.max if name in before else F.min)(value).alias(name) for name, value in values.items()]
    )
    carried = hours.select(
        *slices, *[c.alias(f"_far_{n}") for n, c in nearest([key], "_hour", {n: F.col(n) for n in values}).items()]
    )
    tasks = 1 + rows.count() // ROWS_PER_TASK
    near = sliced.repartition(tasks, *slices).withColumns({f"_near_{n}": c for n, c in nearest(slices, at, values).items()})
    return near.join(carried, slices).select(
        *rows.columns, *[F.coalesce(f"_near_{n}", f"_far_{n}").alias(n) for n in values]
    )
