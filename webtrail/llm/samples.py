"""Bounded samples that are the same on every run, chosen by the lowest hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hashes are counted in so many ranges (a power of two) before any are ranked.
RANGE_BITS = 12


def lowest_hashes(rows: DataFrame, order: str, most: int, *groups: str) -> DataFrame:
    """The `most` lowest different values of the 64-bit hash `order`, per group: groups and `order`.

    Ranges of hashes are counted first. Only the lowest ranges that hold enough values
    are ranked, so no task sorts all rows of a group and equal rows take one place.
    """
    found = rows.select(*groups, order).distinct().withColumn("_range", F.shiftright(order, 64 - RANGE_BITS))
    lower = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        found.groupBy(*groups, "_range")
        .count()
        .withColumn("_lower", F.coalesce(F.sum("count").over(lower), F.lit(0)))
        .where(F.col("_lower") < most)
        .select(*groups, "_range")
    )
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(order))
    # At most 2 ** RANGE_BITS ranges per group, so this side is safe to broadcast.
    return (
        found.join(F.broadcast(ranges), [*groups, "_range"])
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= most)
        .select(*groups, order)
    )
