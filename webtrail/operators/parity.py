"""Comparing a table with the one it replaces, row by row and column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Doubles this close, relative to the larger, count as equal: sums differ in their last digits.
TOLERANCE = 1e-9


def _differs(new: Column, old: Column, kind: str) -> Column:
    same = new.eqNullSafe(old)
    if kind in ("double", "float"):
        near = F.abs(new - old) <= TOLERANCE * F.greatest(F.abs(new), F.abs(old))
        same = same | F.coalesce(near, F.lit(False))
    return ~same


def compare_tables(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of either table: keys, found (both, new or old) and differing (column names).

    Keys match if they are equal, NULL with NULL, and must be unique in each table. Values are
    equal under the same rule, lists element by element; doubles may differ by TOLERANCE. Both
    tables have the columns of `new`.
    """
    columns = {name: kind for name, kind in new.dtypes if name not in keys}
    packed = lambda table, side: table.select(*[F.col(k).alias(f"{side}_{k}") for k in keys], F.struct(*columns).alias(side))
    matches = reduce(Column.__and__, [F.col(f"new_{k}").eqNullSafe(F.col(f"old_{k}")) for k in keys])
    joined = packed(new, "new").join(packed(old, "old"), matches, "full_outer")
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    names = [F.when(_differs(F.col("new")[c], F.col("old")[c], kind), F.lit(c)) for c, kind in columns.items()]
    return joined.select(
        *[F.coalesce(f"new_{k}", f"old_{k}").alias(k) for k in keys],
        F.when(both, "both").when(F.col("old").isNull(), "new").otherwise("old").alias("found"),
        F.when(both, F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>")).alias("differing"),
    )


def unequal_rows(compared: DataFrame) -> DataFrame:
    """The keys found in one table only, and those with differing columns."""
    return compared.where((F.col("found") != "both") | (F.size("differing") > 0))


def parity_report(compared: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: matched keys, how many of them differ in it, and keys found in one table only."""
    found = F.col("found")
    counts = compared.agg(
        F.count_if(found == "both").alias("matched"),
        F.count_if(found == "old").alias("only_old"),
        F.count_if(found == "new").alias("only_new"),
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.array_contains("differing", c)).alias("differing")) for c in columns
        ]).alias("columns"),
    )
    return counts.select("matched", "only_old", "only_new", F.inline("columns")).select(
        "column_name", "matched", "differing", "only_old", "only_new"
    )
