"""Capped, de-duplicated id lists and per-group first/last/mode helpers.

An id list holds each distinct id once with the latest time it was seen,
newest first (ties by id descending), at most `limit` entries, and is NULL
when empty. It is built in two bounded steps instead of one unbounded
`collect_list`:

1. `groupBy(keys, list, id).agg(max(ts))` — de-duplicates with partial
   aggregation and spreads a heavy group over as many tasks as it has ids;
2. `row_number() <= limit` over (keys, list) — Spark runs it as a partial
   top-k before the shuffle and a final one after, so at most `limit` rows per
   group and map task cross the network.

Only the surviving rows are collected, so no task holds more than `limit`
entries per list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_LIMIT = 100


def latest_id_rows(
    rows: DataFrame,
    keys: list[str],
    kind: str = "_kind",
    ident: str = "_id",
    ts: str = "_ts",
    limit: int = ID_LIMIT,
) -> DataFrame:
    """The newest `limit` distinct ids per (keys, kind), each with its latest time.

    NULL ids are kept as one entry; filter them out first where they do not count.
    """
    dedup = rows.groupBy(*keys, kind, ident).agg(F.max(ts).alias(ts))
    newest = Window.partitionBy(*keys, kind).orderBy(F.col(ts).desc(), F.col(ident).desc())
    return (
        dedup.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= limit)
        .drop("_rank")
    )


def non_empty(array: Column) -> Column:
    """NULL instead of an empty array."""
    return F.when(F.size(array) > 0, array)


def collect_id_list(
    name: str, kind: str = "_kind", ident: str = "_id", ts: str = "_ts"
) -> Column:
    """Aggregate the rows of list `name` into array<struct<timestamp, id>>, newest first."""
    entry = F.struct(F.col(ts).alias("timestamp"), F.col(ident).alias("id"))
    collected = F.collect_list(F.when(F.col(kind) == F.lit(name), entry))
    return non_empty(F.sort_array(collected, asc=False)).alias(name)


def list_entries(df: DataFrame, keys: list[str], list_col: str, kind: str) -> DataFrame:
    """Explode an id list column into (keys, kind, id, ts) rows."""
    return df.select(*keys, F.explode(list_col).alias("_e")).select(
        *keys,
        F.lit(kind).alias("_kind"),
        F.col("_e.id").alias("_id"),
        F.col("_e.timestamp").alias("_ts"),
    )


def first_value(value: str, order: str) -> Column:
    """Value at the smallest `order` among non-NULL values; ties by the smaller value."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value).alias("v"))))[
        "v"
    ]


def last_value(value: str, order: str) -> Column:
    """Value at the largest `order` among non-NULL values; ties by the larger value."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value).alias("v"))))[
        "v"
    ]


def most_frequent(value: str) -> Column:
    """Commonest value in the group; NULL is counted and can win; ties by the smallest.

    `mode` skips NULLs, so values are encoded as strings first: NULL becomes
    '' and any other value gets a one-character prefix. The encoding keeps
    the order (NULL below every value) and `mode(..., deterministic=True)`
    returns the smallest of tied values. The buffer holds one counter per
    distinct value.
    """
    encoded = F.when(F.col(value).isNull(), F.lit("")).otherwise(
        F.concat(F.lit("v"), F.col(value).cast("string"))
    )
    winner = F.mode(encoded, deterministic=True)
    return F.when(winner != "", F.substring(winner, 2, 1 << 30))
