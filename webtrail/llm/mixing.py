"""Mixing sources to target weights by a proportionally fair schedule.

Training reads documents in blocks of one source. A source of weight w gets its
n-th block released at time (n - 1) / w and due at n / w, and the released block
with the earliest deadline goes next. With weights in whole shares of a cycle this
schedule keeps every source within one block of its target at all times, and it
repeats every cycle, so one cycle is planned once and joined to the documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source in a row.
BLOCK = 8
#: Slots of a cycle, unless there are more sources than a quarter of them.
CYCLE = 1000
#: Shares grow with the number of documents to this power: below 1, small sources gain.
SMOOTHING = 0.7
#: Documents numbered by one task at a time.
NUMBERED_TOGETHER = 1000


def shares(weights: dict[str | None, float], cycle: int = CYCLE) -> dict[str | None, int]:
    """Whole slots per cycle for each source, at least one, by largest remainders."""
    cycle = max(cycle, 4 * len(weights))
    total = sum(weights.values())
    spare = cycle - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s is not None, s or ""))
    for source in order[: cycle - sum(out.values())]:
        out[source] += 1
    return out


def cycle_plan(slots: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """(source, block within the cycle, slot): earliest deadline first among released blocks."""
    cycle = sum(slots.values())
    released = sorted(
        (n * cycle // share, -(-(n + 1) * cycle // share), rank, n, source)
        for rank, (source, share) in enumerate(slots.items())
        for n in range(share)
    )
    ready: list[tuple] = []
    plan, at = [], 0
    for slot in range(cycle):
        while at < len(released) and released[at][0] <= slot:
            heapq.heappush(ready, released[at][1:])
            at += 1
        _, _, n, source = heapq.heappop(ready)
        plan.append((source, n, slot))
    return plan


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Give every document its `position` in the mix, and tell whether the mix is `on_target` there.

    All documents stay. Positions are unique, with gaps where a source has run
    out; from the first such gap on `on_target` is false. Within a source the
    order is a shuffle that is the same on every run. NULL is a source of its
    own. Without `weights` a source's weight is its size to the power SMOOTHING;
    a source that `weights` does not name gets the smallest weight given.
    """
    spark = docs.sparkSession
    # One row per source: the catalogue of the mix, not the data.
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return docs.withColumns({"position": F.lit(0).cast("bigint"), "on_target": F.lit(True)})
    least = min(weights.values()) if weights else 0.0
    slots = shares({s: weights.get(s, least) if weights else n**SMOOTHING for s, n in sizes.items()})
    plan = cycle_plan(slots)
    cycle = len(plan)
    slot_of = {(source, n): slot for source, n, slot in plan}
    # The first block that a source can no longer fill ends the exact part.
    full = {s: n // BLOCK for s, n in sizes.items()}
    end = min(full[s] // slots[s] * cycle + slot_of[s, full[s] % slots[s]] for s in sizes)

    catalogue = spark.createDataFrame(
        [(s, slots[s], -(-n // NUMBERED_TOGETHER)) for s, n in sizes.items()],
        "_mix_source string, _mix_share int, _mix_parts int",
    )
    places = spark.createDataFrame(plan, "_mix_source string, _mix_turn int, _mix_slot int")
    order = F.xxhash64("doc_id")
    rows = (
        docs.join(F.broadcast(catalogue), F.col("source").eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_part", F.pmod(order, F.col("_mix_parts")))
        .withColumn("_mix_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .drop("_mix_source")
    )
    # Documents are numbered within small parts; a part starts where the parts before it end.
    keys = ["_mix_key", "_mix_part"]
    before = Window.partitionBy("_mix_key").orderBy("_mix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_mix_n"))
        .select(*keys, F.coalesce(F.sum("_mix_n").over(before), F.lit(0)).alias("_mix_before"))
    )
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(order, "doc_id"))
    block = F.floor(F.col("_mix_nth") / BLOCK)
    slot = F.floor(F.col("_mix_block") / F.col("_mix_share")) * cycle + F.col("_mix_slot")
    return (
        rows.withColumn("_mix_number", number)
        .join(offsets, keys)
        .withColumn("_mix_nth", F.col("_mix_before") + F.col("_mix_number") - 1)
        .withColumn("_mix_block", block)
        .join(
            F.broadcast(places),
            F.col("source").eqNullSafe(F.col("_mix_source"))
            & (F.col("_mix_block") % F.col("_mix_share") == F.col("_mix_turn")),
        )
        .withColumn("_mix_at", slot)
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("position", "on_target")],
            (F.col("_mix_at") * BLOCK + F.col("_mix_nth") % BLOCK).cast("bigint").alias("position"),
            (F.col("_mix_at") < end).alias("on_target"),
        )
    )
