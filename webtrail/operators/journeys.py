"""Customer journeys: which channels led to a purchase, and what each is worth.

A customer's sessions are put in order without one task holding them all: places,
neighbours and running sums are worked out per customer and day first, then carried
over the customer's days, which are few.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtrail.sources.tables import RunScratch

DIRECT = "direct"
START, CONVERSION, NONE = "start", "conversion", "none"
#: Order of a customer's sessions; a NULL session id comes first.
ORDER = ["session_start_at", "session_id", "fpc_id"]
DAY = ["customer_id", "session_date"]


def _within_day() -> Window:
    return Window.partitionBy(*DAY).orderBy(*ORDER)


def _earlier_days() -> Window:
    return Window.partitionBy("customer_id").orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1)


def ordered_sessions(stitched: DataFrame) -> DataFrame:
    """Stitched sessions with their place in the customer's order.

    Adds place (from 1), before (the session before: channel, converts; NULL for the
    first), final (no session follows) and not_direct (channel of the latest session so
    far that isn't direct). A session converts if it has a purchase.
    """
    sessions = stitched.select(
        *DAY, *ORDER,
        F.col("session_channel_grouping").alias("channel"),
        F.coalesce(F.col("transactions") > 0, F.lit(False)).alias("converts"),
        F.coalesce("transaction_value", F.lit(0.0)).alias("value"),
    )
    own = F.struct("channel", "converts")
    order = F.struct(*ORDER)
    other = F.when(F.col("channel") != DIRECT, F.col("channel"))
    days = sessions.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.max_by(own, order).alias("_last"),
        F.max(F.when(other.isNotNull(), F.struct(order.alias("order"), "channel")))["channel"].alias("_not_direct"),
    )
    next_day = F.lead("session_date").over(Window.partitionBy("customer_id").orderBy("session_date"))
    carried = days.select(
        *DAY,
        F.coalesce(F.sum("_sessions").over(_earlier_days()), F.lit(0)).alias("_earlier"),
        F.last("_last").over(_earlier_days()).alias("_before_day"),
        F.last("_not_direct", ignorenulls=True).over(_earlier_days()).alias("_not_direct_before"),
        "_sessions",
        next_day.isNull().alias("_last_day"),
    )
    within = _within_day()
    placed = sessions.withColumns({
        "_number": F.row_number().over(within),
        "_before": F.lag(own).over(within),
        "_not_direct": F.last(other, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)),
    })
    return placed.join(carried, DAY).select(
        *DAY, *ORDER, "channel", "converts", "value",
        (F.col("_earlier") + F.col("_number")).alias("place"),
        F.coalesce("_before", "_before_day").alias("before"),
        (F.col("_last_day") & (F.col("_number") == F.col("_sessions"))).alias("final"),
        F.coalesce("_not_direct", "_not_direct_before").alias("not_direct"),
    )


def channel_attribution(stitched: DataFrame, scratch: RunScratch) -> DataFrame:
    """Credit for purchases and revenue per attribution model and channel.

    Every converting session gives a credit of 1, and its value, to channels of the
    customer's sessions up to it: to the `first`, to the `last` (its own), to the
    `last_non_direct` (its own if all were direct), or in equal parts to all of them
    (`linear`). A session's linear credit is a running sum from the customer's last
    session back, so paths of any length cost no more than their sessions.
    """
    sessions = scratch.materialize(ordered_sessions(stitched), "journeys")
    one = F.col("converts").cast("double")
    # What a conversion gives to the first session, and to each session of its path.
    gives = {
        "first": one, "first_value": one * F.col("value"),
        "each": one / F.col("place"), "each_value": one * F.col("value") / F.col("place"),
    }
    days = sessions.groupBy(*DAY).agg(*[F.sum(x).alias(f"_{name}") for name, x in gives.items()])
    # Later rows are reached by the opposite order: a frame that only grows is summed in one pass.
    later_days = Window.partitionBy("customer_id").orderBy(F.desc("session_date")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*DAY, *[F.coalesce(F.sum(f"_{n}").over(later_days), F.lit(0.0)).alias(f"_{n}") for n in gives])
    onwards = Window.partitionBy(*DAY).orderBy(*map(F.desc, ORDER)).rowsBetween(Window.unboundedPreceding, 0)
    summed = sessions.withColumns({n: F.sum(x).over(onwards) for n, x in gives.items()}).join(carried, DAY)
    total = lambda name: F.col(name) + F.col(f"_{name}")

    def credit(model: str, channel: Column, conversions: Column, revenue: Column) -> Column:
        return F.struct(
            F.lit(model).alias("model"), channel.alias("channel"), conversions.alias("conversions"), revenue.alias("revenue")
        )

    own = F.col("channel")
    first = F.col("place") == 1
    credits = F.array(
        credit("first", own, F.when(first, total("first")).otherwise(0.0), F.when(first, total("first_value")).otherwise(0.0)),
        credit("last", own, one, one * F.col("value")),
        credit("last_non_direct", F.coalesce("not_direct", own), one, one * F.col("value")),
        credit("linear", own, total("each"), total("each_value")),
    )
    return (
        summed.select(F.inline(credits))
        .where("conversions > 0")
        .groupBy("model", "channel")
        .agg(F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))
    )


def journey_steps(ordered: DataFrame) -> DataFrame:
    """How often one state of a journey follows another: step_from, step_to, steps.

    A journey runs from `start` over its sessions' channels to `conversion`, or to `none`
    when the customer's sessions end without one. After a conversion a new one starts.
    Channels are marked with a leading `=`, so that none is taken for another state.
    """
    state = lambda channel: F.concat(F.lit("="), F.coalesce(channel, F.lit("")))
    begins = F.col("before").isNull() | F.col("before.converts")
    entered = F.struct(
        F.when(begins, START).otherwise(state(F.col("before.channel"))).alias("step_from"), state(F.col("channel")).alias("step_to")
    )
    left = F.struct(
        state(F.col("channel")).alias("step_from"), F.when(F.col("converts"), CONVERSION).otherwise(NONE).alias("step_to")
    )
    ends = F.col("converts") | F.col("final")
    return (
        ordered.select(F.inline(F.when(ends, F.array(entered, left)).otherwise(F.array(entered))))
        .groupBy("step_from", "step_to")
        .agg(F.count(F.lit(1)).alias("steps"))
    )


def removal_effects(steps: dict[tuple[str, str], int]) -> dict[str, float]:
    """Per channel state, the share of conversions lost when every step into it leads to `none`.

    Solves the absorbing Markov chain exactly: chances of reaching `conversion` satisfy
    one linear equation per state. Empty when nothing converts.
    """
    states = sorted({a for a, _ in steps})
    at = {state: n for n, state in enumerate(states)}
    moves, wins = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (a, b), count in steps.items():
        if b == CONVERSION:
            wins[at[a]] = count
        elif b != NONE:
            moves[at[a], at[b]] = count
    if not wins.any():
        return {}
    leaving = np.zeros(len(states))
    for (a, _), count in steps.items():
        leaving[at[a]] += count
    moves, wins = moves / leaving[:, None], wins / leaving

    def chance(removed: int | None = None) -> float:
        left = moves.copy()
        if removed is not None:
            left[:, removed] = 0
        return float(np.linalg.solve(np.eye(len(states)) - left, wins)[at[START]])

    whole = chance()
    return {state: min(1.0, max(0.0, 1 - chance(n) / whole)) for state, n in at.items() if state != START}


def channel_removal_effects(stitched: DataFrame) -> DataFrame:
    """Data-driven attribution: what conversions would be lost without each channel.

    One row per channel: sessions, removal_effect, attribution_share (effects in
    proportion) and conversions (that share of all converting journeys). Without any
    conversion the first two are NULL and conversions is 0.
    """
    spark = stitched.sparkSession
    # One row per pair of channels that follow each other: the rules name few channels.
    steps = {(r.step_from, r.step_to): r.steps for r in journey_steps(ordered_sessions(stitched)).collect()}
    effects = removal_effects(steps)
    total = sum(effects.values())
    converted = sum(n for (_, b), n in steps.items() if b == CONVERSION)
    rows = []
    for state in sorted({b for _, b in steps} - {CONVERSION, NONE}):
        share = effects[state] / total if effects else None
        sessions = sum(n for (_, b), n in steps.items() if b == state)
        rows.append((state[1:], sessions, effects.get(state), share, (share or 0.0) * converted))
    return spark.createDataFrame(
        rows, "channel string, sessions bigint, removal_effect double, attribution_share double, conversions double"
    )
