"""Orders of steps that many sessions share, found by growing them step by step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.functions.timeutil import MICROS_PER_HOUR
from webtrail.sources.tables import RunScratch

PURCHASE = "purchase"
#: Begins a new moment in a trail; the letters after it stand for event names and come later in Unicode.
MOMENT = " "


def session_trails(events: DataFrame, letters: DataFrame) -> DataFrame:
    """What sessions did, as text: `rest`, and the number of `sessions` in which it is the same.

    `letters` gives names (`event_name`) a `letter`; other names are left out. A trail has a
    blank and then the letters of the names for each time with events, in order. It is put
    together per hour first, so a session with very many events is shared by many tasks.
    """
    hour = F.floor(F.col("event_timestamp") / F.lit(MICROS_PER_HOUR)).alias("hour")
    hours = events.join(F.broadcast(letters), "event_name").groupBy("session_id", hour).agg(
        F.sort_array(F.collect_set(F.struct(F.col("event_timestamp").alias("at"), "letter"))).alias("steps")
    )
    joined = F.transform("steps", lambda step, n: F.when(
        (n > 0) & (F.get("steps", n - 1)["at"] == step["at"]), step["letter"]
    ).otherwise(F.concat(F.lit(MOMENT), step["letter"])))
    parts = hours.select("session_id", F.struct("hour", F.array_join(joined, "").alias("trail")).alias("part"))
    trails = parts.groupBy("session_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return trails.groupBy(F.array_join("parts.trail", "").alias("rest")).agg(F.count(F.lit(1)).alias("sessions"))


def frequent_event_sequences(staged: DataFrame, scratch: RunScratch, percent: int = 5) -> DataFrame:
    """Sequences of two or more event names that at least `percent` % of the sessions contain.

    A session contains a sequence if it has events with these names at strictly growing times; events without a name count for none.
    Per sequence: sessions, and then_purchase, those with a purchase after it.

    Whether a session contains a longer sequence depends only on what is left of its trail
    after the place where the shorter one can end first. So each round keeps the rests of the
    trails per frequent sequence, where they are, and counts the sequences that grow from there. A sequence whose beginning is rare is rare too and never grows.
    """
    events = scratch.materialize(
        staged.where(F.col("session_id").isNotNull()).select("session_id", "event_timestamp", "event_name"), "session-events"
    )
    named = scratch.materialize(events.select("session_id", "event_name").distinct(), "session-names")
    total = named.select("session_id").distinct().count()
    frequent = F.col("sessions") * 100 >= percent * total
    # Event names are a small vocabulary of the site, and only the frequent ones are fetched.
    by_name = named.groupBy("event_name").agg(F.count(F.lit(1)).alias("sessions")).where(frequent)
    names = sorted(r["event_name"] for r in by_name.collect() if r["event_name"] is not None)
    letters = {name: chr(ord(MOMENT) + n) for n, name in enumerate(dict.fromkeys([*names, PURCHASE]), start=1)}
    alphabet = staged.sparkSession.createDataFrame(list(letters.items()), "event_name string, letter string")

    parts = reached = scratch.materialize(
        session_trails(events, alphabet).select(F.lit("").alias("sequence"), "rest", "sessions"), "session-trails"
    )
    scratch.discard(events)
    scratch.discard(named)
    steps = F.explode(F.array(*[F.lit(letters[name]) for name in names]).cast("array<string>")).alias("letter")
    found = []
    while True:
        shorter = reached
        place = F.position("letter", "rest")
        ends = parts.select("*", steps).withColumn("place", place).where("place > 0")
        after = F.position(F.lit(MOMENT), "rest", "place")
        grown = ends.select(
            F.concat("sequence", "letter").alias("sequence"),
            F.when(after > 0, F.substr("rest", after)).otherwise("").alias("rest"),
            "sessions",
        )
        if found:
            # What is left without the first name is frequent too, or the whole is rare.
            tails = found[-1].select(F.col("sequence").alias("tail"))
            grown = grown.join(tails, F.substring("sequence", 2, 1_000_000) == F.col("tail"), "left_semi")
        reached = scratch.materialize(grown, "sequence-rests")
        buys = F.when(F.contains("rest", F.lit(letters[PURCHASE])), F.col("sessions")).otherwise(0)
        counts = scratch.materialize(
            reached.groupBy("sequence").agg(F.sum("sessions").alias("sessions"), F.sum(buys).alias("then_purchase")).where(frequent),
            "sequence-counts",
        )
        scratch.discard(shorter)
        found.append(counts)
        if counts.isEmpty():
            break
        parts = reached.join(counts.select("sequence"), "sequence")
    scratch.discard(reached)
    spelled = F.create_map(*[F.lit(text) for name, letter in letters.items() for text in (letter, name)])
    sequence = F.transform(F.sequence(F.lit(1), F.length("sequence")), lambda n: spelled[F.substr("sequence", n, F.lit(1))])
    longer = reduce(DataFrame.unionByName, found).where(F.length("sequence") > 1)
    return longer.select(sequence.alias("sequence"), "sessions", "then_purchase")
