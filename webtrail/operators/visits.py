"""Sessions for events that arrive without a session number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.functions.neighbours import add_nearest
from webtrail.sources.tables import RunScratch

#: A longer pause between two events of a device ends its visit.
PAUSE_MICROS = 30 * 60 * 1_000_000
EARLIER, LATER, NEW = "earlier", "later", "new"


def restore_session_ids(staged: DataFrame, scratch: RunScratch) -> DataFrame:
    """All staged events, with a session for each that has a device but no session number.

    Such an event takes the session of the latest event of its visit at or before its time
    that has one (`origin` earlier), else of the first later one (later). Of several at one
    time the smallest id counts. A visit without any session gets one named after the device
    and the visit's first second (new). `origin` is NULL for events left as they are: those
    that had a session, and those without a device. Only events without a session are shuffled
    whole, and of the others only the times of devices that have such events.
    """
    device, at = "fpc_id", "event_timestamp"
    lacking = F.col(device).isNotNull() & F.col("session_id").isNull()
    devices = scratch.materialize(staged.where(lacking).select(device).distinct(), "devices-to-restore")
    moments = scratch.materialize(
        staged.join(devices, device, "left_semi").groupBy(device, at).agg(
            F.min("session_id").alias("known"), F.bool_or(F.col("session_id").isNull()).alias("lacking")
        ),
        "device-moments",
    )
    pause = F.col(at) - F.col("previous")
    visits = scratch.materialize(
        add_nearest(moments, device, at, before={"previous": F.col(at)})
        .withColumn("begins", F.when(F.col("previous").isNull() | (pause > PAUSE_MICROS), F.col(at))),
        "device-visits",
    )
    known = F.when(F.col("known").isNotNull(), F.struct(at, "known"))
    placed = add_nearest(
        visits, device, at,
        before={"began": F.col("begins"), "last": known},
        after={"ends": F.col("begins"), "next": known},
    ).withColumn("began", F.coalesce("begins", "began"))
    earlier = F.coalesce("known", F.when(F.col(f"last.{at}") >= F.col("began"), F.col("last.known")))
    later = F.when(F.col("ends").isNull() | (F.col(f"next.{at}") < F.col("ends")), F.col("next.known"))
    named = F.concat(device, F.lit("."), F.unix_seconds(F.timestamp_micros("began")).cast("string"))
    found = scratch.materialize(
        placed.where("lacking").select(
            device, at,
            F.coalesce(earlier, later, named).alias("session_id"),
            F.when(earlier.isNotNull(), EARLIER).when(later.isNotNull(), LATER).otherwise(NEW).alias("origin"),
        ),
        "restored-sessions",
    )
    for table in (devices, moments, visits):
        scratch.discard(table)

    restored = staged.where(lacking).drop("session_id").join(found, [device, at])
    return staged.where(~lacking).withColumn("origin", F.lit(None).cast("string")).unionByName(restored)
