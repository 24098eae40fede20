"""Fixity audit of web-archive replicas with Merkle trees.

Every record is hashed where it lies; ordered offset ranges of a file are hashed
over their records, larger ranges over smaller ones, then files, groups of files
and the whole archive. Two replicas are compared from the root down, and only
branches whose hashes differ are followed, so the audit of intact data ends at
the root and damage is found by reading few hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrail.sources.tables import RunScratch

#: Sizes of offset ranges as powers of two, smallest first: 256 KB, 4 MB, 64 MB, 1 GB.
RANGE_BITS = (18, 22, 26, 30)


def archive_record(url: Column, page_id: Column, body: Column) -> Column:
    """A page as the bytes of one WARC/1.0 resource record; NULL parts are empty."""
    payload = F.coalesce(body, F.lit("")).cast("binary")
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(header.cast("binary"), payload, F.lit("\r\n\r\n").cast("binary"))


def _leaves(records: DataFrame, side: str) -> DataFrame:
    return records.where(F.col("file").isNotNull() & F.col("offset").isNotNull()).select(
        "file",
        F.col("offset").cast("bigint").alias("offset"),
        F.lit(side).alias("side"),
        F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary")), 256).alias("hash"),
    )


def _digest(side: str) -> Column:
    """Hash over one replica's children in order; the list is as long as a node has children."""
    own = F.collect_list(F.when(F.col("side") == side, F.struct("place", "hash")))
    lines = F.transform(F.array_sort(own), lambda c: F.concat_ws(":", c["place"].cast("string"), c["hash"]))
    return F.when(F.size(own) > 0, F.sha2(F.array_join(lines, "\n"), 256))


def _parents(nodes: DataFrame, keys: list[Column], place: Column) -> DataFrame:
    """One node per key and replica over the nodes below it."""
    both = nodes.withColumn("place", place).groupBy(*keys).agg(
        _digest("left").alias("left"), _digest("right").alias("right")
    )
    names = [c for c in both.columns if c not in ("left", "right")]
    sides = F.explode(F.expr("map_filter(map('left', `left`, 'right', `right`), (k, v) -> v is not null)"))
    return both.select(*names, sides.alias("side", "hash"))


def _differing(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Nodes whose hashes differ, or that one replica lacks or has more often.

    The hashes of a place are compared by their number and the sum of their
    fingerprints, so any number of records at one place takes constant memory.
    """
    own = lambda name, value: F.when(F.col("side") == name, value)
    mark = F.xxhash64("hash").cast("decimal(38,0)")
    both = nodes.groupBy(*keys).agg(
        *[F.max(own(s, F.col("hash"))).alias(f"{s}_hash") for s in ("left", "right")],
        *[F.count(own(s, F.lit(1))).alias(f"{s}_count") for s in ("left", "right")],
        *[F.sum(own(s, mark)).alias(f"{s}_marks") for s in ("left", "right")],
    )
    return both.where((F.col("left_count") != F.col("right_count")) | (F.col("left_marks") != F.col("right_marks")))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Locate every record in which two replicas differ.

    Both have `file`, `offset` and `record` (bytes). Returns file, offset, damage
    (`changed`, `missing` in the right replica, or `extra` there) and both hashes. A
    place where one replica has more copies of a record counts as missing or extra. Rows without file or offset are in no place
    and are left out; a NULL record counts as empty. Equal replicas, also empty
    ones, give no rows.
    """
    scratch = RunScratch(left.sparkSession)
    leaves = scratch.materialize(_leaves(left, "left").unionByName(_leaves(right, "right")), "fixity-records")
    levels: list[tuple[DataFrame, list[str]]] = [(leaves, ["file", "offset"])]
    nodes, place = leaves, F.col("offset")
    for bits in RANGE_BITS:
        name = f"range_{bits}"
        below = F.shiftright("offset", bits) if bits == RANGE_BITS[0] else F.shiftright(place, bits - at)
        nodes = _parents(nodes, [F.col("file"), below.alias(name)], place)
        if bits == RANGE_BITS[0]:
            nodes = scratch.materialize(nodes, "fixity-ranges")
        levels.append((nodes, ["file", name]))
        place, at = F.col(name), bits
    files = _parents(nodes, [F.col("file")], place)
    levels.append((files, ["file"]))
    group = F.substring(F.sha2(F.col("file"), 256), 1, 3)
    groups = _parents(files, [group.alias("group")], F.col("file"))
    levels.append((groups, ["group"]))
    root = _parents(groups, [F.lit("archive").alias("archive")], F.col("group"))
    levels.append((root, ["archive"]))

    # How a node names its parent, from the root down to the records.
    up = [
        {"archive": F.lit("archive")}, {"group": group}, {"file": F.col("file")},
        *({"file": F.col("file"), f"range_{b}": F.shiftright(f"range_{a}", b - a)} for a, b in zip(RANGE_BITS[-2::-1], RANGE_BITS[:0:-1], strict=True)),
        {"file": F.col("file"), f"range_{RANGE_BITS[0]}": F.shiftright("offset", RANGE_BITS[0])},
    ]
    wrong = _differing(*levels.pop())
    for parent in up:
        nodes, keys = levels.pop()
        branch = {f"up_{name}": column for name, column in parent.items()}
        marked = wrong.select(*[F.col(name).alias(f"up_{name}") for name in parent])
        suspects = nodes.withColumns(branch).join(marked, list(branch), "left_semi")
        wrong = _differing(suspects, keys)
    fewer, more = F.col("right_count") < F.col("left_count"), F.col("right_count") > F.col("left_count")
    damage = F.when(fewer, "missing").when(more, "extra").otherwise("changed")
    return wrong.select("file", "offset", damage.alias("damage"), "left_hash", "right_hash")
