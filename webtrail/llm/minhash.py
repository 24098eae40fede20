"""Near-duplicate texts: b-bit MinHash signatures, band buckets, confirmed links.

Every text becomes the set of its distinct word shingles. Texts with equal sets
form one class, and its smallest id stands for all of them. Representatives that
share a band of their MinHash signature meet in a bucket; the low bits of the
minima, packed into words, give a similarity estimate by counting bits. Texts
connected by promising estimates form a suspected group, in which links are
confirmed on the full shingle sets, so each set is read once and moved to its group
alone. Buckets and groups of any size are split into cells of bounded size in which
every pair still meets, and a cell returns only a spanning forest of its links,
never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrail.llm.batches import add_columns, prepare_workers, texts_of
from webtrail.operators.identity import connected_components
from webtrail.sources.tables import RunScratch

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 4
MINIMA = BANDS * ROWS
LOW_BITS = 4
#: Representatives per part of a bucket; a cell holds one or two parts.
PART = 256
#: Columns of the shingle incidence matrix handled at once.
COLUMNS = 8192

_seeded = np.random.default_rng(20)
_BYTE = _seeded.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _seeded.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_TURN = _seeded.integers(1, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A to Z are lower-cased; words are what ASCII blanks separate. With fewer
    words than a shingle has, the whole sequence is the only one; without any
    word the set is empty.
    """
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    solid = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # A word's hash is the difference of two running sums, moved to place 0.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for n in range(size):
        out += words[n : n + count] * _PLACE[n]
    return np.unique(_mixed(out))


def _signature(found: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys, and the low bits of all minima as packed bit planes."""
    minima = np.empty(MINIMA, np.uint64)
    for n, turn in enumerate(_TURN):
        minima[n] = (found * turn).min()
    mixed = _mixed(minima)
    bands = mixed.reshape(BANDS, ROWS) @ _PLACE[:ROWS]
    low = (mixed[None, :] >> np.arange(LOW_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return _mixed(bands).view(np.int64), np.packbits(low.astype(np.uint8), axis=1).tobytes()


def sketch(df: DataFrame, text: str = "text") -> DataFrame:
    """Add per text: number of shingles, a key of its set, band keys and packed low bits.

    The last three are NULL for texts without words.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, keys, bands, bits = [], [], [], []
        for one in texts_of(batch, text):
            found = shingles(one)
            sizes.append(len(found))
            if len(found):
                band, low = _signature(found)
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                bands.append(band)
                bits.append(low)
            else:
                for column in (keys, bands, bits):
                    column.append(None)
        return [
            pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary()),
        ]

    return add_columns(df, "n_shingles bigint, set_key binary, bands array<bigint>, low_bits binary", compute)


def estimated(bits: np.ndarray) -> np.ndarray:
    """Similarity of all pairs from packed low bits (text, plane, byte), corrected for chance hits."""
    differ = np.zeros((len(bits), len(bits)), np.int32)
    for at in range(bits.shape[2]):
        byte = np.zeros(differ.shape, np.uint8)
        for plane in range(bits.shape[1]):
            column = bits[:, plane, at]
            byte |= column[:, None] ^ column[None, :]
        differ += np.bitwise_count(byte)
    chance = 0.5**LOW_BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def margin(similarity: float) -> float:
    """Four standard deviations of the estimate at a similarity."""
    return 4 * math.sqrt(similarity * (1 - similarity) / MINIMA) / (1 - 0.5**LOW_BITS)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, exactly, in slices of bounded size."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # the others are in no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        out += part @ part.T
    return out


def forest(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect whatever a symmetric link matrix connects, without cycles."""
    left = np.ones(len(links), bool)
    for root in range(len(links)):
        if not left[root]:
            continue
        left[root] = False
        queue = [root]
        while queue:
            at = queue.pop()
            found = np.flatnonzero(links[at] & left)
            left[found] = False
            queue.extend(found.tolist())
            yield from ((at, int(n)) for n in found)


def _meetings(rows: DataFrame, group: str, *others: str) -> DataFrame:
    """Rows (cell, doc_id, others) in which every two members of a group meet.

    `parts` tells into how many parts a group is split; there is a cell for every
    two of them.
    """
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts"))
    return (
        rows.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "doc_id", *others
        )
    )


def _parts(members: str) -> Column:
    return F.ceil(F.col(members) / PART).cast("int").alias("parts")


def suspected_groups(sketches: DataFrame, similarity: float, scratch: RunScratch) -> DataFrame:
    """Groups (vertex, component) that hold both ends of every link of at least `similarity`.

    `sketches` has one row per distinct set. Band buckets with the same members
    count once.
    """
    least = similarity - margin(similarity)

    def promising(table: pa.Table) -> pa.Table:
        bits = np.frombuffer(b"".join(table["low_bits"].to_pylist()), np.uint8).reshape(len(table), LOW_BITS, -1)
        return _edges(table, estimated(bits) >= least)

    rows = sketches.select(
        "doc_id", "low_bits", F.posexplode("bands").alias("band", "value")
    ).select("doc_id", "low_bits", F.xxhash64("band", "value").alias("bucket"))
    buckets = (
        rows.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", _parts("n"))
    )
    cells = _meetings(rows.join(buckets, "bucket"), "bucket", "low_bits")
    return connected_components(cells.groupBy("cell").applyInArrow(promising, "u bigint, v bigint"), scratch)


def _edges(table: pa.Table, linked: np.ndarray) -> pa.Table:
    ids = table["doc_id"].to_pylist()
    pairs = [(ids[a], ids[b]) for a, b in forest(linked)]
    return pa.table({"u": pa.array([p[0] for p in pairs], pa.int64()), "v": pa.array([p[1] for p in pairs], pa.int64())})


def links(docs: DataFrame, sketches: DataFrame, percent: int, scratch: RunScratch, text: str = "text") -> DataFrame:
    """Confirmed links (u, v) that connect every pair of texts of at least `percent` similarity."""

    def confirmed(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        both = common_shingles(sets)
        return _edges(table, 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))

    def shingle_sets(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shingles(t).tobytes() for t in texts_of(batch, text)], pa.binary())]

    prepare_workers(docs)
    groups = suspected_groups(sketches, percent / 100, scratch).withColumnRenamed("vertex", "doc_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).select("component", _parts("n"))
    # The suspects grow with the corpus, so the join never relies on broadcasting them.
    suspects = docs.select("doc_id", text).join(groups.join(sizes, "component").hint("merge"), "doc_id")
    sets = add_columns(suspects, "shingles binary", shingle_sets)
    return _meetings(sets, "component", "shingles").groupBy("cell").applyInArrow(confirmed, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, percent: int = 80, text: str = "text") -> DataFrame:
    """Groups of near-duplicate texts, one row per document.

    Two texts are linked if 100 times the size of their sets' intersection is at
    least `percent` times that of the union. Returns doc_id, n_shingles,
    component_id (the smallest id reachable over links) and kept (whether the
    document has that id). Texts without words are linked with nothing.
    Rows that share an id are one document. A row without an id cannot be named in a
    group, so it is linked with nothing and kept.
    """
    scratch = RunScratch(docs.sparkSession)
    sketches = scratch.materialize(
        sketch(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text), text)
        .drop(text)
        .withColumn("set_key", F.when(F.col("doc_id").isNotNull(), F.col("set_key"))),
        "near-sketches",
    )
    classes = (
        sketches.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    )
    first = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    edges = links(docs, first, percent, scratch, text)
    components = connected_components(edges, scratch).select(
        F.col("vertex").alias("first_id"), "component"
    )
    group = F.coalesce("component", "first_id", "doc_id")
    kept = F.coalesce(group == F.col("doc_id"), F.lit(True))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(classes.join(components, "first_id", "left"), "set_key", "left")
        .select("doc_id", "n_shingles", group.alias("component_id"), kept.alias("kept"))
    )
