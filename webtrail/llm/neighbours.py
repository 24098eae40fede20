"""Near-duplicate vectors by counting collisions of one-dimensional projections.

All vectors are projected onto many random directions and sorted along each. A
pair collides on a direction when one lies in the window centred on the other;
pairs that collide often enough are verified by their cosine. Window and count
follow from the similarity sought and the recall wanted: the difference of a pair
at that similarity, seen along a random direction, is normally distributed.

Only vectors of one label are compared. As labels grow, the signs of a few further
projections divide them into cells, in several ways, so that a near pair shares a
cell in at least one way and cells keep their size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.llm.batches import prepare_workers
from webtrail.operators.identity import connected_components
from webtrail.sources.tables import RunScratch

PROJECTIONS = 64
#: Half a window, in standard deviations of the difference of a pair at the least similarity.
HALF_WINDOW = 1.2
#: Share of such pairs that the collision count, and that the cells, may each miss.
MISSED = 0.004
#: Vectors of a label that stay together, and vectors in one part of a cell.
TOGETHER, PART = 2048, 512


@dataclass(frozen=True)
class Settings:
    """Sizes that follow from the least cosine and the largest label."""

    cosine: float
    signs: int  # projections whose signs name a cell
    ways: int  # how often the vectors are divided

    @property
    def half_window(self) -> float:
        return HALF_WINDOW * math.sqrt(2 - 2 * self.cosine)

    @property
    def least_hits(self) -> int:
        """Largest count that all but MISSED of the pairs at the least cosine reach."""
        p = 2 * NormalDist().cdf(HALF_WINDOW) - 1
        below, hits = 0.0, 0
        while True:
            below += math.comb(PROJECTIONS, hits) * p**hits * (1 - p) ** (PROJECTIONS - hits)
            if below > MISSED:
                return hits
            hits += 1


def settings(cosine: float, largest_label: int) -> Settings:
    signs = max(0, math.ceil(math.log2(max(1, largest_label) / TOGETHER)))
    same = (1 - math.acos(cosine) / math.pi) ** signs
    ways = 1 if same == 1 else math.ceil(math.log(MISSED) / math.log(1 - same))
    return Settings(cosine, signs, ways)


def collisions(queries: np.ndarray, points: np.ndarray, half_window: float) -> np.ndarray:
    """On how many projections each point lies in the window around each query."""
    hits = np.zeros((len(queries), len(points)), np.uint8)
    rank = np.empty(len(points), np.uint16)  # a part has far fewer than 65,536 vectors
    for n in range(queries.shape[1]):
        order = np.argsort(points[:, n])
        rank[order] = np.arange(len(points), dtype=np.uint16)
        along = points[order, n]
        first = np.searchsorted(along, queries[:, n] - half_window, "left").astype(np.uint16)
        last = np.searchsorted(along, queries[:, n] + half_window, "right").astype(np.uint16)
        # Ranks before the window wrap around to large numbers, so one test does for both ends.
        hits += rank[None, :] - first[:, None] < (last - first)[:, None]
    return hits


def _forest(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Indexes of links that connect what all links connect, without cycles."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for n, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            kept.append(n)
    return kept


def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).normal(size=(dimensions, count))


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # against overflow of the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of one label, one row per vector.

    Returns vec_id, n_links (other vectors linked to it), component_id (the
    smallest id reachable over links) and kept (whether the vector has that id).
    Links nothing: a NULL label, a vector that is NULL, empty, zero or holds NULL
    or a non-finite number. `vec_id` must be unique. Equal vectors of a label are
    compared once, and count as often as they occur. Vectors of different length
    are not compared.
    """
    spark = vectors.sparkSession
    prepare_workers(vectors)
    scratch = RunScratch(spark)
    values = F.col("embedding").cast("array<double>")
    usable = (
        F.col("label").isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", values.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    same = ["label", "vector"]
    classes = scratch.materialize(
        rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    chosen = settings(cosine, largest)

    def cell_names(batches):
        """The cell of every vector for each way of dividing."""
        for batch in batches:
            cells = []
            for one in batch.column("vector").to_pylist():
                x = np.array(one)
                side = (x / np.abs(x).max()) @ _directions(len(x), max(1, chosen.signs * chosen.ways), 1) > 0
                side = side[: chosen.signs * chosen.ways].reshape(chosen.ways, chosen.signs)
                cells.append((side @ (1 << np.arange(chosen.signs))).astype(np.int64))
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    def linked(table: pa.Table) -> pa.Table:
        units = _units(table["vector"])
        spots = (units @ _directions(units.shape[1], PROJECTIONS, 2)).astype(np.float32)
        ids, copies = (np.array(table[c]) for c in ("first_id", "copies"))
        own, cells, way = np.array(table["own"]), np.array(table["cells"].to_pylist()), table["way"][0].as_py()
        a, b = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        mixed = table["mixed"][0].as_py()  # a cell of two parts holds the pairs across them
        if mixed and own.min() == own.max():
            a = a[:0]
        often = collisions(spots[a], spots[b], chosen.half_window) >= chosen.least_hits
        x, y = np.nonzero(often)
        x, y = a[x], b[y]
        if not mixed:
            x, y = x[x < y], y[x < y]
        # A pair that shares cells in several ways counts in the first of them.
        new = ~(cells[x, :way] == cells[y, :way]).any(axis=1)
        x, y = x[new], y[new]
        near = np.empty(len(x), bool)
        for at in range(0, len(x), 65536):
            part = slice(at, at + 65536)
            near[part] = np.einsum("ij,ij->i", units[x[part]], units[y[part]]) >= cosine
        x, y = x[near], y[near]
        links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        some, tree = np.flatnonzero(links), _forest(x, y)
        return pa.table({
            "u": pa.array(np.concatenate([ids[some], ids[x[tree]]]), pa.int64()),
            "v": pa.array([None] * len(some) + ids[y[tree]].tolist(), pa.int64()),
            "links": pa.array(np.concatenate([links[some], np.zeros(len(tree))]).astype(np.int64)),
        })

    named = classes.mapInArrow(
        cell_names, "label " + classes.schema["label"].dataType.simpleString()
        + ", vector array<double>, first_id bigint, copies bigint, cells array<bigint>",
    )
    named = scratch.materialize(named, "vector-cells").withColumn("length", F.size("vector"))
    spread = named.select("*", F.posexplode("cells").alias("way", "cell"))
    cell = ["label", "length", "way", "cell"]
    parts = spread.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 0")
    # Every two parts of a cell meet in one task, and every part meets itself.
    meeting = (
        spread.join(parts, cell)
        .withColumn("own", F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "first_id", "copies", "vector", "cells", "way", "own", (F.col("own") != F.col("other")).alias("mixed"),
            F.xxhash64(*cell, F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
        )
    )
    found = scratch.materialize(
        meeting.groupBy("meeting").applyInArrow(linked, "u bigint, v bigint, links bigint"), "vector-links"
    )
    counts = found.groupBy(F.col("u").alias("first_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("v is not null").select("u", "v"), scratch).select(
        F.col("vertex").alias("first_id"), "component"
    )
    known = classes.join(counts, "first_id", "left").join(components, "first_id", "left")
    group = F.coalesce("component", "first_id", "vec_id")
    joined = rows.where("usable").join(known, same, "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), group.alias("component_id")
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
