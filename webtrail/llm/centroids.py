"""Clustering vectors around centroids, with the dimensions dealt to different tasks.

Vectors are cut into blocks of dimensions and stored by block. In every round the
tasks of a block know only its slice of the centroids and compute exact partial
distances. The blocks of a vector are then added up, the nearest centroid wins, and
every block gets new means for its own slice. Only those means reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.llm.batches import map_batches
from webtrail.sources.tables import RunScratch

#: Dimensions of a block.
BLOCK = 16
#: Components are held within these limits, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def _blocks(vectors: DataFrame, dimensions: int, scratch: RunScratch) -> DataFrame:
    """One row per vector and block of dimensions: row, block, slice."""
    parts = -(-dimensions // BLOCK)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda n: F.slice("vector", n * BLOCK + 1, F.lit(BLOCK)))
    return scratch.materialize(vectors.select("row", F.posexplode(cut).alias("block", "slice")), "vector-blocks")


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of every vector: row, cluster, distance (squared). Ties go to the smaller number."""
    count = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Squared distances from every slice to the same slice of all centroids."""
        for batch in batches:
            block = np.array(batch.column("block"))
            out = np.empty((len(block), count), np.int64)
            for own in np.unique(block):
                part = centroids[:, own * BLOCK : (own + 1) * BLOCK]
                at = np.flatnonzero(block == own)
                x = np.array(batch.column("slice").take(pa.array(at)).flatten()).reshape(len(at), -1)
                for n in range(count):
                    out[at, n] = ((x - part[n]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, out.T)], names=["row", *names])

    names = [f"d{n}" for n in range(count)]
    added = (
        map_batches(blocks, partial, "row bigint, " + ", ".join(f"{n} bigint" for n in names))
        .groupBy("row")
        .agg(*[F.sum(n).alias(n) for n in names])
    )
    best = F.array_min(F.array(*[F.struct(F.col(name).alias("distance"), F.lit(n).alias("cluster")) for n, name in enumerate(names)]))
    return added.select("row", best.alias("best")).select("row", "best.cluster", "best.distance")


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid's block set to the mean of its vectors, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.get("slice", F.lit(n))).alias(f"s{n}") for n in range(BLOCK)]
    # One row per centroid and block comes back, however many vectors there are.
    rows = (
        blocks.join(nearest.select("row", "cluster"), "row")
        .groupBy("cluster", "block")
        .agg(F.count(F.lit(1)).alias("n"), *sums)
        .collect()
    )
    out = centroids.copy()
    for cluster, block, n, *totals in rows:
        part = out[cluster, block * BLOCK : (block + 1) * BLOCK]
        part[:] = [total // n for total in totals[: len(part)]]
    return out


def cluster(vectors: DataFrame, dimensions: int, clusters: int = 8, rounds: int = 10, seed: int = 0) -> DataFrame:
    """Assign vectors of whole numbers (`vec_id`, `vector`) to the nearest of `clusters` centroids.

    The first centroids are the vectors whose ids have the smallest digests (SHA-256 of
    seed and id); each of `rounds` then moves them to the means of their vectors.
    Returns vec_id, cluster, distance (squared), centroid (final), cluster_inertia and
    inertia (distances summed over the cluster and over all vectors). A vector that is
    NULL, of another length or with a NULL component is left out. Repeated rows stay
    and count each time. With fewer vectors than clusters there are as many centroids
    as vectors. Components are held within LARGEST either way.
    """
    spark = vectors.sparkSession
    scratch = RunScratch(spark)
    whole = F.transform("vector", lambda x: F.greatest(F.least(x.cast("bigint"), F.lit(LARGEST)), F.lit(-LARGEST)))
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull())
    rows = scratch.materialize(
        vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), "vec_id", whole.alias("vector")), "vectors"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(digest, "vec_id", "vector").limit(clusters).select("vector").collect()
    result = "vec_id bigint, cluster int, distance bigint, centroid array<bigint>, cluster_inertia bigint, inertia bigint"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([r["vector"] for r in first], np.int64)
    blocks = _blocks(rows, dimensions, scratch)
    for _ in range(rounds):
        moved = _moved(blocks, _nearest(blocks, centroids), centroids)
        if (moved == centroids).all():
            break  # further rounds change nothing
        centroids = moved
    nearest = scratch.materialize(_nearest(blocks, centroids), "vector-clusters")
    scratch.discard(blocks)
    # One row per centroid.
    totals = {r["cluster"]: r["total"] for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = spark.createDataFrame(
        [(n, centroids[n].tolist(), total) for n, total in totals.items()], "cluster int, centroid array<bigint>, cluster_inertia bigint"
    )
    return (
        rows.select("row", "vec_id")
        .join(nearest, "row")
        .join(F.broadcast(known), "cluster")
        .select("vec_id", "cluster", "distance", "centroid", "cluster_inertia", F.lit(sum(totals.values())).cast("bigint").alias("inertia"))
    )
