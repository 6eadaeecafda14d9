"""Group vectors around centroids, in whole numbers and therefore the same on every run.

Every round gives each vector to its nearest centroid, then moves each centroid to the mean of
its vectors.  Most centroids need no look.  By Ptolemy's inequality, the distances of a
vector and of a centroid to two fixed pivots bound the distance between them from below:
d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q).  Distances to the pivots are computed
once and stored with the vectors.  The centroid with the lowest bound is measured first, and
then those whose bound, lowered by more than rounding can add, is not above that distance.

A round is one pass over the stored table.  Tasks add up their vectors per centroid, so only
sums leave them.  Rounds end early once no centroid moves, as later ones would change nothing.

Vectors that are null, of another length than asked for, or with null or non-finite components
take no part, nor do those with components of 2^17 and more, whose distances would not fit 64
bits.  Repeated rows count as often as they stand there.  With fewer vectors than centroids
each starts one.  Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.stored import stored

#: Whole-number steps of a unit of a component.
SCALE = 1024
#: Vectors whose distances bound all others; every two of them give a bound.
PIVOTS = 5
#: Vectors compared at once.
ROWS = 2048

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def _far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two matrices."""
    return np.sqrt(((a[:, None, :].astype(np.float64) - b[None]) ** 2).sum(2))


class Nearest:
    """Finds the nearest centroid, with bounds from pairs of pivots."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.far = centroids, _far(centroids, pivots)
        apart = _far(pivots, pivots)
        self.pairs = [(p, q, apart[p, q]) for p in range(len(pivots)) for q in range(p) if apart[p, q] > 0]

    def bounds(self, far: np.ndarray) -> np.ndarray:
        """No more than the distance of each vector, given by its distances to the pivots, to each centroid."""
        least = np.zeros((len(far), len(self.centroids)))
        for p, q, apart in self.pairs:
            one, other = far[:, p, None] * self.far[:, q], far[:, q, None] * self.far[:, p]
            # each product is off by a few units in its last place at most
            np.maximum(least, (np.abs(one - other) - 1e-12 * (one + other)) / apart, out=least)
        return least * (1 - 1e-12)

    def find(self, vectors: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one on a tie, and its squared distance."""
        bound, every = self.bounds(far), np.arange(len(vectors))
        first = np.argmin(bound, axis=1)
        square = np.full(bound.shape, np.iinfo(np.int64).max)
        square[every, first] = best = ((vectors - self.centroids[first]) ** 2).sum(1)
        bound[every, first] = np.inf
        row, column = np.nonzero(bound**2 * (1 - 1e-12) <= best[:, None])
        square[row, column] = ((vectors[row] - self.centroids[column]) ** 2).sum(1)
        found = np.argmin(square, axis=1)
        return found, square[every, found]


def _assigned(nearest: Nearest, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            vectors = _matrix(part.column("vector"), np.int64)
            yield part, vectors, *nearest.find(vectors, _matrix(part.column("far"), np.float64))


def _measure(pivots: np.ndarray) -> Task:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = np.concatenate([_far(_matrix(batch.slice(at, ROWS).column("vector"), np.int64), pivots) for at in range(0, batch.num_rows, ROWS)])
                at = np.arange(0, far.size + 1, len(pivots), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(far.reshape(-1)))], ["vec_id", "vector", "far"])

    return measure


def _add_up(nearest: Nearest) -> Task:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(nearest.centroids), np.int64)
        total = np.zeros_like(nearest.centroids)
        for _, vectors, cluster, _ in _assigned(nearest, batches):
            count += np.bincount(cluster, minlength=len(count))
            np.add.at(total, cluster, vectors)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(held, total.shape[1])), pa.array(np.tile(np.arange(total.shape[1]), len(held))), pa.array(np.repeat(count[held], total.shape[1])), pa.array(total[held].reshape(-1))], ["cluster", "position", "count", "total"])

    return add_up


def _label(nearest: Nearest) -> Task:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, square in _assigned(nearest, batches):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(square)], ["vec_id", "cluster", "distance"])

    return label


def _moved(rows: DataFrame, nearest: Nearest) -> np.ndarray:
    """Centroids at the floor of the mean of their vectors; those without any stay."""
    added = rows.mapInArrow(_add_up(nearest), "cluster long, position long, count long, total long")
    # at most one row per centroid and component comes to the driver
    sums = added.groupBy("cluster", "position").agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    centroids = nearest.centroids.copy()
    for r in sums:
        centroids[r["cluster"], r["position"]] = int(r["total"]) // r["count"]
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of every vector, and the final centroids."""
    spark = vectors.sparkSession
    v = F.col("embedding")
    fine = (F.size(v) == length) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(2**17)))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = vectors.filter(F.coalesce(fine, F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(max(clusters, PIVOTS)).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, length), np.int64)
    start = np.array([r["vector"] for r in first], np.int64)
    centroids, pivots = start[:clusters], start[:PIVOTS]
    rows = stored(rows.mapInArrow(_measure(pivots), "vec_id long, vector array<int>, far array<double>"), "pivot-distances")
    for _ in range(rounds):
        moved = _moved(rows, Nearest(centroids, pivots))
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return rows.mapInArrow(_label(Nearest(centroids, pivots)), "vec_id long, cluster int, distance long"), centroids


def cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of the `embeddings` table, with the spread of each and a hash of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    found = stored(found, "clusters")
    spread = {r["cluster"]: int(r["spread"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, s, sum(spread.values()), digest[c]) for c, s in spread.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
