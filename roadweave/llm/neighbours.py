"""Nearest vectors by the order in which they see a set of pivots.

Close vectors have the same pivots near them, in almost the same order.  So a vector is
represented by its nearest pivots in order.  Inverted files list, for each pivot, the vectors
that have it, with its place in their order.  A query reads the files of its own pivots
only, adds up how far the places differ (Spearman's footrule, a missing pivot counting as
last), and ranks the vectors by that.  The best are ranked again by their true distance.

Every vector is in an index of bounded size, and each block of queries meets each index in a
task.  A fixed share of an index is ranked again, so recall doesn't fall as tables grow.  Only the
pivots come from a sample, whose size is a parameter.

Vectors that are null, zero, of another length than most, or with null or non-finite
components take no part.  Of queries that repeat an id one counts; other rows that repeat one are
found like any others.  Columns other than `vec_id` and `embedding` are ignored.  Equal vectors are represented once in an index with their smallest
ids, as larger ids lose every tie.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadweave.llm.tiles import Search, search_blocks

#: Pivots drawn from all vectors by a hash, and how many of them represent a vector.
PIVOTS, NEAREST = 512, 64
#: Vectors in one index, and queries that it meets at once.
INDEXED = 20_000
#: Share of an index that is ranked by true distance, and the fewest vectors for each one asked for.
RANKED, FEWEST = 0.2, 20


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector can be compared."""
    v = F.col(column)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.filter(F.coalesce(fine, F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Nearest pivots of each vector, in order."""
    far = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    near = np.argpartition(far, min(NEAREST, len(pivots)) - 1, axis=1)[:, :NEAREST]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable"), 1)


class Index:
    """Inverted files over some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int):
        _, same = np.unique(np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).reshape(-1), return_inverse=True)
        order = np.lexsort((ids, same))
        same = same[order]
        order = order[np.arange(len(order)) - np.searchsorted(same, same) <= k]  # one more than asked for, as a query is no answer to itself
        order = order[np.argsort(ids[order])]
        self.ids, self.vectors = ids[order], vectors[order]
        seen = _orders(self.vectors, pivots)
        flat = seen.reshape(-1)
        by_pivot = np.argsort(flat, kind="stable")
        self.owner, self.place = np.divmod(by_pivot, seen.shape[1])
        self.file = np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1))

    def nearest(self, query: np.ndarray, order: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest found."""
        files = [slice(self.file[p], self.file[p + 1]) for p in order]
        owner = np.concatenate([self.owner[f] for f in files])
        close = np.concatenate([len(order) - np.abs(self.place[f] - r) for r, f in enumerate(files)])
        footrule = -np.bincount(owner, weights=close, minlength=len(self.ids))
        best = np.argsort(footrule, kind="stable")[: max(FEWEST * k, int(RANKED * len(self.ids)))]
        best = best[self.ids[best] != own]
        far = np.sqrt(((self.vectors[best] - query) ** 2).sum(1))
        first = np.lexsort((self.ids[best], far))[:k]
        return self.ids[best][first], far[first]


def _searcher(pivots: np.ndarray, k: int) -> Search:
    def search(asking: pa.Table, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = np.asarray(asking.column("vec_id")), _matrix(asking.column("vector").combine_chunks())
        rows = pa.Table.from_batches(parts).combine_chunks()
        index = Index(np.asarray(rows.column("vec_id")), _matrix(rows.column("vector").combine_chunks()), pivots, k)
        found = [index.nearest(q, o, i, k) for q, o, i in zip(queries, _orders(queries, pivots), ids.tolist())]
        near, far = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(near), pa.array(far)], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank, vec_id, score (distance)."""
    spark = vectors.sparkSession
    rows = usable(vectors).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).dropna(subset=["vec_id"])
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == length["n"])
    pivots = np.array([r["vector"] for r in rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()])
    asking = rows.filter("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = search_blocks(asking, rows.select("vec_id", "vector"), _searcher(pivots, k), "query_id long, vec_id long, score double", INDEXED)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth row of the `embeddings` table."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
