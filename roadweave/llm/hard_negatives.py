"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

The score of two vectors is their inner product, in whole numbers.  Anchors that stand close
to each other give almost the same scores.  So the anchors of a task form a minimum spanning
tree.  Scores at a parent, plus or minus the length of the edge times the length of the other
vector, bound the scores at its child.  Only vectors whose bounds overlap the scores that an
anchor still looks for are scored exactly, and their exact scores bound those further down.

Each block of anchors meets each block of vectors once, in a task of bounded memory.  A first pass finds the positives of every anchor,
a second the negatives within the window that each positive gives.  Only the best few of
every tile go on.

Rows without a label or with a vector that is null, or has null or non-finite components, take
no part.  Nor do vectors of another length than most, or with components of 2^19 and more,
whose scores would not fit 64 bits.  Of rows that repeat an id one counts.  Equal scores go by the
smaller id.  Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadweave.llm.stored import stored
from roadweave.llm.tiles import search_blocks

#: Whole-number steps of a unit of a component.
SCALE = 256
#: Anchors, and vectors, that meet in a task; anchors of a tree.
TILE, TREE = 8192, 1024

POSITIVES = "anchor_id long, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"

#: An anchor's number, the rows scored for it, and their scores.
Found = Iterator[tuple[int, np.ndarray, np.ndarray]]


class Tree:
    """Anchors joined by their shortest links, to bound the scores of one by those of another."""

    def __init__(self, anchors: np.ndarray):
        self.anchors = anchors
        points, n = anchors.astype(np.float64), len(anchors)
        self.size = np.sqrt((points**2).sum(1))
        self.parent, self.edge, self.order = np.full(n, -1), np.full(n, np.inf), [0]
        outside = np.ones(n, bool)
        for _ in range(n - 1):
            last = self.order[-1]
            outside[last] = False
            far = np.sqrt(((points - points[last]) ** 2).sum(1))
            closer = outside & (far < self.edge)
            self.edge[closer], self.parent[closer] = far[closer], last
            self.order.append(int(np.argmin(np.where(outside, self.edge, np.inf))))
        self.children = np.bincount(self.parent[self.parent >= 0], minlength=n)

    def overlapping(self, rows: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray) -> Found:
        """For each anchor, the rows whose bounds overlap its window, and their exact scores.

        `low` and `high` are read when an anchor's turn comes.
        """
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting = self.children.copy()
        for k in self.order:
            above = int(self.parent[k])
            if above < 0:
                near, least, most = np.arange(len(rows)), np.zeros(len(rows)), np.zeros(len(rows))
            else:
                # a little wider than exact arithmetic asks for
                width = size * (self.edge[k] + 1e-12 * (self.edge[k] + self.size[k])) + 1e-6
                least, most = bounds[above][0] - width, bounds[above][1] + width
                near = np.flatnonzero((most >= low[k]) & (least <= high[k]))
                waiting[above] -= 1
                if not waiting[above]:
                    del bounds[above]
            if 4 * len(near) > len(rows):  # cheaper than picking out most rows
                scores = rows @ self.anchors[k]
                least[:] = most[:] = scores
                scores = scores[near]
            else:
                scores = rows[near] @ self.anchors[k]
                least[near] = most[near] = scores
            if waiting[k]:
                bounds[k] = least, most
            yield k, near, scores.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, more_scores: np.ndarray, more_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of both lists, ties by smaller id."""
    scores, ids = np.concatenate([scores, more_scores]), np.concatenate([ids, more_ids])
    first = np.lexsort((ids, -scores))[:k]
    return scores[first], ids[first]


class _Tile:
    """Anchors of one tile, and the best found for them so far."""

    def __init__(self, anchors: pa.Table):
        self.ids, self.labels = (np.asarray(anchors.column(c).combine_chunks()) for c in ("vec_id", "label"))
        self.vectors = _matrix(anchors.column("vector").combine_chunks())
        order = np.argsort(self.labels, kind="stable")
        self.groups = self._groups(order)
        self.trees = [Tree(self.vectors[g]) for g in self.groups]

    def _groups(self, order: np.ndarray) -> list[np.ndarray]:
        return [order[i : i + TREE] for i in range(0, len(order), TREE)]


class PositiveTile(_Tile):
    """Best rows of the anchors' own labels."""

    schema = POSITIVES

    def __init__(self, anchors: pa.Table, k: int, low_percent: int):
        super().__init__(anchors)
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.ids)

    def _groups(self, order: np.ndarray) -> list[np.ndarray]:
        edges = np.flatnonzero(np.diff(self.labels[order])) + 1
        return [part for own in np.split(order, edges) for part in super(PositiveTile, self)._groups(own)]

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, size: np.ndarray) -> None:
        for group, tree in zip(self.groups, self.trees):
            own = slice(*np.searchsorted(labels, [self.labels[group[0]], self.labels[group[0]] + 1]))
            if own.start == own.stop:
                continue
            low = np.array([self.found[a][0][-1] if len(self.found[a][0]) == self.k else -np.inf for a in group])
            for k, near, scores in tree.overlapping(vectors[own], size[own], low, np.full(len(group), np.inf)):
                a = int(group[k])
                fits = (scores >= low[k]) & (ids[own][near] != self.ids[a])
                self.found[a] = _best(*self.found[a], scores[fits], ids[own][near[fits]], self.k)

    def rows(self) -> list[np.ndarray]:
        return [np.repeat(self.ids, [len(f[0]) for f in self.found]), np.concatenate([f[1] for f in self.found]), np.concatenate([f[0] for f in self.found])]


class NegativeTile(_Tile):
    """Best rows of other labels within the window of each positive."""

    schema = NEGATIVES

    def __init__(self, anchors: pa.Table, k: int, low_percent: int):
        super().__init__(anchors)
        self.k, self.percent = k, low_percent
        self.positives = [[(p["score"], p["vec_id"]) for p in found] for found in anchors.column("positives").to_pylist()]
        self.found = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(p) for p in self.positives]

    def _lowest(self, a: int) -> float:
        """The lowest score that could still be among the best of some positive."""
        limits = [f[0][-1] if len(f[0]) == self.k else -(-self.percent * p // 100) for (p, _), f in zip(self.positives[a], self.found[a]) if p >= 0]
        return min(limits, default=np.inf)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, size: np.ndarray) -> None:
        for group, tree in zip(self.groups, self.trees):
            low = np.array([self._lowest(a) for a in group.tolist()], np.float64)
            high = np.array([max((p for p, _ in self.positives[a]), default=-np.inf) for a in group.tolist()], np.float64)
            for k, near, scores in tree.overlapping(vectors, size, low, high):
                a = int(group[k])
                fits = (scores >= low[k]) & (scores <= high[k]) & (labels[near] != self.labels[a])
                scores, near = scores[fits], near[fits]
                for j, (positive, _) in enumerate(self.positives[a]):
                    inside = (scores <= positive) & (100 * scores >= self.percent * positive)
                    self.found[a][j] = _best(*self.found[a][j], scores[inside], ids[near[inside]], self.k)

    def rows(self) -> list[np.ndarray]:
        each = [(i, p, f) for i, ps, fs in zip(self.ids.tolist(), self.positives, self.found) for p, f in zip(ps, fs)]
        count = [len(f[0]) for _, _, f in each]
        of = lambda values: np.repeat(np.array(values, np.int64), count)
        return [of([i for i, _, _ in each]), of([p[1] for _, p, _ in each]), np.concatenate([f[1] for *_, f in each] or [[]]), of([p[0] for _, p, _ in each]), np.concatenate([f[0] for *_, f in each] or [[]])]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows, as floats where these hold all scores exactly."""
    flat = np.asarray(column.flatten())
    exact = np.abs(flat, dtype=np.int64).max(initial=0) ** 2 * (len(flat) // max(1, len(column))) < 2**52
    return flat.astype(np.float64 if exact else np.int64).reshape(len(column), -1)


def _met(rows: DataFrame, anchors: DataFrame, kind: type[_Tile], k: int, low_percent: int = 0) -> DataFrame:
    """Let each block of anchors meet each block of rows."""

    def search(asking: pa.Table, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = kind(asking, k, low_percent)
        for part in parts:
            labels = np.asarray(part.column("label"))
            order = np.argsort(labels, kind="stable")
            vectors = _matrix(part.column("vector"))[order]
            tile.meet(np.asarray(part.column("vec_id"))[order], labels[order], vectors, np.sqrt((vectors.astype(np.float64) ** 2).sum(1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(x, np.int64)) for x in tile.rows()], [c.split()[0] for c in kind.schema.split(", ")])

    return search_blocks(anchors, rows, search, kind.schema, TILE)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part, one per id, with vectors in whole numbers."""
    v = F.col("embedding")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(2**19)))
    rows = vectors.filter(F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """The best negatives of every anchor and positive, with scores of `low_percent` to 100 percent of the positive's.

    `vectors` has `vec_id`, `embedding` and `label`; `is_anchor` is a condition on `vec_id`.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = stored(_usable(vectors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.label", "_row.vector"), "labelled-vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (length["n"] if length else 0))
    anchors = rows.filter(is_anchor)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _met(rows, anchors, PositiveTile, positives).withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "vec_id")).alias("positives"))
    asking = stored(anchors.join(near, F.col("anchor_id") == F.col("vec_id")).drop("anchor_id"), "anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    best = _met(rows, asking, NegativeTile, negatives, low_percent).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def relabelled(vectors: DataFrame) -> DataFrame:
    """The vectors with every seventh label moved on by one, as noise that makes negatives hard."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return vectors.withColumn("label", moved)


def negative_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the `embeddings` table."""
    return mine_negatives(relabelled(spark.read.parquet(f"{sf_dir}/embeddings.parquet")), F.col("vec_id") % 100 == 0)
