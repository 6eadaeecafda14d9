"""Compare a set of asking rows with all rows, block by block.

Both sides are cut into blocks by a hash of their id, and each block of one meets each block
of the other in a task of its own.  So memory is bounded whatever the size of either side,
nothing passes through the driver, and a lost executor costs its own blocks only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most tasks that blocks are dealt to; beyond that a task takes several, one after the other.
TASKS = 10_000

Search = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut batches where the tile or the side changes."""
    for batch in batches:
        tiles, asks = np.asarray(batch.column("tile")), batch.column("asks").to_numpy(zero_copy_only=False).astype(bool)
        edges = [0, *(np.flatnonzero((np.diff(tiles) != 0) | (asks[1:] != asks[:-1])) + 1).tolist(), len(tiles)]
        for begin, end in zip(edges, edges[1:]):
            if begin < end:
                yield int(tiles[begin]), bool(asks[begin]), batch.slice(begin, end - begin)


def _run(search: Search) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(_parts(batches), key=lambda part: part[0]):
            asking = None
            for asks, side in groupby(tile, key=lambda part: part[1]):
                if asks:
                    asking = pa.Table.from_batches([batch for *_, batch in side])
                elif asking:
                    yield from search(asking, (batch for *_, batch in side))

    return run


def search_blocks(asking: DataFrame, rows: DataFrame, search: Search, schema: str, size: int) -> DataFrame:
    """Call `search` with each block of `asking` and, as they arrive, the rows of each block of `rows`.

    Both have `vec_id`; columns that only one side has are null on the other.  Blocks have
    about `size` rows.
    """
    above, beside = (max(1, -(-frame.count() // size)) for frame in (asking, rows))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    one = asking.withColumn("asks", F.lit(True)).withColumn("_block", every(beside)).withColumn("tile", block(above) * beside + F.col("_block"))
    other = rows.withColumn("asks", F.lit(False)).withColumn("_block", every(above)).withColumn("tile", F.col("_block") * beside + block(beside))
    dealt = one.unionByName(other, allowMissingColumns=True).drop("_block").repartition(min(TASKS, above * beside), "tile")
    return dealt.sortWithinPartitions("tile", F.desc("asks")).mapInArrow(_run(search), schema)
