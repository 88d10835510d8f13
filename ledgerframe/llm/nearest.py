"""Exact top-k search by inner product with a KD-tree per shard.

Every task builds KD-trees over its vectors: median splits on the widest
dimension, with the tight bounding box of each node.  A query visits nodes best
first.  A box bounds the inner product from above, and the search of a tree ends
once no box left can reach the query's kth score so far.  That score is carried
from tree to tree, so later trees are cut earlier.

Queries go out in blocks of bounded size; each block meets every vector once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import staged, table

LEAF_VECTORS = 128
SHARD_VECTORS = 16_384
#: Queries sent to the executors at a time (at 64 dimensions, 8 MB).
BLOCK_QUERIES = 16_384


class KDTree:
    """Median splits over integer vectors; each node knows its bounding box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high, self.children, self.rows = [], [], [], []
        self._grow(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, rows: np.ndarray) -> int:
        here, inside = len(self.rows), self.vectors[rows]
        low, high = inside.min(axis=0), inside.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.children.append(())
        self.rows.append(rows)
        widest = int((high - low).argmax())
        if len(rows) > LEAF_VECTORS and high[widest] > low[widest]:
            order = rows[np.argsort(inside[:, widest], kind="stable")]
            self.rows[here] = None
            self.children[here] = (self._grow(order[: len(order) // 2]), self._grow(order[len(order) // 2 :]))
        return here

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, best: list[list[tuple[int, int]]]) -> None:
        """Improve ``best``: per query a heap of (score, -id) with the k highest scores, ties to smaller ids."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for q, (query_id, query, bound, found) in enumerate(zip(own.tolist(), queries, bounds, best, strict=True)):
            waiting = [(-bound[0], 0)]
            while waiting:
                most, node = heapq.heappop(waiting)
                if len(found) == k and -most < found[0][0]:
                    break
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(waiting, (-bound[child], child))
                    continue
                rows = self.rows[node]
                scores, ids = self.vectors[rows] @ query, self.ids[rows]
                use = ids != query_id
                if len(found) == k:
                    use &= scores >= found[0][0]
                for one in zip(scores[use].tolist(), (-ids[use]).tolist(), strict=True):
                    if len(found) < k:
                        heapq.heappush(found, one)
                    elif one > found[0]:
                        heapq.heapreplace(found, one)


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``; whole numbers as doubles while their products stay exact."""
    made = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        made[k, : len(v)] = v
    return made


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of whole numbers (products are
    exact below 2^53).  Rows with the query's own vec_id are not its candidates.
    Vectors that are null, hold nulls or have a null id take no part; shorter
    ones count as padded with zeros.  Ties go to the smaller vec_id.  Returns
    ``query_id, rank, vec_id, score``.
    """
    sound = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")]
    vectors, queries = vectors.select(*columns).where(sound), staged(queries.select(*columns).where(sound).distinct(), "search-queries")
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = -(-queries.count() // BLOCK_QUERIES)
    found = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).collect()
        own, sought = np.array([r["vec_id"] for r in some]), _matrix([r["vector"] for r in some], width)
        shared = vectors.sparkSession.sparkContext.broadcast((own, sought))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, sought = shared.value
            best: list[list[tuple[int, int]]] = [[] for _ in own]
            for batch in batches:
                for first in range(0, len(batch), SHARD_VECTORS):
                    some = batch.slice(first, SHARD_VECTORS)
                    KDTree(some["vec_id"].to_numpy(), _matrix([v.values.to_numpy() for v in some["vector"]], width)).search(own, sought, k, best)
            rows = [(q, int(own[q]), -i, int(s)) for q, heap in enumerate(best) for s, i in heap]
            if rows:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["query", "query_id", "vec_id", "score"])

        part = vectors.mapInArrow(search, "query long, query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
        part = staged(part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "search-block")
        found = part if found is None else found.unionByName(part)
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return empty if found is None else found


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by inner product in steps of 1/1024."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v * 1024))
    vectors = table(spark, sf_dir, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
