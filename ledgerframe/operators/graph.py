"""Distributed graph algorithms expressed as iterated joins and aggregations.

* ``follow_pointers`` -- the path a start vertex reaches by following a
  single-successor pointer (pointer doubling: O(log path length) rounds).
* ``connected_components`` -- alternating large-star / small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
  O(log^2 n) rounds, each a group-by and a join.  The grouped side is
  checkpointed before the join, so that Spark can split the edges of a hub.
* ``breadth_first`` -- least hop count from a seed set over directed edges, one
  join per hop, stopping when the frontier is empty.

Every round's result is checkpointed or written to the folder named by
``spark.checkpoint.dir``, so lineage stays short and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.sources.tables import fresh_location


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def follow_pointers(pointers: DataFrame, start: DataFrame) -> DataFrame:
    """Vertices on the path from ``start`` along ``pointers`` with their step count.

    ``pointers``: columns ``node, next`` (at most one row per node; a missing
    row ends the path).  ``start``: one column ``node``.  The path stops before
    revisiting a vertex, so cycles terminate.  Returns ``node, depth``.

    Round k extends the known path prefix of length 2^k by shifting it 2^k
    steps with the 2^k-step pointer table, which is itself squared each round.
    """
    jump = _cut(pointers.select("node", "next"))
    path = _cut(start.select("node", F.lit(0).cast("bigint").alias("depth")))
    known = path.count()
    step = 1
    while True:
        shifted = path.join(jump, "node").select(F.col("next").alias("node"), (F.col("depth") + F.lit(step)).alias("depth"))
        grown = _cut(path.unionByName(shifted).groupBy("node").agg(F.min("depth").alias("depth")))
        size = grown.count()
        path = grown
        if size == known:
            return path
        known = size
        a, b = jump.alias("a"), jump.alias("b")
        jump = _cut(a.join(b, F.col("a.next") == F.col("b.node")).select(F.col("a.node"), F.col("b.next")))
        step *= 2


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    adj = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = _cut(adj.groupBy("src").agg(F.min("dst").alias("_m")))
    out = adj.join(low, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.least(F.col("_m"), F.col("src")).alias("dst")
    )
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # canonical edges have src < dst: view each as (u = dst, smaller neighbour v = src)
    low = _cut(edges.groupBy("dst").agg(F.min("src").alias("_m")))
    j = edges.join(low, "dst")
    neighbours = j.select(F.col("src").alias("src"), F.col("_m").alias("dst"))
    own = low.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return _canonical(neighbours.unionByName(own))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices``: column ``id``; ``edges``: columns ``src, dst`` (undirected).
    Returns ``id, component``.
    """
    current = _cut(_canonical(edges.select("src", "dst")))
    while True:
        nxt = _cut(_small_star(_large_star(current)))
        # both edge sets hold distinct rows, so they are equal exactly when the
        # full outer join on the edge matches every row on both sides
        changed = nxt.withColumn("_n", F.lit(True)).join(
            current.withColumn("_c", F.lit(True)), ["src", "dst"], "full_outer"
        ).where(F.col("_n").isNull() | F.col("_c").isNull())
        if changed.isEmpty():
            break
        current = nxt
    # converged: every component is a star around its smallest vertex
    centre = current.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("_c"))
    return vertices.select("id").distinct().join(centre, "id", "left").select(
        "id", F.least(F.col("id"), F.coalesce(F.col("_c"), F.col("id"))).alias("component")
    )


def _laid_out(rows: DataFrame, key: str) -> DataFrame:
    """The distinct rows partitioned and sorted by ``key`` and cached, so that joins on ``key`` leave them in place."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = rows.repartition(parts, key).distinct().sortWithinPartitions(key).persist()
    laid_out.count()  # fills the cache: from then on Spark knows how it is partitioned
    return laid_out


def breadth_first(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Least hop count from any seed to every vertex reachable in one or more steps.

    ``edges``: ``src, dst`` (directed); ``seeds``: column ``node``.  Seeds are
    excluded from the result.  Returns ``node, hops``.

    The edges are laid out by ``src`` once, so a hop shuffles only vertices and
    never the edges again.  It writes the vertices it reached first to its own
    folder.  The visited set is cached in pieces laid out by ``node``, each at least
    twice as large as the next: a hop lays out its own vertices, together with the
    pieces that are too small to stay apart, and leaves the rest of the set in place.
    """
    spark = edges.sparkSession
    links = _laid_out(edges.select("src", "dst"), "src")
    folder = fresh_location(spark, "breadth-first")
    reached = seeds.select("node").distinct()
    node = T.StructType([T.StructField("node", reached.schema["node"].dataType)])
    visited: list[tuple[int, int, DataFrame]] = []  # first hop, rows, vertices
    hops = 0
    while True:
        reached.write.parquet(f"{folder}/hops={hops}")
        frontier = spark.read.schema(node).parquet(f"{folder}/hops={hops}")
        first, rows = hops, frontier.count()
        if not rows:
            for cached in [links, *(piece for _, _, piece in visited)]:
                cached.unpersist()
            return spark.read.schema(T.StructType([*node, T.StructField("hops", T.IntegerType())])).parquet(folder).where(F.col("hops") > 0)
        while visited and visited[-1][1] < 2 * rows:
            first, more, piece = visited.pop()
            rows += more
            piece.unpersist()
        piece = spark.read.schema(node).parquet(*(f"{folder}/hops={h}" for h in range(first, hops + 1)))
        visited.append((first, rows, _laid_out(piece, "node")))
        hops += 1
        reached = links.join(frontier, links["src"] == frontier["node"], "left_semi").select(F.col("dst").alias("node")).distinct()
        for _, _, piece in visited:
            reached = reached.join(piece, "node", "left_anti")
