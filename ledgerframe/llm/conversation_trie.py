"""Prefix trie of conversations, built as a burst trie.

Conversations that begin with the same turns share the nodes of these turns, so
that a shared opening is stored, tokenized or scored once.

A container holds the rest of all conversations below one node, the trie head.  A
container of more than ``CONTAINER`` different conversations bursts: each next turn
gets a container of its own.  All containers burst at once, several turns deep; each
round goes twice as deep as the last.  What is left is small: a task sorts one
container at a time and sweeps over it, making its nodes.  Sums of the containers
then go up to the heads, of which there are few.

Turns are known by a digest and their length, so that texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import staged

#: Different conversations that a container may hold.
CONTAINER = 128
#: Turns that the first round bursts.
LEVELS = 4
#: Ids that are joined into one text before they are hashed.
CHUNK = 20_000
TURNS = "array<struct<id: binary, size: int>>"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NO_ENDS = hashlib.sha256().hexdigest()
_ROOT = bytes(16)


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``; a turn is a digest and the length of its text.

    Turns stand in ascending order, a null number first, equal numbers in order of
    role.  A null role or text counts as empty.  Rows with a null conv_id belong to no
    conversation.  Repeated rows are repeated turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", role.alias("role"), digest.alias("id"), F.length(text).alias("size"))
    turns = rows.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    ordered = F.sort_array(F.collect_list("t"))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("turns"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of ``path, conv_id`` to chunks of ids joined by commas."""
    path, ids, made = None, [], []
    for batch in batches:
        for p, c in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if ids and (p != path or len(ids) == CHUNK):
                made.append((path, ids[0], ",".join(map(str, ids))))
                ids = []
            path = p
            ids.append(c)
        yield pa.record_batch([pa.array(list(x), t) for x, t in zip(zip(*made, strict=True) if made else ((), (), ()), (pa.binary(), pa.int64(), pa.string()), strict=True)], names=["path", "first", "ids"])
        made = []
    if ids:
        yield pa.record_batch([pa.array([path], pa.binary()), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])], names=["path", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted chunks of ids to one SHA-256 for each path; only one chunk is in memory at a time."""
    path, digest = None, None
    for batch in batches:
        done = []
        for p, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if p == path:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((path, digest.hexdigest()))
            path, digest = p, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["path", "ends"])
    if digest:
        yield pa.record_batch([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], names=["path", "ends"])


def _different(conversations: DataFrame) -> DataFrame:
    """One row for each different sequence of turns: smallest conv_id, number and hashed ids of its conversations."""
    path = F.unhex(F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "").cast("binary")))
    known = staged(conversations.select("conv_id", path.alias("path"), "turns"), "trie-conversations")
    members = known.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    chunks = staged(members.mapInArrow(_joined_ids, "path binary, first long, ids string"), "trie-ids")
    ends = chunks.repartition("path").sortWithinPartitions("path", "first").mapInArrow(_hashed_ids, "path binary, ends string")
    groups = known.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")).join(ends, "path")
    return staged(known.select("conv_id", "turns").join(groups.drop("path"), "conv_id"), "trie-different")


def _openings(levels: int):
    """Rows of the trie positions that a conversation passes in its next ``levels`` turns, and of the root."""
    names = ["conv_id", "n", "depth", "key", "parent", "size"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[list] = [[] for _ in names]
            for conv, n, depth, key, turns in zip(*(batch[c].to_pylist() for c in ("conv_id", "n", "depth", "key", "next")), strict=True):
                passed = [] if depth else [(conv, n, 0, _ROOT, None, 0)]
                for turn in turns[:levels]:
                    depth, parent, key = depth + 1, key, hashlib.blake2b(key + turn["id"], digest_size=16).digest()
                    passed.append((conv, n, depth, key, parent, turn["size"]))
                for column, values in zip(made, zip(*passed, strict=True), strict=False):
                    column += values
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32())
            yield pa.record_batch([pa.array(v, k) for v, k in zip(made, kinds, strict=True)], names=names)

    return compute


def burst(different: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trie heads, and which heads each conversation passes."""
    heads, passed, levels = [], [], LEVELS
    waiting = different.select("conv_id", "n", F.lit(0).alias("depth"), F.lit(_ROOT).alias("key"), F.col("turns").alias("next"))
    while True:
        openings = staged(waiting.mapInArrow(_openings(levels), "conv_id long, n long, depth int, key binary, parent binary, size int"), "trie-openings")
        counted = openings.groupBy("key").agg(
            F.count(F.lit(1)).alias("held"), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"),
            F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("size").alias("size"),
        )
        heads.append(staged(counted.where((F.col("held") > CONTAINER) | (F.col("depth") == 0)).drop("held"), "trie-heads"))
        passed.append(staged(openings.select("conv_id", "key").join(heads[-1].select("key", "depth", F.col("conv_id").alias("head_conv_id")), "key"), "trie-passed"))
        deepest = heads[-1].agg(F.max("depth")).first()[0]
        reached = sum(LEVELS << k for k in range(len(heads)))
        if deepest is None or deepest < reached:
            return _all(heads), _all(passed)
        below = passed[-1].where(F.col("depth") == reached).select("conv_id", "depth", "key")
        waiting = different.join(below, "conv_id").select("conv_id", "n", "depth", "key", F.slice("turns", reached + 1, 2**31 - 1 - reached).alias("next"))
        levels *= 2


def _all(frames: list[DataFrame]) -> DataFrame:
    found = frames[0]
    for frame in frames[1:]:
        found = found.unionByName(frame)
    return found


def _nodes(rows: list[tuple[int, int, str, list[dict]]], depth: int, above: int) -> list[list]:
    """Nodes of one container from its sorted conversations; the last item of a node is the length of its text."""
    nodes: list[list] = []
    parents: list[int] = []
    open_nodes: list[int] = []
    before: list[bytes] = []
    for conv, n, ends, turns in rows:
        ids = [t["id"] for t in turns]
        shared = next((k for k, (a, b) in enumerate(zip(before, ids, strict=False)) if a != b), min(len(before), len(ids)))
        del open_nodes[shared:]
        for k in range(shared, len(ids)):
            parents.append(open_nodes[-1] if open_nodes else -1)
            open_nodes.append(len(nodes))
            nodes.append([conv, depth + k + 1, None, 0, 0, 0, 0, _NO_ENDS, turns[k]["size"]])
        for k in open_nodes:
            nodes[k][0] = min(nodes[k][0], conv)
            nodes[k][3] += n
        nodes[open_nodes[-1]][7] = ends
        before = ids
    for k in range(len(nodes) - 1, -1, -1):
        node, parent = nodes[k], nodes[parents[k]] if parents[k] >= 0 else None
        node[5] += node[4] == 0
        node[6] += (node[3] - 1) * node[8]
        node[2] = parent[0] if parent else above
        if parent:
            parent[4] += 1
            parent[5] += node[5]
            parent[6] += node[6]
    return nodes


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by container and turns to nodes; the first node of each container names its head."""
    names = [*(c.split()[0] for c in NODE.split(", ")), "head"]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.binary()]

    def finished(rows: list, at: tuple) -> pa.RecordBatch:
        head, _, depth, above = at
        nodes = _nodes(rows, depth, above)
        columns = [*list(zip(*nodes, strict=True))[:8], [head] + [None] * (len(nodes) - 1)]
        return pa.record_batch([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)], names=names)

    at, rows = None, []
    for batch in batches:
        for head, first, depth, above, *row in zip(*(batch[c].to_pylist() for c in ("key", "first", "depth", "head_conv_id", "conv_id", "n", "ends", "rest")), strict=True):
            if rows and (head, first) != at[:2]:
                yield finished(rows, at)
                rows = []
            at = (head, first, depth, above)
            rows.append(row)
    if rows:
        yield finished(rows, at)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """A row for each node of the trie of ``conversations`` (``conv_id``, ``turns`` as ``gather_turns`` makes them).

    A node is a distinct opening of ``depth`` turns; the root has none.  It is named by
    its smallest ``conv_id``.  ``saved_tokens`` adds up, over the node and all below it,
    the length of the last turn for each conversation but the first.  ``ends_sha256``
    hashes the ids of the conversations that end at the node.  A conversation without
    turns ends at the root.  Without conversations there is no node.

    A task holds at most ``CONTAINER`` conversations at a time, of any length.
    """
    different = _different(conversations)
    heads, passed = burst(different)
    last = passed.groupBy("conv_id").agg(F.max(F.struct("depth", "key", "head_conv_id")).alias("last")).select("conv_id", "last.*")
    placed = staged(different.join(last, "conv_id").withColumn("rest", F.expr("slice(turns, depth + 1, size(turns))")).drop("turns"), "trie-placed")
    held = placed.where(F.size("rest") > 0).withColumn("first", F.col("rest")[0]["id"])
    swept = held.repartition("key", "first").sortWithinPartitions("key", "first", "rest").mapInArrow(_swept, f"{NODE}, head binary")
    nodes = staged(swept, "trie-nodes")

    below = nodes.where(F.col("head").isNotNull()).groupBy(F.col("head").alias("key")).agg(
        F.count(F.lit(1)).alias("containers"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    child_heads = heads.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("children"))
    ends = placed.where(F.size("rest") == 0).select("key", "ends")
    own = heads.join(below, "key", "left").join(child_heads, "key", "left").join(ends, "key", "left").fillna(0, ["containers", "leaves", "saved", "children"])
    own = own.withColumn("n_children", F.col("containers") + F.col("children"))
    own = own.withColumn("leaves", F.col("leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0))
    own = staged(own.withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("size")), "trie-own")
    above = passed.select("conv_id", F.col("key").alias("over"), F.col("depth").alias("over_depth"))
    totals = own.join(above, "conv_id").where("over_depth <= depth").groupBy(F.col("over").alias("key")).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    names = heads.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = own.join(totals, "key").join(names, "parent", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(_NO_ENDS)))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return nodes.select(columns).unionByName(top.select(*(F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in columns)))
