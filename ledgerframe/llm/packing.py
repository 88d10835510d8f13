"""Packing of documents into fixed-length training sequences by column generation.

A document longer than a sequence fills whole sequences first.  What is left of
each document, its tail, is packed with others.  Only the histogram of tail
lengths (at most one entry per length) is solved on the driver:

1. A linear program over patterns, the ways to fill a sequence with tails,
   minimises the number of sequences.  A knapsack dynamic program prices new
   patterns with the dual values until none improves the program by more than
   ``GAP``.
2. Pattern counts are rounded down, and documents take the places of their
   length's patterns by rank.
3. Short tails, and those that rounding leaves over, are laid end to end and
   cut at sequence borders, so that all of their sequences but the last are full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.encoding import id_width, tokenizer_definition, worker_encoder
from ledgerframe.llm.workspace import staged, table

SEQUENCE_TOKENS = 1024
#: Pricing ends once the program is within this share of its lower bound.
GAP = 0.002
#: Patterns tell lengths apart in steps of so many tokens, which costs a sequence about two tokens a piece.
STEP = 4
#: Tails below this length are laid end to end, where they need no padding at all.
SHORT = 64


def _price(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: an unbounded knapsack over the tail lengths."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if n := usable[c]:
            found = values[:n] + best[c - lengths[:n]]
            k = int(found.argmax())
            if found[k] > best[c] + 1e-12:
                best[c], choice[c] = found[k], k
    pattern, c = np.zeros(len(lengths)), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= lengths[choice[c]]
    return float(best[capacity]), pattern


def cutting_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each, tails of every length) and how often the linear program uses them."""
    basis = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1.0 / np.diag(basis))
    used = inverse @ demand
    for _ in range(20 * len(lengths)):
        duals = inverse.sum(axis=0)
        value, pattern = _price(duals, lengths, capacity)
        if value <= 1 + gap:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    return basis, used


class PackingPlan:
    """Where the tail of a given length and rank goes.

    ``counts`` maps a tail length to the number of such tails; ``whole`` is the
    number of sequences that long documents fill alone and that come first.
    Tails of at least ``SHORT`` are packed by patterns, in classes ``STEP`` wide.
    """

    def __init__(self, counts: dict[int, int], whole: int, capacity: int):
        self.capacity = capacity
        classes = sorted({-(-n // STEP) for n in counts if n >= SHORT})
        demand = np.array([sum(counts.get(n, 0) for n in range(max(SHORT, (k - 1) * STEP + 1), k * STEP + 1)) for k in classes], np.int64)
        units = np.array(classes, np.int64)
        taken, sequence = np.zeros(len(units), np.int64), whole
        self.places: dict[int, list[tuple[int, int, int, int]]] = {k: [] for k in classes}
        patterns, used = cutting_patterns(units, demand.astype(float), capacity // STEP) if classes else (np.zeros((0, 0)), np.zeros(0))
        for pattern, times in zip(patterns.T.astype(np.int64), used, strict=True):
            held = np.flatnonzero(pattern)
            if pattern @ units != capacity // STEP:  # laid end to end, its tails need no padding
                continue
            times = min(int(times + 1e-6), *((demand - taken)[held] // pattern[held]).tolist())
            if times <= 0:
                continue
            slot = 0
            for k in held.tolist():
                self.places[classes[k]].append((int(taken[k]), int(pattern[k]), sequence, slot))
                slot += int(pattern[k])
            taken += pattern * times
            sequence += times
        self.firsts = {k: np.array([p[0] for p in places]) for k, places in self.places.items()}
        # ranks go on from the shorter to the longer tails of a class
        self.rest_sequence, self.rest, position, shorter = sequence, {}, 0, dict.fromkeys(classes, 0)
        served = dict(zip(classes, taken.tolist(), strict=True))
        for n in sorted(counts):
            k = -(-n // STEP) if n >= SHORT else 0
            placed = min(max(served.get(k, 0) - shorter.get(k, 0), 0), counts[n]) if k else 0
            self.rest[n] = (placed, position, shorter.get(k, 0))
            position += (counts[n] - placed) * n
            if k:
                shorter[k] += counts[n]

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """(length, sequence, slot) of each piece of the tail; one piece unless it crosses a border."""
        placed, position, shorter = self.rest[length]
        if rank < placed:
            k, rank = -(-length // STEP), rank + shorter
            first, each, sequence, slot = self.places[k][int(np.searchsorted(self.firsts[k], rank, side="right")) - 1]
            ahead, within = divmod(rank - first, each)
            return [(length, sequence + ahead, slot + within)]
        sequence, offset = divmod(position + (rank - placed) * length, self.capacity)
        fits = min(length, self.capacity - offset)
        found = [(fits, self.rest_sequence + sequence, offset)]
        return found if fits == length else [*found, (length - fits, self.rest_sequence + sequence + 1, 0)]


def encode_documents(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Ids of every document, with its rank among the tails of its length in the same input part."""
    width = id_width(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, whole, ranks = worker_encoder(definition, end_id), TaskContext.get().partitionId(), 0, {}
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                ids = list(encoder.encode_all(x.as_py() for x in some["text"]))
                place = []
                for x in ids:
                    full, tail = divmod(len(x) // width, capacity)
                    rank = ranks.get(tail, 0)
                    place.append((full, tail, whole, rank))
                    whole, ranks[tail] = whole + full, rank + 1
                columns = [pa.array(x, pa.int64()) for x in zip(*place, strict=True)]
                yield pa.record_batch([pa.array([part] * len(ids), pa.int32()), some["doc_id"].cast(pa.int64()), *columns, pa.array(ids, pa.binary())], names=["part", "doc_id", "full", "tail", "full_before", "tail_rank", "ids"])

    schema = "part int, doc_id long, full long, tail long, full_before long, tail_rank long, ids binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, digests: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    A null text counts as empty; each document ends with ``end_id``.  Repeated
    ids are separate documents.  No documents give no pieces.  Returns a row per
    piece: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and ``ids``
    (little-endian, two or four bytes each as the vocabulary needs) or, with
    ``digests``, ``ids_crc32`` of the ids as unsigned 32-bit integers.
    """
    width = id_width(definition)
    encoded = staged(encode_documents(docs, definition, end_id, capacity), "packing-ids")
    # one row per part and tail length; length 0 stands for the whole sequences of long documents
    sizes = staged(
        encoded.where("tail > 0").groupBy("part", "tail").agg(F.count("*").alias("n"))
        .unionByName(encoded.groupBy("part").agg(F.sum("full").alias("n")).withColumn("tail", F.lit(0).cast("long"))),
        "packing-sizes",
    )
    counts = {r["tail"]: r["n"] for r in sizes.groupBy("tail").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan({k: n for k, n in counts.items() if k}, counts.get(0, 0), capacity)
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("part", "tail", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    by_part = ahead.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("tail", "ahead"))).alias("ahead"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = []
                for doc_id, full, tail, whole, rank, ids in zip(*(c.to_pylist() for c in batch.slice(first, 1000).columns), strict=True):
                    found = [(capacity, whole + i, 0) for i in range(full)]
                    found += plan.pieces(tail, rank) if tail else []
                    start = 0
                    for length, sequence, slot in found:
                        piece = ids[start * width : (start + length) * width]
                        rows.append((doc_id, start, length, len(ids) // width, sequence, slot, zlib.crc32(np.frombuffer(piece, f"<u{width}").astype("<u4")) if digests else piece))
                        start += length
                *numbers, last = zip(*rows, strict=True)
                yield pa.record_batch([*(pa.array(x, pa.int64()) for x in numbers), pa.array(last, pa.int64() if digests else pa.binary())], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "slot", content])

    content = "ids_crc32" if digests else "ids"
    schema = f"doc_id long, start long, length long, doc_tokens long, sequence_id long, slot long, {content} {'long' if digests else 'binary'}"
    ranked = encoded.join(by_part, "part").select(
        "doc_id", "full", "tail", (F.col("full_before") + F.col("ahead")[F.lit(0).cast("long")]).alias("whole"), (F.col("tail_rank") + F.col("ahead")[F.col("tail")]).alias("rank"), "ids"
    )
    placed = ranked.mapInArrow(place, schema)
    # a sequence holds at most `capacity` pieces
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", content, "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens; a row per piece."""
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), digests=True)
