"""Removal of passages that an earlier document already holds.

Two suffixes share a passage if their first ``LENGTH`` bytes are equal.  Sorting
every suffix of a corpus would move many times its size, so the sort is narrowed
with a difference cover: of the offsets in a document, only those whose remainder
modulo ``PERIOD`` is in ``COVER`` are sampled (a quarter).  Any two offsets reach
sampled ones by the same small step, so equal passages always hold equal sampled
strings.

1. Names.  Three bytes form a triple, three names of triples name nine bytes,
   three of those 27, and two overlapping ones the whole passage.  A name is a
   64-bit hash and so the same in every task.
2. The sampled 27-byte names are dealt to buckets and sorted there.  Neighbours
   that are equal are strings that occur more than once.
3. The remaining suffixes are merged in: those whose passage holds such a string
   send the name of the passage to a bucket, with the smallest document of their
   part.  Sorted again, equal neighbours tell which passage began earlier.

Buckets answer with a bit for each name they were sent, so texts are never moved:
each task reads its own file of texts again and cuts what the answers mark.
Parts send a name once, however often it occurs in them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import shared_folder, staged, table

LENGTH = 50
#: A perfect difference set: every step modulo 21 is a difference of two of its members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
NAME = 27
#: Text bytes that a bucket, a file of texts and a step of work within a file stand for.
BUCKET_BYTES = 8_000_000
PART_BYTES = 12_000_000
BLOCK_BYTES = 500_000
#: Stands for a null document id: such documents come last.
LAST = (1 << 63) - 1

_SAMPLED = np.zeros(PERIOD, bool)
_SAMPLED[list(COVER)] = True
_FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def _named(*parts: np.ndarray) -> np.ndarray:
    made = parts[0] * _FACTORS[0]
    for part, factor in zip(parts[1:], _FACTORS[1:], strict=False):
        made += part * factor
    made ^= made >> np.uint64(32)
    made *= _FACTORS[3]
    made ^= made >> np.uint64(29)
    return made


class Block:
    """Some whole documents as one byte string, with the names at every offset."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        self.ids, self.texts = np.array(ids, np.int64), texts
        sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(texts)), sizes)
        self.offset = np.arange(len(self.owner)) - self.starts[self.owner]
        self.left = sizes[self.owner] - self.offset
        raw = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8).astype(np.uint64)
        triple = raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:]
        nine = _named(triple[:-6], triple[3:-3], triple[6:])
        self.names = _named(nine[:-18], nine[9:-9], nine[18:])
        self.sampled = np.flatnonzero(_SAMPLED[self.offset % PERIOD] & (self.left >= NAME))

    def passages(self, repeated: np.ndarray, shift: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of the passages that hold a repeated sampled name, and the names of those passages."""
        held = np.zeros(len(self.owner) + LENGTH, np.int32)
        if len(repeated):
            keys = self.names[self.sampled] >> shift
            found = repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys
            held[self.sampled[found] + 1] = 1
        held = np.cumsum(held, dtype=np.int32)
        reach = LENGTH - NAME + 1
        at = np.flatnonzero((held[reach : reach + len(self.owner)] > held[: len(self.owner)]) & (self.left >= LENGTH))
        return at, _named(self.names[at], self.names[at + LENGTH - NAME])


def _blocks(path: str) -> Iterator[Block]:
    import pyarrow.parquet as pq
    from pyarrow import fs

    store, where = fs.FileSystem.from_uri(path)
    ids, texts, size = [], [], 0
    with store.open_input_file(where) as source:
        for batch in pq.ParquetFile(source).iter_batches(512, columns=["id", "text"]):
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc)
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield Block(ids, texts)
                    ids, texts, size = [], [], 0
    if ids:
        yield Block(ids, texts)


def _pack(sorted_values: np.ndarray) -> bytes:
    """Steps between sorted 32-bit values, byte by byte of their width, which compresses well."""
    return np.diff(sorted_values, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint64).astype(np.uint32)


def _cut(values: np.ndarray, bits: int, width: int) -> np.ndarray:
    """Borders of the buckets in sorted values of ``width`` bits."""
    borders = np.arange((1 << bits) + 1, dtype=np.float64) * 2.0 ** (width - bits)
    return np.array([0, *np.searchsorted(values, borders[1:-1].astype(np.uint64)), len(values)])


def _answers(rows: list[bytes]) -> np.ndarray:
    return np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8))[:n] for n, bits in rows]).astype(bool) if rows else np.zeros(0, bool)


class Part:
    """The texts of one file, and what its buckets have answered so far."""

    def __init__(self, path: str, bits: int):
        self.path, self.bits, self.shift = path, bits, np.uint64(32 - bits)

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted sampled names (upper bits), and which occur more than once in this part."""
        found = [b.names[b.sampled] >> self.shift for b in _blocks(self.path)]
        names, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        return names, counts > 1

    def passages(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct passage names with their smallest document, in sending order, and the bucket borders."""
        found = []
        for block in _blocks(self.path):
            at, names = block.passages(repeated, self.shift)
            docs = block.ids[block.owner[at]]
            order = np.lexsort((docs, names))
            first = np.ones(len(order), bool)
            first[1:] = names[order][1:] != names[order][:-1]
            found.append((names[order][first], docs[order][first]))
        names, docs = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        order = np.lexsort((docs, names))
        names, docs = names[order], docs[order]
        first = np.ones(len(names), bool)
        first[1:] = names[1:] != names[:-1]
        names, docs = names[first], docs[first]
        return names, docs, np.lexsort((docs, names >> np.uint64(64 - self.bits))), _cut(names, self.bits, 64)


def _bucket_answers(key: tuple, rows: pa.Table) -> pa.Table:
    """For each sampled name that a part sent: does another part have it too?"""
    sent = [_unpack(x) for x in rows["sent"].to_pylist()]
    names, counts = np.unique(np.concatenate(sent), return_counts=True)
    several = names[counts > 1]
    bits = [np.packbits(np.isin(x, several, assume_unique=True)).tobytes() for x in sent]
    return pa.table({"part": rows["part"], "bucket": rows["bucket"], "n": pa.array([len(x) for x in sent], pa.int64()), "bits": pa.array(bits, pa.binary())})


def _passage_answers(key: tuple, rows: pa.Table) -> pa.Table:
    """For each passage that a part sent: does a smaller document than the part's smallest hold it?"""
    sent = [np.frombuffer(x, "<u8") for x in rows["sent"].to_pylist()]
    docs = [np.frombuffer(x, "<i8") for x in rows["docs"].to_pylist()]
    names, lowest = np.concatenate(sent), np.concatenate(docs)
    order = np.lexsort((lowest, names))
    first = np.ones(len(order), bool)
    first[1:] = names[order][1:] != names[order][:-1]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = lowest[order][first][np.cumsum(first) - 1]
    smaller = np.split(earliest < lowest, np.cumsum([len(x) for x in sent])[:-1])
    return pa.table({"part": rows["part"], "bucket": rows["bucket"], "n": pa.array([len(x) for x in sent], pa.int64()), "bits": pa.array([np.packbits(x).tobytes() for x in smaller], pa.binary())})


def _removed(block: Block, at: np.ndarray, gone: np.ndarray) -> Iterator[tuple[int, int, int, int, str]]:
    """(id, bytes, removed bytes, removed runs, sha256 of the rest) of each document of a block."""
    change = np.zeros(len(block.owner) + 1, np.int32)
    np.add.at(change, at[gone], 1)
    np.add.at(change, at[gone] + LENGTH, -1)
    covered = np.cumsum(change[:-1]) > 0
    for doc, start, text in zip(block.ids.tolist(), block.starts.tolist(), block.texts, strict=True):
        inside = covered[start : start + len(text)]
        cut = int(inside.sum())
        runs = int(inside[0]) + int((inside[1:] & ~inside[:-1]).sum()) if cut else 0
        kept = np.frombuffer(text, np.uint8)[~inside].tobytes() if cut else text
        yield doc, len(text), cut, runs, hashlib.sha256(kept).hexdigest()


RESULT = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What remains of each row of ``docs`` (doc_id, text) without passages of earlier documents.

    A byte goes if any ``LENGTH`` bytes around it also occur in a document with a
    smaller id.  A null text counts as empty.  Documents with a null id come
    after all others; rows with equal ids do not remove each other's text.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    same = [F.xxhash64("text").alias("a"), F.xxhash64(F.lit(7), "text").alias("b")]
    size = F.octet_length("text").cast("long").alias("n_bytes")
    # whole copies of an earlier document go at once
    sizes = staged(rows.select("id", size, *same), "repeats-sizes")
    first = staged(sizes.where(F.col("n_bytes") >= LENGTH).groupBy("a", "b").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("a", "b", "low"), "repeats-first")
    copies = sizes.join(first, ["a", "b"]).where("id > low").select("id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(hashlib.sha256().hexdigest()).alias("kept_sha256"))
    found = sizes.agg(F.count("*"), F.sum("n_bytes")).first()
    total = found[1] or 0
    originals = rows.select("*", *same).join(first, ["a", "b"], "left").where("low is null or id <= low").select("id", "text")
    folder = shared_folder(docs.sparkSession, "repeats-texts")
    originals.write.option("maxRecordsPerFile", int(found[0] * PART_BYTES / max(total, PART_BYTES)) + 1).parquet(folder)
    originals = docs.sparkSession.read.schema(originals.schema).parquet(folder)
    bits = min(max(int(total // BUCKET_BYTES).bit_length(), 3), 24)
    files = staged(originals.select(F.col("_metadata.file_path").alias("path")).distinct().select("path", F.xxhash64("path").alias("part")), "repeats-files")

    parts = max(files.count(), 1)

    def send_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, part in zip(batch["path"].to_pylist(), batch["part"].to_pylist(), strict=True):
                names, _ = Part(path, bits).names()
                cuts = _cut(names, bits, 32 + bits)
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    sent = _pack((names[cuts[k] : cuts[k + 1]] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
                    yield pa.record_batch([pa.array([part]), pa.array([k]), pa.array([sent], pa.binary())], names=["part", "bucket", "sent"])

    def repeated(part: Part, rows: list[dict]) -> np.ndarray:
        names, several = part.names()
        return names[several | _answers([(r["n"], r["bits"]) for r in rows])]

    def send_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row["path"], bits)
                names, docs, order, cuts = part.passages(repeated(part, row["names"] or []))
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    some = order[cuts[k] : cuts[k + 1]]
                    columns = [pa.array([row["part"]]), pa.array([k]), pa.array([names[some].astype("<u8").tobytes()], pa.binary()), pa.array([docs[some].astype("<i8").tobytes()], pa.binary())]
                    yield pa.record_batch(columns, names=["part", "bucket", "sent", "docs"])

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row["path"], bits)
                known = repeated(part, row["names"] or [])
                names, docs, order, _ = part.passages(known)
                earlier = np.zeros(len(names), bool)
                earlier[order] = _answers([(r["n"], r["bits"]) for r in row["passages"] or []])
                for block in _blocks(row["path"]):
                    at, found = block.passages(known, part.shift)
                    where = np.searchsorted(names, found)
                    gone = earlier[where] | (docs[where] < block.ids[block.owner[at]])
                    columns = zip(*_removed(block, at, gone), strict=True)
                    yield pa.record_batch([pa.array(x) for x in columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    def by_part(answers: DataFrame, name: str) -> DataFrame:
        one = F.struct("bucket", "n", "bits")
        return answers.groupBy("part").agg(F.sort_array(F.collect_list(one)).alias(name))

    answer = "part long, bucket long, n long, bits binary"
    spread = files.repartition(parts, "part")
    sent = spread.mapInArrow(send_names, "part long, bucket long, sent binary")
    first_answers = by_part(staged(sent.groupBy("bucket").applyInArrow(_bucket_answers, answer), "repeats-name-answers"), "names")
    files = staged(files.join(first_answers, "part", "left"), "repeats-named-files")
    sent = files.repartition(parts, "part").mapInArrow(send_passages, "part long, bucket long, sent binary, docs binary")
    second_answers = by_part(staged(sent.groupBy("bucket").applyInArrow(_passage_answers, answer), "repeats-passage-answers"), "passages")
    rest = files.join(second_answers, "part", "left").repartition(parts, "part").mapInArrow(cut_texts, RESULT)
    doc_id = F.when(F.col("id") < LAST, F.col("id")).alias("doc_id")
    return rest.unionByName(copies).select(doc_id, "n_bytes", "n_removed", "n_spans", "kept_sha256")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeats(table(spark, sf_dir, "documents"))
