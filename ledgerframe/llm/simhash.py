"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits in three segments.  If two differ in at most two bits,
one segment is equal and the next differs in at most two.  The [23,12] Golay
code turns that next segment into a few keys: the codewords nearest to the
segment and to its one-bit neighbours.  Segments up to two bits apart share the
neighbour half-way between them, and so a key.

Fingerprints that share a key with another are verified without comparing all
pairs of a group: each lists its one-bit neighbours, and two fingerprints on one
list entry are at most two bits apart.  At most 65 fingerprints can meet there.
Links run to the smallest fingerprint of each entry; connected components
follow them.  Equal fingerprints are one vertex throughout, however many
documents carry them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import staged, table
from ledgerframe.operators.graph import connected_components

#: Generator polynomial of the perfect binary Golay code.
GOLAY = 0b101011100011
#: (shift, bits) of the fingerprint segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles (XXH64, seed 42); zero without words."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False)) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxh64_intdigest(x, 42) for x in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[first : first + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(x.as_py(), words) for x in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(made.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, "doc_id long, print long")


def _remainder(word: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (GOLAY << (bit - 11)), word)
    return word


@cache
def _decoder() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 and lower 11 bits, and the error that each remainder stands for."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return _remainder(np.arange(4096) << 11), np.arange(2048), table


def nearest_codeword(word: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the one codeword within three bits of each 23-bit word."""
    high, low, error = _decoder()
    return (word ^ error[high[word >> 11] ^ low[word & 2047]]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints at most two bits apart have a key in common."""
    rows, keys = [], []
    for k, (shift, bits) in enumerate(SEGMENTS):
        exact = (prints >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64)
        shift, bits = SEGMENTS[(k + 1) % 3]
        fuzzy = (prints >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64)
        near = np.sort(np.stack([nearest_codeword(fuzzy ^ e) for e in [0, *(1 << b for b in range(bits))]], axis=1), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((k << 34) | (exact[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(prints: DataFrame) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            rows, keys = fuzzy_keys(values.view(np.uint64))
            yield pa.record_batch([pa.array(values[rows]), pa.array(keys)], names=["print", "key"])

    return prints.select("print").mapInArrow(compute, "print long, key long")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id among the documents that links of at
    most two differing bits reach.  A null or blank text has fingerprint zero
    and links like any other.  A null doc_id takes part but is never the
    smallest.  No documents give no rows.
    """
    prints = staged(_fingerprints(docs, words), "simhash-prints")
    distinct = staged(prints.groupBy("print").agg(F.min("doc_id").alias("low")), "simhash-distinct")
    keyed = staged(_with_keys(distinct), "simhash-keys")
    shared = staged(keyed.groupBy("key").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b").select("key"), "simhash-shared-keys")
    candidates = staged(keyed.join(shared, "key", "left_semi").select("print").distinct(), "simhash-candidates")
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    halfway = candidates.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("word"))
    met = staged(halfway.groupBy("word").agg(F.min("print").alias("src"), F.max("print").alias("last")).where("src < last").select("word", "src"), "simhash-words")
    links = staged(halfway.join(met, "word").where("print <> src").select("src", F.col("print").alias("dst")).distinct(), "simhash-links")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    labels = connected_components(linked, links)
    labelled = distinct.join(labels, distinct["print"] == labels["id"], "left").select("print", "low", F.coalesce("component", "print").alias("label"))
    labelled = staged(labelled, "simhash-labels")
    lowest = staged(labelled.groupBy("label").agg(F.min("low").alias("component_id")), "simhash-lowest")
    found = staged(labelled.join(lowest, "label").select("print", "component_id"), "simhash-components")
    return prints.join(found, "print").select("doc_id", "print", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_copies(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
