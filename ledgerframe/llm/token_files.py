"""Token ids as Arrow IPC files of equal-length sequences with masks.

Each file holds record batches with two fixed-size-list columns: ``ids`` and
``mask`` (true for real ids, false for the padding that ends a file).  A reader
maps the file and addresses any sequence without decoding anything before it.
Documents follow one another without gaps, in ascending id order, across
sequences, batches and files.

The index is a small table with a row per file: the documents in it and their
lengths.  Spark commits it, so files of failed or repeated task attempts are
never listed and never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.encoding import id_width, tokenizer_definition, worker_encoder
from ledgerframe.llm.workspace import shared_folder, staged, table

SEQUENCE_LENGTH = 2048
#: Ids after which a file ends with the current document.
FILE_IDS = 8_000_000
BATCH_SEQUENCES = 512


def _store(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def write_sequences(path: str, ids: np.ndarray, length: int) -> None:
    """Write one stream of ids as sequences of ``length``; only the last is padded."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    real = np.zeros(rows * length, bool)
    real[: len(ids)] = True
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, real)]
    batch = pa.record_batch(columns, names=["ids", "mask"])
    store, where = _store(path)
    with store.open_output_stream(where) as out, pa.ipc.new_file(out, batch.schema) as writer:
        for first in range(0, rows, BATCH_SEQUENCES):
            writer.write_batch(batch.slice(first, BATCH_SEQUENCES))


def read_sequences(path: str) -> np.ndarray:
    """The unpadded ids of a file."""
    store, where = _store(path)
    with store.open_input_file(where) as source:
        made = pa.ipc.open_file(source)
        parts = []
        for k in range(made.num_record_batches):
            batch = made.get_batch(k)
            ids, mask = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
            parts.append(ids[mask])
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``folder``; return the index.

    A null text counts as empty; each document ends with ``end_id``.  A null id
    sorts first, equal ids are ordered by text.  No documents make no files.
    Index: ``part, number`` (file order), ``path, doc_ids, lengths, n_ids``.
    """
    width = id_width(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = worker_encoder(definition, end_id), TaskContext.get().partitionId(), 0
        names, made, size = [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/part-{part:06d}-{number:05d}-{uuid.uuid4().hex}.arrow"
            write_sequences(path, np.frombuffer(b"".join(made), f"<u{width}"), length)
            row = {"part": part, "number": number, "path": path, "doc_ids": names, "lengths": [len(x) // width for x in made], "n_ids": size}
            return pa.RecordBatch.from_pylist([row], index_schema)

        for batch in batches:
            encoded = encoder.encode_all(x.as_py() for x in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                names.append(doc_id)
                made.append(ids)
                size += len(ids) // width
                if size >= FILE_IDS:
                    yield close()
                    names, made, size, number = [], [], 0, number + 1
        if made:
            yield close()

    index_schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64())])
    store, where = _store(folder)
    store.create_dir(where, recursive=True)
    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions("doc_id", "text")
    return staged(ranged.mapInArrow(encode, "part int, number int, path string, doc_ids array<long>, lengths array<long>, n_ids long"), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32``."""
    # a row per file: the running total needs no more than the file sizes
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = index.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_sequences(row["path"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first"]), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.join(starts, ["part", "number"]).repartition("path").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document to token files and return what the files hold."""
    definition = tokenizer_definition("word_bpe_49k.json")
    index = write_token_files(table(spark, sf_dir, "documents"), definition, 1, shared_folder(spark, "token-files"))
    return read_token_files(index)
