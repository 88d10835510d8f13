"""Shared-folder staging and column selection used by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under ``spark.checkpoint.dir``, which all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The files survive lost executors, so nothing before them runs again.
    """
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def remainder(key: str, modulus: int) -> Column:
    """crc32 of the key's decimal text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_computed(df: DataFrame, name: str, kind: str, compute: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` with a column of SQL type ``kind`` that ``compute`` makes from Arrow batches; other columns pass through."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, compute(batch)], names=[*batch.schema.names, name])

    return df.mapInArrow(add, T.StructType([*df.schema.fields, T.StructField(name, T.DataType.fromDDL(kind))]))
