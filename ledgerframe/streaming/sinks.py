"""Streaming sources and sinks: legacy files in, replay-safe batch tables out.

Each micro-batch writes its rows to a fresh ``<target>/batch_id=<n>/attempt=<k>/``
folder in one Spark job, which adds ``_SUCCESS`` when it commits.  Readers use
the first committed attempt of each batch only, so an attempt that was
interrupted (even half way through its commit) is never read.  When a query
restarts from its checkpoint and replays batch ``n``, a committed attempt is
recognised and the batch is skipped.  Rows are therefore visible exactly once,
without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerframe.sources.tables import BatchTable

__all__ = ["BatchTable", "await_all", "legacy_stream", "run_to_end", "start_until_caught_up"]


def legacy_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Legacy rows arriving as Parquet files in ``source_dir`` (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_until_caught_up(stream: DataFrame, handler, checkpoint_dir: str, name: str):
    """Start a query that processes everything available now in micro-batches, then stops.

    Progress (source offsets per batch) is recorded in ``checkpoint_dir``; a
    restart with the same folder continues after the last finished batch.
    """
    return (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


def await_all(queries) -> None:
    """Wait for every query; raise the first failure after all have stopped."""
    errors = []
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            errors.append(q.exception())
    if errors:
        raise errors[0]


def run_to_end(stream: DataFrame, handler, checkpoint_dir: str, name: str):
    """Run one query until it has caught up with its source (see ``start_until_caught_up``)."""
    query = start_until_caught_up(stream, handler, checkpoint_dir, name)
    await_all([query])
    return query
