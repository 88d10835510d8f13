"""Streaming jobs: several batches, restarts from the checkpoint, failures at a batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import migrate
from ledgerframe.sources.legacy import read_legacy_table
from ledgerframe.sources.schemas import LEGACY
from ledgerframe.streaming import aggregates, migrate_stream
from tests.helpers import norm_rows


def arrive(df, folder, parts, order):
    """Write ``df`` as ``parts`` arrival folders in ``order``; return their paths."""
    from pyspark.sql import Window

    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order))).cache()
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/arrival{i:03d}"
        ranked.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_inputs_stream_restart_equals_batch(spark, sf001, tmp_path):
    legacy = read_legacy_table(spark, sf001, "transactions_inputs")
    src = str(tmp_path / "src")
    arrive(legacy, src, 6, "id")
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    # first run sees only half of the files, then stops
    first = migrate_stream.stream_migrate_inputs(spark, f"{src}/arrival00[1-3]", target, ckpt, files_per_batch=1)
    assert first.count() > 0
    # restarting over the full folder continues after the recorded batches
    out = migrate_stream.stream_migrate_inputs(spark, f"{src}/*", target, ckpt, files_per_batch=1)
    assert norm_rows(out.collect()) == norm_rows(migrate.migrate_inputs(legacy).collect())
    again = migrate_stream.stream_migrate_inputs(spark, f"{src}/*", target, ckpt, files_per_batch=1)
    assert again.count() == out.count()


def test_outputs_stream_first_write_wins_over_later_amount(spark, tmp_path):
    rows = [(1, "ab", 0, None, "aa", "chain:qq", "p", None), (2, "cd", 0, 3, "aa", "chain:rr", "p", None), (3, "AB", 0, 5, "aa", "chain:qq", "p", None)]
    df = spark.createDataFrame(rows, LEGACY["transactions_outputs"].schema)
    src = str(tmp_path / "src")
    arrive(df, src, 3, "id")
    out = migrate_stream.stream_migrate_outputs(spark, f"{src}/*", str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
    got = sorted((bytes(r.transaction_id), r.amount) for r in out.collect())
    assert got == [(b"\xab", None), (b"\xcd", 3)]


def test_address_map_collision_fails_at_its_batch(spark, tmp_path):
    rows = [(1, "ab", "chain:qq", 1, True), (2, "cd", "chain:rr", 1, True), (3, "ab", "other:qq", 2, True)]
    df = spark.createDataFrame(rows, LEGACY["tx_id_address_mapping"].schema)
    src = str(tmp_path / "src")
    arrive(df, src, 3, "id")
    target = str(tmp_path / "t")
    with pytest.raises(Exception, match="already written"):
        migrate_stream.stream_migrate_address_map(spark, f"{src}/*", target, str(tmp_path / "c"), files_per_batch=1)
    kept = spark.read.parquet(target)
    assert kept.count() == 2


def test_hourly_counts_with_late_rows_and_restart(spark, sf001, tmp_path):
    tx = read_legacy_table(spark, sf001, "transactions")
    src = str(tmp_path / "src")
    arrive(tx.withColumn("_o", F.rand(3)), src, 4, "_o")
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    aggregates.stream_hourly_transactions(spark, f"{src}/arrival00[1-2]", target, ckpt, files_per_batch=1)
    out = aggregates.stream_hourly_transactions(spark, f"{src}/*", target, ckpt, files_per_batch=1)
    expected = (
        tx.where(F.col("block_time").isNotNull())
        .groupBy((F.floor(F.col("block_time") / 3600000) * 3600000).cast("bigint").alias("hour_ms"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("accepting_block_hash").isNotNull()).alias("accepted"))
    )
    assert norm_rows(out.collect()) == norm_rows(expected.collect())


def test_balances_from_interleaved_streams(spark, sf001, tmp_path):
    from ledgerframe.plans.ledger import address_balances_job

    src = tmp_path / "src"
    tx = read_legacy_table(spark, sf001, "transactions")
    ins = read_legacy_table(spark, sf001, "transactions_inputs")
    outs = read_legacy_table(spark, sf001, "transactions_outputs")
    arrive(tx.withColumn("_o", F.rand(1)), str(src / "tx"), 3, "_o")
    arrive(ins, str(src / "in"), 3, "id")
    arrive(outs, str(src / "out"), 3, "id")
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    # inputs (spends) arrive before the outputs they spend, then everything
    aggregates.stream_address_balances(spark, str(src / "tx" / "arrival001"), str(src / "in" / "*"), str(src / "out" / "arrival001"), target, ckpt, 1)
    out = aggregates.stream_address_balances(spark, str(src / "tx" / "*"), str(src / "in" / "*"), str(src / "out" / "*"), target, ckpt, 1)
    assert norm_rows(out.collect()) == norm_rows(address_balances_job(spark, sf001).collect())


def test_double_spend_alerts_once(spark, tmp_path):
    # two transactions spend outpoint (aa, 0); a third spends it in a later batch
    rows = [(1, "01", 0, "aa", 0, "bb", 1), (2, "02", 0, "aa", 0, "bb", 1), (3, "03", 0, "aa", 0, "bb", 1), (4, "01", 0, "cc", 0, "bb", 1)]
    df = spark.createDataFrame(rows, LEGACY["transactions_inputs"].schema)
    src = str(tmp_path / "src")
    arrive(df, src, 4, "id")
    target = str(tmp_path / "t")
    out = aggregates.stream_double_spend_alerts(spark, f"{src}/*", target, str(tmp_path / "c"), files_per_batch=1)
    assert [(bytes(r.previous_outpoint_hash), r.previous_outpoint_index, r.spenders) for r in out.collect()] == [(b"\xaa", 0, 3)]
    assert spark.read.parquet(f"{target}/alerts").count() == 1


def test_interrupted_batch_attempt_is_never_read(spark, tmp_path):
    from ledgerframe.streaming.sinks import BatchTable

    table = BatchTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "k long").schema)
    rows = spark.createDataFrame([(1,), (2,)], "k long")
    # files of an attempt whose commit never finished: data present, no _SUCCESS
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.batch_path(0)}/attempt=0")
    assert not table.committed(0) and table.read().count() == 0
    table.write(rows, 0)
    assert table.committed(0)
    assert sorted(r.k for r in table.read().collect()) == [1, 2]
    table.write(spark.createDataFrame([(3,)], "k long"), 1)
    assert sorted(r.k for r in table.earlier(1).collect()) == [1, 2]
