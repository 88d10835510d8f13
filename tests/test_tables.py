"""Versioned tables: stage, validate, publish; a rejected copy leaves the published one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.operators.checks import check_primary_key
from ledgerframe.sources import tables as store
from ledgerframe.sources.schemas import TARGET


def test_publish_staged_table_swaps_and_keeps_old_copy(spark, tmp_path):
    spec = TARGET["subnetworks"]
    location = str(tmp_path / "loc")
    first = store.staged_path(location, "subnetworks", "v1")
    store.load_table(spark.createDataFrame([(1, "00"), (2, "01")], spec.schema), spec, first)
    store.publish(spark, location, [("subnetworks", first, 2)], "v1")

    def bad(df):
        return df.withColumn("id", F.lit(1))

    with pytest.raises(MigrationError):
        store.publish_staged_table(spark, location, spec, bad, lambda df: check_primary_key(df.select("id"), ["id"]))
    assert store.published(spark, location)["subnetworks"][0] == first

    def renumber(df):
        return df.withColumn("id", (F.col("id") + 10).cast("int"))

    new = store.publish_staged_table(spark, location, spec, renumber, lambda df: check_primary_key(df.select("id"), ["id"]))
    assert sorted(r.id for r in new.collect()) == [11, 12]
    current = store.published(spark, location)["subnetworks"]
    assert current[0] != first and current[1] == 2
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == [1, 2]


def test_load_table_rejects_wrong_types(spark, tmp_path):
    spec = TARGET["subnetworks"]
    with pytest.raises(MigrationError):
        store.load_table(spark.createDataFrame([(1, 2)], "id int, subnetwork_id int"), spec, str(tmp_path / "x"))


def test_clustered_write_sorts_within_files(spark, tmp_path):
    df = spark.createDataFrame([(f"a{i % 3}", i, bytes([i])) for i in range(30)], "address string, block_time long, transaction_id binary")
    path = store.write_clustered(df, str(tmp_path / "c"), ["address", "block_time"], bloom_columns=["address"], num_partitions=3)
    back = spark.read.parquet(path).withColumn("_f", F.input_file_name())
    for f in [r._f for r in back.select("_f").distinct().collect()]:
        part = [(r.address, r.block_time) for r in back.where(F.col("_f") == f).collect()]
        assert part == sorted(part)
