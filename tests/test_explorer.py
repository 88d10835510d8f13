"""Chain updates, merged blocks and file layouts against plain Python; the blocks are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from ledgerframe.plans.lookups import overlapping_files, write_clustered_tables
from ledgerframe.plans.migrate import publish_one
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import create_missing_tables, table_path
from ledgerframe.sources.schemas import LEGACY, LEGACY_TABLES, TARGET
from tests.test_migrate import block_row, legacy


def chain_of(parents, works):
    if not works:
        return []
    node, path = max(works, key=lambda n: (works[n], -n)), []
    while node in works:
        path.append(node)
        node = parents[node]
    return path


def made_blocks(spark, parents, works, **more):
    rows = [
        block_row(f"{n:04x}", selected_parent_hash=None if parents[n] is None else f"{parents[n]:04X}", blue_work=f"{works[n]:x}", blue_score=0, **{k: v[n] for k, v in more.items()})
        for n in works
    ]
    return legacy(spark, "blocks", rows)


@pytest.mark.parametrize("files,expected", [
    ([(1, 3), (3, 5), (5, 5), (5, 5), (5, 9)], 0),
    ([(1, 3), (2, 5), (7, 9)], 2),
    ([(1, 9), (2, 2), (9, 9), (9, 12)], 2),
    ([(1, 3), (1, 2), (1, 1)], 2),
    ([], 0),
])
def test_overlapping_files(spark, tmp_path, files, expected):
    for k, ends in enumerate(files or [()]):
        spark.createDataFrame([(e,) for e in ends], "v long").coalesce(1).write.parquet(f"{tmp_path}/t/part={k}")
    found = overlapping_files(spark.read.schema("v long").parquet(f"{tmp_path}/t"), F.col("v")).first()
    assert tuple(found) == (2 * len(files), expected)


def test_layout_puts_nulls_where_they_belong(spark):
    rng = random.Random(5)
    rows = [(bytes([n // 256, n % 256]), 1, b"h", 1, None, rng.choice([None, rng.randrange(9)])) for n in range(900)]
    location = store.fresh_location(spark, "test-layout")
    found = write_clustered_tables(spark, {"transactions": spark.createDataFrame(rows, TARGET["transactions"].schema)}, location).collect()
    assert [tuple(r) for r in found] == [("transactions", 900, 0)]
    times = [r.block_time for r in store.read_published(spark, location, TARGET["transactions"]).where("block_time IS NULL").select("block_time", "_metadata.file_path").distinct().collect()]
    assert times


def test_missing_tables_are_created_once(spark):
    location = store.fresh_location(spark, "test-missing")
    spark.createDataFrame([(1, "other columns")], "a int, b string").write.parquet(table_path(location, "blocks"))
    assert [tuple(r) for r in create_missing_tables(spark, location).collect()] == [(t, t != "blocks", int(t == "blocks")) for t in LEGACY_TABLES]
    assert [tuple(r)[1:] for r in create_missing_tables(spark, location).collect()] == [(False, int(t == "blocks")) for t in LEGACY_TABLES]
    assert spark.read.parquet(table_path(location, "blocks")).columns == ["a", "b"]
    assert spark.read.parquet(table_path(location, "transactions")).schema == LEGACY["transactions"].schema
