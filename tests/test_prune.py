"""Archiving of old history against plain Python, over the small export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.plans import migrate, prune
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import read_legacy_tables
from ledgerframe.sources.schemas import TARGET, TARGET_TABLES
from tests.helpers import diff, norm_rows


def read_all(spark, location):
    return {t: store.read_published(spark, location, TARGET[t]).collect() for t in TARGET_TABLES}


def unspent(tables):
    accepted = {bytes(r.transaction_id) for r in tables["transactions_acceptances"]}
    spent = {(r.previous_outpoint_hash, r.previous_outpoint_index) for r in tables["transactions_inputs"] if r.transaction_id in accepted}
    return {(r.transaction_id, r["index"], r.amount) for r in tables["transactions_outputs"] if r.transaction_id in accepted and (r.transaction_id, r["index"]) not in spent}


def expected(tables, before):
    """The rows that stay, by table."""
    coins = {c[0] for c in unspent(tables)}
    accepted = {r.transaction_id for r in tables["transactions_acceptances"]}
    gone = {r.transaction_id for r in tables["transactions"] if r.block_time is not None and r.block_time < before and r.transaction_id not in coins}
    spent = {(r.previous_outpoint_hash, r.previous_outpoint_index) for r in tables["transactions_inputs"] if r.transaction_id in gone & accepted}
    left = {t: [r for r in rows if t not in (*prune.OF_TRANSACTIONS, "transactions_outputs") or r.transaction_id not in gone] for t, rows in tables.items()}
    left["transactions_outputs"] = [r for r in left["transactions_outputs"] if (r.transaction_id, r["index"]) not in spent]
    named = {r.block_hash for t in ("blocks_transactions", "transactions_acceptances") for r in left[t]}
    left["blocks"] = [r for r in tables["blocks"] if r.timestamp is None or r.timestamp >= before or r.hash in named]
    return left


def test_pruning_twice_keeps_coins_and_archives_the_rest(spark, sf0001):
    location, archive = store.fresh_location(spark, "test-prune"), store.fresh_location(spark, "test-archive")
    legacy = read_legacy_tables(spark, sf0001)
    unused = legacy["blocks"].orderBy("timestamp").limit(1).withColumn("hash", F.lit("ff" * 32))  # made up: an old block without transactions
    migrate.migrate_tables(spark, legacy | {"blocks": legacy["blocks"].unionByName(unused)}, location)
    tables = first = read_all(spark, location)
    times = store.read_published(spark, location, TARGET["transactions"]).agg(F.percentile("block_time", F.array(F.lit(0.4), F.lit(0.8)))).first()[0]
    for before in map(int, times):
        counts = {r[0]: tuple(r)[1:] for r in prune.prune_old_history(spark, location, archive, before).collect()}
        wanted, found = expected(tables, before), read_all(spark, location)
        for table in TARGET_TABLES:
            got, due = norm_rows(found[table]), norm_rows(wanted[table])
            assert got == due, f"{table}: {diff(got, due)}"
        assert counts == {t: (len(tables[t]), len(tables[t]) - len(found[t]), len(found[t])) for t in TARGET_TABLES}
        assert counts["transactions"][1] and counts["transactions_outputs"][1]
        tables = found
    assert unspent(tables) == unspent(first)
    assert len(tables["blocks"]) < len(first["blocks"])
    for table in (*prune.OF_TRANSACTIONS, "transactions_outputs", "blocks"):
        archived = spark.read.schema(TARGET[table].schema).parquet(*[f"{archive}/{table}/{d}" for d in store.list_dirs(spark, f"{archive}/{table}")]).collect()
        assert norm_rows(archived) + norm_rows(tables[table]) == norm_rows(first[table])


def test_changed_balances_are_not_published(spark, sf0001, monkeypatch):
    location = store.fresh_location(spark, "test-prune")
    with pytest.raises(MigrationError, match="no finished migration"):
        prune.prune_old_history(spark, location, f"{location}-archive", 0)
    migrate.migrate_all(spark, sf0001, location)
    folders, right = store.published_folders(spark, location), prune.keys_to_archive

    def without_spent_outputs(ledger, coins, before):
        keys = right(ledger, coins, before)
        return keys | {"transactions_outputs": keys["transactions_outputs"].join(keys["transactions"], "transaction_id", "left_semi")}

    monkeypatch.setattr(prune, "keys_to_archive", without_spent_outputs)
    with pytest.raises(MigrationError, match="unspent outputs"):
        prune.prune_old_history(spark, location, f"{location}-archive", 2**62)
    assert store.published_folders(spark, location) == folders


def test_a_table_is_shuffled_once_for_both_parts(spark, sf0001, monkeypatch):
    """Kept and archived rows of a table come from one join with the keys that go."""
    location, joins = store.fresh_location(spark, "test-prune"), []
    migrate.migrate_all(spark, sf0001, location)
    right = prune.keys_to_archive

    def noted(ledger, coins, before):
        keys = right(ledger, coins, before)
        target = ledger.target
        ledger.target = lambda table: joins.append(table) or target(table)
        return keys

    monkeypatch.setattr(prune, "keys_to_archive", noted)
    plans = []
    load = store.load_table
    monkeypatch.setattr(store, "load_table", lambda df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()) or load(df, *rest))
    prune.prune_old_history(spark, location, f"{location}-archive", 2**62)
    assert sorted(joins) == sorted([*prune.OF_TRANSACTIONS, "transactions_outputs", "blocks"])
    assert len(plans) == 2 * len(joins)
    assert all("InMemoryTableScan" in plan for plan in plans)
