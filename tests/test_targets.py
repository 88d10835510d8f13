"""Jobs on migrated targets: quarantine, catching up, comparison with the legacy tables, and reports without these."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.operators.reshape import dedupe_first
from ledgerframe.plans import ledger, migrate
from ledgerframe.plans.audits import preflight_migration_check
from ledgerframe.plans.catch_up import catch_up_migration, new_rows
from ledgerframe.plans.export import LegacyExport, MigratedLedger
from ledgerframe.plans.quarantine import MADE_FROM, migrate_with_quarantine
from ledgerframe.plans.reports import REPORTS, write_reports
from ledgerframe.plans.verify import compare_rows, verify_migration
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import read_legacy_tables
from ledgerframe.sources.schemas import LEGACY_TABLES, TARGET
from tests.helpers import norm_rows
from tests.test_audits import dirty_tables
from tests.test_migrate import block_row, inputs_row, legacy, tx_row


def small_tables(spark, **changed):
    rows = {
        "vars": [("checkpoint", "0")],
        "blocks": [block_row("aa"), block_row("bb")],
        "transactions": [tx_row("01", "s1"), tx_row("02", "s2", acc_hash="bb")],
        "transactions_inputs": [inputs_row(1, "01", 0), inputs_row(2, "01", 0)],
        "transactions_outputs": [(1, "01", 0, 5, "aa", "chain:qq", "p", None)],
        "tx_id_address_mapping": [(1, "01", "chain:qq", 1, True)],
    }
    return {t: legacy(spark, t, changed.get(t, r)) for t, r in rows.items()}


def differences(spark, tables, location):
    found = verify_migration(spark, tables, location, store.fresh_location(spark, "test-differences")).collect()
    return {r[0]: tuple(r)[3:] for r in found if any(tuple(r)[3:])}


def test_quarantine_takes_exactly_the_rows_that_preflight_lists(spark):
    tables = dirty_tables(spark)
    tables["vars"] = legacy(spark, "vars", [("checkpoint", "0"), ("network", None), ("k", "1"), ("k", "2")])
    tables["transactions_outputs"] = legacy(
        spark, "transactions_outputs", [(1, "0g", 0, 5, "aa", "chain:qq", "p", None), (2, "05", 0, 5, "zz", "chain:qq", "p", None), (3, "05", 0, 6, "aa", "chain:qq", "p", None)]
    )
    location = store.fresh_location(spark, "test-quarantine")
    counts = {r[0]: (r[1], r[2]) for r in migrate_with_quarantine(spark, tables, location).collect()}
    listed = {(r.table_name, r.row_key, r.column_name, r.reason) for r in preflight_migration_check(tables).collect()}
    aside, (run,) = set(), store.list_dirs(spark, f"{location}/_quarantine")
    for table in LEGACY_TABLES:
        rows = spark.read.parquet(f"{location}/_quarantine/{run}/{table}")
        assert rows.columns == [*tables[table].columns, "reasons", "table_name"]
        aside |= {(r["table_name"], None if r[0] is None else str(r[0]), x.column_name, x.reason) for r in rows.collect() for x in r.reasons}
        assert {n for t, (_, n) in counts.items() if MADE_FROM.get(t) == table} == {rows.count()}
    assert aside == listed
    assert counts["transactions"] == (1, 4) and counts["vars"] == (2, 3) and counts["chain_blocks"] == (0, 0)
    outputs = store.read_published(spark, location, TARGET["transactions_outputs"]).collect()
    assert [r.amount for r in outputs] == [6]  # the later copy counts, as the first one is set aside


def test_quarantine_of_clean_and_of_stamped_tables(spark):
    tables = small_tables(spark)
    location = store.fresh_location(spark, "test-quarantine")
    assert {r.quarantined_rows for r in migrate_with_quarantine(spark, tables, location).collect()} == {0}
    assert differences(spark, tables, location) == {}
    with pytest.raises(MigrationError, match="schema_version"):
        migrate_with_quarantine(spark, small_tables(spark, vars=[("schema_version", "1")]), store.fresh_location(spark, "test-quarantine"))


def test_catching_up_equals_a_full_migration(spark):
    location = store.fresh_location(spark, "test-catch-up")
    first = small_tables(spark)
    migrate.migrate_tables(spark, first, location)
    later = small_tables(
        spark,
        vars=[("checkpoint", "7"), ("more", "1")],
        blocks=[block_row("AA"), block_row("bb"), block_row("cc")],
        transactions=[tx_row("01", "s1", acc_hash="cc"), tx_row("02", "s2", acc_hash="aa"), tx_row("03", "s0", blocks=["aa", "cc"]), tx_row("04", "s2")],
        transactions_inputs=[inputs_row(1, "01", 0), inputs_row(2, "01", 0), inputs_row(5, "03", 1), inputs_row(4, "03", 1, sig=3), inputs_row(6, "01", 0)],
        transactions_outputs=[(1, "01", 0, 5, "aa", "chain:qq", "p", None), (2, "03", 0, 7, "aa", None, "p", None)],
        tx_id_address_mapping=[(1, "01", "chain:qq", 1, True), (2, "03", "chain:qq", 1, True)],
    )
    counts = {r[0]: tuple(r)[1:] for r in catch_up_migration(spark, later, location).collect()}
    assert counts["transactions"] == (2, 2, 4) and counts["transactions_acceptances"] == (1, 1, 2) and counts["transactions_inputs"] == (1, 1, 2)
    assert differences(spark, later, location) == {}
    ids = {r.subnetwork_id: r.id for r in store.read_published(spark, location, TARGET["subnetworks"]).collect()}
    assert ids == {"s1": 1, "s2": 2, "s0": 3}
    again = catch_up_migration(spark, later, location).collect()
    assert all(r.rows_added == 0 and r.row_count == counts[r.table_name][2] for r in again)
    assert differences(spark, later, location) == {}


@pytest.mark.parametrize("changed", [
    {"transactions_inputs": [inputs_row(1, "01", 0), inputs_row(2, "01", 0, sig=70_000)]},
    {"blocks": [block_row("aa"), block_row("bb"), block_row("BB")]},
])
def test_a_bad_late_row_leaves_the_target_as_it_was(spark, changed):
    location = store.fresh_location(spark, "test-catch-up")
    migrate.migrate_tables(spark, small_tables(spark), location)
    before = store.published_folders(spark, location)
    with pytest.raises(MigrationError):
        catch_up_migration(spark, small_tables(spark, **changed), location)
    assert store.published_folders(spark, location) == before
    with pytest.raises(MigrationError, match="no finished migration"):
        catch_up_migration(spark, small_tables(spark), store.fresh_location(spark, "test-nothing"))


def test_comparison_counts_each_kind_of_difference(spark, tmp_path):
    schema = "k int, a string, b string, c array<string>"
    expected = spark.createDataFrame([(1, "x", None, None), (2, None, "x", []), (3, "x", "y", [None]), (4, "x", "y", ["a"]), (5, "", None, None)], schema)
    found = spark.createDataFrame(
        [(1, None, "x", None), (2, None, "x", []), (2, None, "x", []), (2, None, "z", []), (3, "x", "y", []), (5, "", None, None), (6, "n", None, None), (None, "n", None, None)], schema
    )
    counts = compare_rows(expected, found, ("k",), f"{tmp_path}/differences")
    assert list(counts.values()) == [5, 8, 1, 4, 2]
    assert counts["found_rows"] == counts["expected_rows"] - counts["missing_rows"] + counts["extra_rows"]
    keys = {r.k: (r.missing_rows, r.extra_rows, r.changed_rows) for r in spark.read.parquet(f"{tmp_path}/differences").collect()}
    assert keys == {1: (0, 0, 1), 2: (0, 2, 0), 3: (0, 0, 1), 4: (1, 0, 0), 6: (0, 1, 0), None: (0, 1, 0)}


def test_reports_equal_those_on_the_legacy_tables(spark, sf0001):
    location, out = store.fresh_location(spark, "test-reports"), store.fresh_location(spark, "test-reports")
    migrate.migrate_tables(spark, read_legacy_tables(spark, sf0001), location)
    summary = {r.report: r for r in write_reports(spark, location, out).collect()}
    assert list(summary) == list(REPORTS)
    for name, (build, column) in REPORTS.items():
        wanted = build(LegacyExport(spark, sf0001))
        assert norm_rows(spark.read.parquet(f"{out}/{name}").collect()) == norm_rows(wanted.collect()), name
        total = wanted.agg(F.count(F.lit(1)), F.sum(F.col(column).cast("decimal(38,0)"))).first()
        assert (summary[name].row_count, summary[name].total) == tuple(total)


def test_reports_without_rows_have_no_total(spark):
    location = store.fresh_location(spark, "test-reports")
    migrate.migrate_tables(spark, {t: df.limit(0) for t, df in small_tables(spark).items()}, location)
    assert MigratedLedger(spark, location).block_times.count() == 0
    assert {(r.row_count, r.total) for r in write_reports(spark, location, store.fresh_location(spark, "test-reports")).collect()} == {(0, None)}


def test_new_rows_are_shuffled_once_for_join_and_dedup(spark):
    rows = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 2, 0)], "id long, k long, j long")
    new = new_rows(rows, spark.createDataFrame([(2, 0)], "k long, j long"), ["k", "j"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        once = dedupe_first(new, ["k", "j"], "id")
        assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert [tuple(r) for r in once.collect()] == [(1, 1, 0)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_unspent_coins_are_computed_once_for_all_reports(spark, monkeypatch):
    location, calls, right = store.fresh_location(spark, "test-reports"), [], ledger.utxo_set
    migrate.migrate_tables(spark, small_tables(spark), location)
    monkeypatch.setattr(ledger, "utxo_set", lambda *tables: calls.append(1) or right(*tables))
    write_reports(spark, location, store.fresh_location(spark, "test-reports"))
    assert len(calls) == 1
