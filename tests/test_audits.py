"""Audits on small hand-built legacy tables with one planted problem per row."""

from __future__ import annotations

import pytest

from ledgerframe.plans import audits
from ledgerframe.sources.schemas import LEGACY
from tests.test_migrate import block_row, inputs_row, legacy, tx_row


def dirty_tables(spark):
    return {
        "vars": legacy(spark, "vars", [("checkpoint", "0"), ("schema_version", "1"), ("network", None)]),
        "blocks": legacy(
            spark,
            "blocks",
            [
                block_row("aa"),
                block_row("AA"),  # same decoded hash
                block_row("bb", parents=["01", "zz"]),  # bad element at position 1
                block_row("cc", version=40000),  # overflow
                block_row("dd", pruning_point="ab c"),  # even length, bad after the rule
            ],
        ),
        "transactions": legacy(
            spark,
            "transactions",
            [
                tx_row("01", mass="1.5"),
                tx_row("02", sub=None),
                tx_row("03", blocks=["aa", None]),
                tx_row("04", blocks=["ee", "EE"]),
                tx_row("05", mass=" 7 "),
            ],
        ),
        "transactions_inputs": legacy(
            spark,
            "transactions_inputs",
            [inputs_row(1, "01", None), inputs_row(2, "02", 0, sig=70000), inputs_row(3, "03", 0), inputs_row(4, "03", 0)],
        ),
        "transactions_outputs": legacy(spark, "transactions_outputs", [(1, "0g", 0, 5, "aa", "chain:qq", "p", None)]),
        "tx_id_address_mapping": legacy(
            spark, "tx_id_address_mapping", [(1, "01", "chain:qq", 1, True), (2, "01", "other:qq", 1, True), (3, "a" * 66, "chain:" + "x" * 70, 1, None)]
        ),
    }


def test_preflight_lists_each_problem(spark):
    got = {tuple(r) for r in audits.preflight_migration_check(dirty_tables(spark)).collect()}
    expected = {
        ("vars", "schema_version", "key", "stamped"),
        ("vars", "network", "value", "null_value"),
        ("blocks", "aa", "hash", "duplicate_key"),
        ("blocks", "AA", "hash", "duplicate_key"),
        ("blocks", "bb", "parents", "bad_hex"),
        ("blocks", "cc", "version", "overflow"),
        ("blocks", "dd", "pruning_point", "bad_hex"),
        ("transactions", "01", "mass", "bad_mass"),
        ("transactions", "02", "subnetwork_id", "null_subnetwork"),
        ("transactions", "03", "block_hash", "null_key"),
        ("transactions", "04", "block_hash", "duplicate_key"),
        ("transactions_inputs", "1", "index", "null_key"),
        ("transactions_inputs", "2", "sig_op_count", "overflow"),
        ("transactions_outputs", "1", "transaction_id", "bad_hex"),
        ("tx_id_address_mapping", "1", "address,transaction_id", "duplicate_key"),
        ("tx_id_address_mapping", "2", "address,transaction_id", "duplicate_key"),
    }
    assert got == expected


def test_invalid_hex_positions(spark):
    got = {tuple(r) for r in audits.find_invalid_hex(dirty_tables(spark)).collect()}
    assert ("blocks", "bb", "parents", 1, "zz") in got
    assert ("blocks", "dd", "pruning_point", None, "ab c") in got
    assert ("transactions_outputs", "1", "transaction_id", None, "0g") in got


def test_int_overflow(spark):
    got = {tuple(r) for r in audits.find_int_overflow(dirty_tables(spark)).collect()}
    assert got == {("blocks", "cc", "version", 40000), ("transactions_inputs", "2", "sig_op_count", 70000)}


def test_legacy_constraints(spark):
    t = dirty_tables(spark)
    t["vars"] = legacy(spark, "vars", [("k", None), ("k", "v")])
    got = {tuple(r) for r in audits.validate_legacy_constraints(t).collect()}
    assert ("vars", "primary_key", "key", "k", 2) in got
    assert ("vars", "not_null", "value", None, 1) in got
    assert ("tx_id_address_mapping", "max_length", "transaction_id", "a" * 66, 1) in got
    assert ("tx_id_address_mapping", "max_length", "address", "chain:" + "x" * 70, 1) in got
    # the unique constraint compares exact text: the two rows differ in their prefix
    assert not any(r[1] == "unique" for r in got)


def test_dedup_report_and_flag_mismatch(spark):
    ins = legacy(spark, "transactions_inputs", [inputs_row(1, "ab", 0), inputs_row(2, "AB", 0), inputs_row(3, "ab", 0, poh="cc")])
    outs = spark.createDataFrame([], LEGACY["transactions_outputs"].schema)
    got = {tuple(r) for r in audits.dedup_dropped_rows(ins, outs).collect()}
    assert got == {("transactions_inputs", 2, 1, True), ("transactions_inputs", 3, 1, False)}
    tx = legacy(spark, "transactions", [tx_row("01", accepted=None), tx_row("02", accepted=True), tx_row("03", accepted=False, acc_hash="aa"), tx_row("04", accepted=True, acc_hash="aa")])
    flags = {tuple(r) for r in audits.acceptance_flag_mismatch(tx).collect()}
    assert flags == {("01", None, False), ("02", True, False), ("03", False, True)}


def test_target_key_report_counts(spark):
    t = dirty_tables(spark)
    t["transactions"] = legacy(spark, "transactions", [tx_row("01", blocks=["aa", None]), tx_row("02", blocks=["ee", "EE"])])
    t["blocks"] = legacy(spark, "blocks", [block_row("aa"), block_row("AA")])
    t["transactions_inputs"] = legacy(spark, "transactions_inputs", [inputs_row(1, "01", None), inputs_row(2, "03", 0)])
    t["transactions_outputs"] = legacy(spark, "transactions_outputs", [(1, "01", 0, 5, "aa", "chain:qq", "p", None)])
    t["tx_id_address_mapping"] = legacy(spark, "tx_id_address_mapping", [(1, "01", "chain:qq", 1, True), (2, "01", "other:qq", 1, True)])
    got = {r.table_name: (r.duplicate_keys, r.null_keys) for r in audits.check_target_keys(spark, t).collect()}
    assert got["blocks"] == (1, 0)
    assert got["blocks_transactions"] == (1, 1)
    assert got["transactions_inputs"] == (0, 1)
    assert got["addresses_transactions"] == (1, 0)
    assert got["vars"] == (1, 0)
    assert got["chain_blocks"] == (0, 0)


AUDITS_WITH_SQL = [
    "validate_legacy_constraints",
    "check_mapping_unique",
    "check_required_columns",
    "check_length_limits",
    "find_int_overflow",
    "find_unparseable_mass",
    "acceptance_flag_mismatch",
    "subnetwork_case_variants",
    "address_prefix_audit",
    "odd_length_pruning_points",
    "preflight_migration_check",
    "find_invalid_hex",
]
