"""Migration jobs on small hand-built legacy tables, including rows that must fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.operators import reshape
from ledgerframe.plans import migrate
from ledgerframe.sources import tables as store
from ledgerframe.sources.schemas import LEGACY, TARGET


def types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def legacy(spark, table, rows):
    return spark.createDataFrame(rows, LEGACY[table].schema)


def tx_row(tid, sub="00", mass="5", blocks=("aa",), accepted=None, acc_hash=None, block_time=1):
    return (tid, sub, "ee", mass, list(blocks) if blocks is not None else None, block_time, accepted, acc_hash)


def test_subnetwork_dictionary_in_code_point_order(spark):
    tx = legacy(spark, "transactions", [tx_row("01", "01"), tx_row("02", "00"), tx_row("03", "01"), tx_row("04", "0A"), tx_row("05", "0a")])
    rows = [tuple(r) for r in migrate.build_subnetworks(tx).orderBy("id").collect()]
    assert rows == [(1, "00"), (2, "01"), (3, "0A"), (4, "0a")]


def test_null_subnetwork_fails(spark):
    tx = legacy(spark, "transactions", [tx_row("01", None)])
    with pytest.raises(Exception, match="subnetwork_id"):
        migrate.build_subnetworks(tx).collect()
    with pytest.raises(Exception, match="subnetwork_id"):
        migrate.migrate_transactions(tx).collect()


def test_bridge_rows(spark):
    tx = legacy(spark, "transactions", [tx_row("01", blocks=["aa", "bb"]), tx_row("02", blocks=[]), tx_row("03", blocks=None)])
    rows = sorted((r.block_hash, r.transaction_id) for r in migrate.build_blocks_transactions(tx).collect())
    assert rows == [(b"\xaa", b"\x01"), (b"\xbb", b"\x01")]


@pytest.mark.parametrize("blocks", [["aa", "AA"], [None]])
def test_bridge_key_failures(spark, blocks):
    tx = legacy(spark, "transactions", [tx_row("01", blocks=blocks)])
    with pytest.raises(Exception):
        migrate.build_blocks_transactions(tx).collect()


def test_acceptances_ignore_flag(spark):
    tx = legacy(spark, "transactions", [tx_row("01", accepted=False, acc_hash="cc"), tx_row("02", accepted=True, acc_hash=None), tx_row("03", accepted=None, acc_hash="dd")])
    rows = sorted(tuple(r) for r in migrate.build_acceptances(tx).collect())
    assert rows == [(b"\x01", b"\xcc"), (b"\x03", b"\xdd")]


def test_repeated_decoded_transaction_fails(spark):
    tx = legacy(spark, "transactions", [tx_row("ab"), tx_row("AB")])
    with pytest.raises(MigrationError):
        migrate.migrate_transactions(tx)
    with pytest.raises(MigrationError):
        migrate.build_acceptances(legacy(spark, "transactions", [tx_row("ab", acc_hash="01"), tx_row("AB", acc_hash="02")]))


def test_migrate_transactions_columns(spark):
    tx = legacy(spark, "transactions", [tx_row("01", "00", " 12 "), tx_row("02", "01", None)])
    out = migrate.migrate_transactions(tx)
    assert types(out.schema) == types(TARGET["transactions"].schema)
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(b"\x01", 1, b"\xee", 12, None, 1), (b"\x02", 2, b"\xee", None, None, 1)]


def inputs_row(i, tid, index, poh="aa", poi=0, script="bb", sig=1):
    return (i, tid, index, poh, poi, script, sig)


def test_inputs_keep_lowest_id_whole_row(spark):
    rows = [inputs_row(2, "AB", 0, poh="02"), inputs_row(1, "ab", 0, poh="01"), inputs_row(3, "cd", 1)]
    out = migrate.migrate_inputs(legacy(spark, "transactions_inputs", rows))
    got = sorted((r.transaction_id, r["index"], r.previous_outpoint_hash) for r in out.collect())
    assert got == [(b"\xab", 0, b"\x01"), (b"\xcd", 1, b"\xaa")]


def test_bad_value_in_losing_duplicate_fails(spark):
    rows = [inputs_row(1, "ab", 0), inputs_row(2, "ab", 0, script="zz")]
    with pytest.raises(Exception, match="invalid hex"):
        migrate.migrate_inputs(legacy(spark, "transactions_inputs", rows)).collect()


def test_null_index_fails(spark):
    with pytest.raises(Exception, match="null key"):
        migrate.migrate_inputs(legacy(spark, "transactions_inputs", [inputs_row(1, "ab", None)])).collect()


def test_outputs_lowest_id_wins_even_with_null_amount(spark):
    rows = [(1, "ab", 0, None, "aa", "chain:qq", "p2pk", None), (2, "AB", 0, 5, "aa", "chain:qq", "p2pk", None)]
    out = migrate.migrate_outputs(legacy(spark, "transactions_outputs", rows)).collect()
    assert [(r.transaction_id, r.amount, r.script_public_key_address) for r in out] == [(b"\xab", None, "qq")]


def test_address_map_collision_after_cut_fails(spark):
    rows = [(1, "ab", "chain:qq", 1, True), (2, "ab", "other:qq", 1, True)]
    with pytest.raises(MigrationError):
        migrate.migrate_address_map(legacy(spark, "tx_id_address_mapping", rows))


def test_stamp_refuses_stamped_vars(spark):
    ok = migrate.stamp_schema_version(legacy(spark, "vars", [("checkpoint", "0")]))
    assert sorted(tuple(r) for r in ok.collect()) == [("checkpoint", "0"), ("schema_version", "1")]
    with pytest.raises(MigrationError):
        migrate.stamp_schema_version(legacy(spark, "vars", [("schema_version", "1")]))


def block_row(h, **kw):
    base = dict(
        hash=h,
        accepted_id_merkle_root="aa",
        difficulty=1.5,
        is_chain_block=True,
        merge_set_blues_hashes=["01"],
        merge_set_reds_hashes=[],
        selected_parent_hash="01",
        bits=-1,
        blue_score=3,
        blue_work="1f",
        daa_score=4,
        hash_merkle_root="bb ",
        nonce="42",
        parents=["01"],
        pruning_point="abc",
        timestamp=dt.datetime(2024, 1, 1, 0, 0, 0, 1900),
        utxo_commitment="cc",
        version=1,
    )
    base.update(kw)
    return tuple(base[f.name] for f in LEGACY["blocks"].schema.fields)


def test_migrate_blocks_row(spark):
    out = migrate.migrate_blocks(legacy(spark, "blocks", [block_row("ff")]))
    assert types(out.schema) == types(TARGET["blocks"].schema)
    r = out.collect()[0]
    assert r.hash == b"\xff" and r.merge_set_reds_hashes is None and r.blue_work == b"1f" and r.nonce == b"42"
    assert r.pruning_point == b"\x0a\xbc" and r.timestamp == 1704067200001 and r.bits == -1 and r.version == 1
    assert r.hash_merkle_root == b"\xbb"


def test_migrate_blocks_version_overflow_and_duplicates(spark):
    with pytest.raises(Exception, match="16-bit"):
        migrate.migrate_blocks(legacy(spark, "blocks", [block_row("ff", version=40000)])).collect()
    with pytest.raises(MigrationError):
        migrate.migrate_blocks(legacy(spark, "blocks", [block_row("ff"), block_row("FF")]))


def write_export(spark, folder, tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def tiny_export(spark, folder, vars_rows=(("checkpoint", "0"),), blocks_rows=None):
    tables = {
        "vars": legacy(spark, "vars", list(vars_rows)),
        "blocks": legacy(spark, "blocks", blocks_rows or [block_row("ff", is_chain_block=True)]),
        "transactions": legacy(spark, "transactions", [tx_row("01", acc_hash="ff"), tx_row("02", blocks=["ff", "ee"])]),
        "transactions_inputs": legacy(spark, "transactions_inputs", [inputs_row(1, "02", 0, poh="01"), inputs_row(2, "02", 0)]),
        "transactions_outputs": legacy(spark, "transactions_outputs", [(1, "01", 0, 10, "aa", "chain:qq", "p", None)]),
        "tx_id_address_mapping": legacy(spark, "tx_id_address_mapping", [(1, "01", "chain:qq", 1, True)]),
    }
    write_export(spark, folder, tables)
    return folder


def test_migrate_all_counts_and_empty_chain(spark, tmp_path):
    folder = tiny_export(spark, str(tmp_path / "legacy"))
    counts = {r.table_name: r.row_count for r in migrate.migrate_all(spark, folder, str(tmp_path / "target")).collect()}
    assert counts == {
        "vars": 2,
        "chain_blocks": 0,
        "blocks": 1,
        "subnetworks": 1,
        "blocks_transactions": 3,
        "transactions_acceptances": 1,
        "transactions": 2,
        "transactions_inputs": 1,
        "transactions_outputs": 1,
        "addresses_transactions": 1,
        "addresses_known": 0,
    }


def test_failed_migration_publishes_nothing(spark, tmp_path):
    from ledgerframe.sources import tables as store

    folder = tiny_export(spark, str(tmp_path / "legacy"), blocks_rows=[block_row("ff", version=40000)])
    target = str(tmp_path / "target")
    with pytest.raises(Exception):
        migrate.migrate_all(spark, folder, target)
    assert store.published(spark, target) == {}
    # legacy tables are untouched
    assert spark.read.parquet(f"{folder}/blocks.parquet").count() == 1


def test_migrate_all_refuses_stamped_input(spark, tmp_path):
    folder = tiny_export(spark, str(tmp_path / "legacy"), vars_rows=(("schema_version", "1"),))
    with pytest.raises(MigrationError):
        migrate.migrate_all(spark, folder, str(tmp_path / "target"))


def test_six_empty_tables(spark, tmp_path):
    folder = str(tmp_path / "legacy")
    write_export(spark, folder, {t: spark.createDataFrame([], LEGACY[t].schema) for t in LEGACY})
    counts = {r.table_name: r.row_count for r in migrate.migrate_all(spark, folder, str(tmp_path / "target")).collect()}
    assert counts["vars"] == 1 and sum(counts.values()) == 1


def test_resume_after_partial_write(spark, tmp_path):
    from ledgerframe.sources import tables as store
    from ledgerframe.sources.legacy import read_legacy_table

    folder = tiny_export(spark, str(tmp_path / "legacy"))
    location = str(tmp_path / "target")
    run_id = store.new_run_id()
    migrate.stage_and_validate(spark, location, "blocks", migrate.migrate_blocks(read_legacy_table(spark, folder, "blocks")), run_id)
    tx = read_legacy_table(spark, folder, "transactions")
    # an uncommitted attempt: data files without the commit marker
    migrate.migrate_transactions(tx).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        store.staged_path(location, "transactions", run_id)
    )
    first = {r.table_name: r.row_count for r in migrate.resume_migration(spark, folder, location).collect()}
    fresh = {r.table_name: r.row_count for r in migrate.migrate_all(spark, folder, str(tmp_path / "fresh")).collect()}
    assert first == fresh
    again = {r.table_name: r.row_count for r in migrate.resume_migration(spark, folder, location).collect()}
    assert again == first
    published = store.published(spark, location)
    assert spark.read.parquet(published["transactions"][0]).count() == 2


def test_read_legacy_rejects_wrong_type(spark, tmp_path):
    from ledgerframe.sources.legacy import read_legacy_table

    folder = str(tmp_path / "legacy")
    spark.createDataFrame([(1, "x")], "key int, value string").write.parquet(f"{folder}/vars.parquet")
    with pytest.raises(MigrationError, match="declared string"):
        read_legacy_table(spark, folder, "vars")


def test_published_tables_have_target_schemas(spark, tmp_path):
    from ledgerframe.sources import tables as store

    folder = tiny_export(spark, str(tmp_path / "legacy"))
    location = str(tmp_path / "target")
    migrate.migrate_all(spark, folder, location)
    published = store.published(spark, location)
    assert sorted(published) == sorted(TARGET)
    for name, (path, rows, _) in published.items():
        df = spark.read.parquet(path) if rows else spark.read.schema(TARGET[name].schema).parquet(path)
        assert types(df.schema) == types(TARGET[name].schema), name
        assert df.count() == rows


def test_read_legacy_rejects_one_deviant_part_file(spark, tmp_path):
    from ledgerframe.sources.legacy import read_legacy_table

    folder = str(tmp_path / "legacy")
    spark.createDataFrame([("k", "v")], "key string, value string").write.parquet(f"{folder}/vars.parquet")
    spark.createDataFrame([(1, "v")], "key int, value string").write.mode("append").parquet(f"{folder}/vars.parquet")
    with pytest.raises(MigrationError):
        read_legacy_table(spark, folder, "vars")


def test_read_legacy_rejects_a_part_file_without_a_column(spark, tmp_path):
    from ledgerframe.sources.legacy import read_legacy_table

    folder = str(tmp_path / "legacy")
    spark.createDataFrame([("k", "v")], "key string, value string").write.parquet(f"{folder}/vars.parquet")
    spark.createDataFrame([("l",)], "key string").write.mode("append").parquet(f"{folder}/vars.parquet")
    with pytest.raises(MigrationError, match="value missing"):
        read_legacy_table(spark, folder, "vars")


@pytest.mark.parametrize("few", [0, 1_000_000])
@pytest.mark.parametrize("digest", [None, "same"])
def test_dedupe_of_wide_rows_equals_the_plain_one(spark, monkeypatch, few, digest):
    """Also when many keys repeat and when different keys share a digest."""
    rows = [(i, i % 40 if i < 60 else i, None if i % 7 == 0 else i % 2, f"row {i}") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, k long, j long, text string")
    wanted = sorted(map(tuple, reshape.dedupe_first(df, ["k", "j"], "id").collect()))
    monkeypatch.setattr(reshape, "FEW_KEYS", few)
    if digest:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(digest))
    assert sorted(map(tuple, reshape.dedupe_first_few(df, ["k", "j"], "id").collect())) == wanted


def test_keys_that_share_a_digest_are_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit("same"))
    for texts, error in ((["a", "b"], None), (["a", "a"], "repeated or null key"), (["a", None], "repeated or null key")):
        rows = spark.createDataFrame([(t, "x") for t in texts], TARGET["vars"].schema)
        path = store.write_table(rows, store.fresh_location(spark, "test-keys"))
        if error is None:
            assert migrate.validate_staged(spark, "vars", path) == 2
        else:
            with pytest.raises(MigrationError, match=error):
                migrate.validate_staged(spark, "vars", path)
