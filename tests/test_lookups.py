"""Lookups with explicit parameters (ranges, flags, key lists) against DuckDB."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerframe.plans import lookups, migrate
from ledgerframe.plans.export import LegacyExport
from tests.helpers import duckdb_with_views, norm_rows

MS = "(epoch_us(\"timestamp\") - ((epoch_us(\"timestamp\") % 1000) + 1000) % 1000) // 1000"


def test_blocks_by_blue_score_range_and_chain_flag(spark, sf001):
    con = duckdb_with_views(sf001, ["blocks"])
    lo, hi = con.execute("SELECT quantile_disc(blue_score, 0.2), quantile_disc(blue_score, 0.6) FROM blocks").fetchone()
    x = LegacyExport(spark, sf001)
    for chain_only in (False, True):
        flag = "AND is_chain_block" if chain_only else ""
        sql = f"SELECT unhex(trim(hash)), blue_score, daa_score, {MS} FROM blocks WHERE blue_score BETWEEN {lo} AND {hi} {flag} ORDER BY blue_score, 1"
        expected = [tuple(r) for r in con.execute(sql).fetchall()]
        got = [tuple(r) for r in lookups.blocks_by_blue_score(x.blocks, lo, hi, chain_only).collect()]
        assert [(bytes(a), b, c, d) for a, b, c, d in got] == [(bytes(a), b, c, d) for a, b, c, d in expected]


def test_latest_transactions_in_range(spark, sf001):
    con = duckdb_with_views(sf001, ["transactions"])
    lo, hi = con.execute("SELECT quantile_disc(block_time, 0.1), quantile_disc(block_time, 0.5) FROM transactions").fetchone()
    x = LegacyExport(spark, sf001)
    sql = f"""SELECT unhex(transaction_id), block_time, row_number() OVER (ORDER BY block_time DESC, unhex(transaction_id))
              FROM transactions WHERE block_time BETWEEN {lo} AND {hi} ORDER BY block_time DESC, unhex(transaction_id) LIMIT 25"""
    expected = [(bytes(a), b, c) for a, b, c in con.execute(sql).fetchall()]
    got = [(bytes(r.transaction_id), r.block_time, r.rank) for r in lookups.latest_transactions(x.transactions, 25, lo, hi).orderBy("rank").collect()]
    assert got == expected


def test_address_history_with_range_and_flag(spark, sf001):
    con = duckdb_with_views(sf001, ["tx_id_address_mapping"])
    addrs = [r[0] for r in con.execute("SELECT substr(address, 7) a, count(*) FROM tx_id_address_mapping GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3").fetchall()]
    lo, hi = con.execute("SELECT quantile_disc(block_time, 0.3), quantile_disc(block_time, 0.7) FROM tx_id_address_mapping").fetchone()
    x = LegacyExport(spark, sf001)
    keys = lookups.key_set(spark, addrs, decode_hex=False)
    for accepted in (None, True, False):
        flag = "" if accepted is None else f"AND is_accepted = {str(accepted).upper()}"
        in_list = ", ".join(f"'{a}'" for a in addrs)
        sql = f"""SELECT substr(address, 7), unhex(transaction_id), block_time FROM tx_id_address_mapping
                  WHERE substr(address, 7) IN ({in_list}) AND block_time BETWEEN {lo} AND {hi} {flag}
                  ORDER BY 1, 3, 2"""
        expected = [(a, bytes(t), b) for a, t, b in con.execute(sql).fetchall()]
        got = [(r.address, bytes(r.transaction_id), r.block_time) for r in lookups.address_history(x.mapping, keys, lo, hi, accepted).collect()]
        assert got == expected


def test_key_list_lookups(spark, sf001):
    con = duckdb_with_views(sf001, ["transactions"])
    ids = [r[0] for r in con.execute("SELECT transaction_id FROM transactions ORDER BY transaction_id LIMIT 5").fetchall()]
    x = LegacyExport(spark, sf001)
    keys = lookups.key_set(spark, [i.upper() for i in ids], decode_hex=True)
    got = norm_rows(lookups.rows_of_transactions(x.migrated_inputs, keys).collect())
    expected_ids = {bytes.fromhex(i) for i in ids}
    all_rows = [r for r in x.migrated_inputs.collect() if bytes(r.transaction_id) in expected_ids]
    assert got == norm_rows(all_rows)


def test_clustered_address_map_spreads_the_hot_address(spark, sf001, tmp_path):
    x = LegacyExport(spark, sf001)
    got = lookups.write_clustered_address_map(spark, x.mapping, str(tmp_path / "clustered"))
    assert norm_rows(got.collect()) == norm_rows(migrate.migrate_address_map(x.mapping).collect())
    hot = got.groupBy("address").count().orderBy(F.desc("count")).first()["address"]
    assert got.where(F.col("address") == hot).select("_metadata.file_path").distinct().count() >= 2
