"""Incremental merges equal the full migration for every cut-off; failures keep the target."""

from __future__ import annotations

import pytest

from ledgerframe.plans import incremental, migrate
from ledgerframe.plans.export import LegacyExport
from ledgerframe.sources import tables as store
from ledgerframe.sources.schemas import ADDRESS_LABELS, LEGACY
from tests.helpers import norm_rows


@pytest.mark.parametrize("quantile", [0.0, 0.3, 0.97])
def test_merge_inputs_and_outputs_any_cutoff(spark, sf001, tmp_path, quantile):
    x = LegacyExport(spark, sf001)
    for legacy, merge, full in (
        (x.inputs, incremental.merge_inputs_batch, migrate.migrate_inputs),
        (x.outputs, incremental.merge_outputs_batch, migrate.migrate_outputs),
    ):
        cut = int(legacy.approxQuantile("id", [quantile], 0.0)[0])
        got = merge(spark, legacy, cut, str(tmp_path / f"m{quantile}{legacy.columns[-1]}"))
        assert norm_rows(got.collect()) == norm_rows(full(legacy).collect())


def test_failed_merge_leaves_target_unchanged(spark, tmp_path):
    rows = [(1, "ab", 0, "aa", 0, "bb", 1), (2, "cd", 0, "aa", 0, "zz", 1)]
    df = spark.createDataFrame(rows, LEGACY["transactions_inputs"].schema)
    location = str(tmp_path / "loc")
    with pytest.raises(Exception, match="invalid hex"):
        incremental.merge_inputs_batch(spark, df, 1, location)
    written = spark.read.parquet(f"{location}/transactions_inputs/*")
    assert written.count() == 1


def test_append_address_map_rejects_existing_key(spark, tmp_path):
    rows = [(1, "ab", "chain:qq", 1, True), (2, "AB", "other:qq", 2, True)]
    df = spark.createDataFrame(rows, LEGACY["tx_id_address_mapping"].schema)
    location = str(tmp_path / "loc")
    with pytest.raises(Exception, match="already present"):
        incremental.append_address_map_batch(spark, df, 1, location)
    assert spark.read.parquet(f"{location}/addresses_transactions/*").count() == 1


def test_append_address_map_equals_full(spark, sf001, tmp_path):
    x = LegacyExport(spark, sf001)
    got = incremental.append_address_map_batch(spark, x.mapping, 3000, str(tmp_path / "loc"))
    assert norm_rows(got.collect()) == norm_rows(migrate.migrate_address_map(x.mapping).collect())


def test_label_upsert_newest_wins_and_is_idempotent(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2025, 3, 1)
    # invented label feed rows for the test
    feed = spark.createDataFrame(
        [
            (1, "chain:aa", "Old", "feed", t),
            (2, "chain:aa", "  New Name ", "feed", t + dt.timedelta(days=1)),
            (3, "chain:bb", "Gone", "feed", t),
            (4, "chain:bb", None, "feed", t + dt.timedelta(days=1)),
            (5, "chain:cc", "", "feed", t),
            (6, "chain:dd", "Tie low", "feed", t),
            (7, "chain:dd", "Tie high", "feed", t),
        ],
        ADDRESS_LABELS.schema,
    )
    location = str(tmp_path / "known")
    first = sorted(tuple(r) for r in incremental.upsert_addresses_known(spark, feed, location).collect())
    assert first == [("aa", "  New Name "), ("cc", ""), ("dd", "Tie high")]
    second = sorted(tuple(r) for r in incremental.upsert_addresses_known(spark, feed, location).collect())
    assert second == first
    retract = spark.createDataFrame([(8, "chain:aa", None, "feed", t + dt.timedelta(days=2))], ADDRESS_LABELS.schema)
    third = sorted(tuple(r) for r in incremental.upsert_addresses_known(spark, retract, location).collect())
    assert third == [("cc", ""), ("dd", "Tie high")]
    assert len(store.published(spark, location)) == 1


def test_four_tables_are_replaced_by_sorted_copies(spark, sf0001):
    log = incremental.publish_staged_table_job(spark, sf0001).collect()
    counts = {}
    for r in log:
        counts.setdefault(r["table_name"], []).append(r["row_count"])
    assert set(counts) == {"blocks", "transactions", "transactions_inputs", "transactions_outputs"}
    assert all(len(n) == 2 and n[0] == n[1] > 0 for n in counts.values())
