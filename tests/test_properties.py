"""Properties: hex round trips, dedup independent of partitioning, bridge sizes, lookups agree."""

from __future__ import annotations

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from ledgerframe.functions import hex_to_binary
from ledgerframe.operators.reshape import dedupe_first
from ledgerframe.plans import lookups, migrate
from ledgerframe.plans.export import LegacyExport
from ledgerframe.sources.schemas import LEGACY
from tests.helpers import norm_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=20), st.booleans())
def test_hex_round_trip(spark, values, upper):
    texts = [v.hex().upper() if upper else v.hex() for v in values]
    spaced = [" ".join(t[i : i + 2] for i in range(0, len(t), 2)) for t in texts]
    df = spark.createDataFrame(list(zip(texts, spaced)), "a string, b string")
    got = df.select(hex_to_binary("a", "a").alias("a"), hex_to_binary("b", "b").alias("b")).collect()
    assert [bytes(r.a) for r in got] == values
    assert [bytes(r.b) for r in got] == values


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=40),
    st.integers(1, 7),
)
def test_dedup_independent_of_partitioning_and_idempotent(spark, rows, parts):
    data = [(i, k, j, v) for i, (k, j, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k int, j int, v int")
    once = dedupe_first(df.repartition(parts), ["k", "j"], "id")
    expected = {}
    for i, k, j, v in data:
        if (k, j) not in expected or i < expected[(k, j)][0]:
            expected[(k, j)] = (i, k, j, v)
    assert sorted(tuple(r) for r in once.collect()) == sorted(expected.values())
    twice = dedupe_first(once.repartition(parts + 1), ["k", "j"], "id")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(expected.values())


def test_bridge_rows_equal_array_sizes(spark, sf001):
    x = LegacyExport(spark, sf001)
    sizes = x.transactions.select(F.sum(F.coalesce(F.size("block_hash"), F.lit(0)).cast("long"))).first()[0]
    assert migrate.build_blocks_transactions(x.transactions).count() == sizes


def test_array_membership_agrees_with_bridge(spark, sf001):
    x = LegacyExport(spark, sf001)
    hashes = lookups.key_set(spark, x.blocks.select("hash"), decode_hex=True)
    a = lookups.transactions_containing_block(x.transactions, hashes).select("transaction_id", "block_hash")
    b = lookups.block_transactions(x.bridge, hashes).select("transaction_id", "block_hash")
    assert norm_rows(a.collect()) == norm_rows(b.collect())


def test_list_parameters_decode_case_insensitively(spark, sf001):
    x = LegacyExport(spark, sf001)
    first = x.transactions.select("transaction_id").first()[0]
    got = lookups.transaction_blocks(x.bridge, lookups.key_set(spark, [first.upper(), " " + first.lower()], decode_hex=True)).collect()
    assert {bytes(r.transaction_id) for r in got} == {bytes.fromhex(first)}


def test_read_schema_is_declared(spark, sf001):
    from ledgerframe.sources.legacy import read_legacy_table

    for t, spec in LEGACY.items():
        assert [(f.name, f.dataType) for f in read_legacy_table(spark, sf001, t).schema.fields] == [(f.name, f.dataType) for f in spec.schema.fields]


def test_distinct_address_estimates_within_two_percent(spark, sf001):
    from ledgerframe.plans.stats import approx_distinct_addresses_daily, daily_transaction_stats_job

    x = LegacyExport(spark, sf001)
    exact = {r.day: r.active_addresses for r in daily_transaction_stats_job(spark, sf001).collect()}
    for r in approx_distinct_addresses_daily(x.address_map).collect():
        assert abs(r.distinct_addresses - exact[r.day]) <= 0.02 * exact[r.day]


def test_quantiles_within_rank_tolerance(spark, sf001):
    import math

    from ledgerframe.plans.stats import approx_amount_quantiles

    x = LegacyExport(spark, sf001)
    got = approx_amount_quantiles(x.transaction_times, x.migrated_outputs).collect()
    days = x.transaction_times.where("block_time is not null").select(
        "transaction_id", F.date_from_unix_date(F.floor(F.col("block_time") / 86400000).cast("int")).alias("day")
    )
    amounts = {}
    for r in x.migrated_outputs.where("amount is not null").join(days, "transaction_id").select("day", "amount").collect():
        amounts.setdefault(r.day, []).append(r.amount)
    for r in got:
        vals = sorted(amounts[r.day])
        n = len(vals)
        assert r.outputs == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(vals) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_holding_time_quantiles_within_rank_tolerance(spark, sf001):
    import math

    from ledgerframe.plans.ledger import output_lifetimes
    from ledgerframe.plans.stats import approx_holding_time_quantiles

    x = LegacyExport(spark, sf001)
    lifetimes = output_lifetimes(x.transaction_times, x.migrated_inputs, x.migrated_outputs).where("lifetime_ms is not null")
    by_day = {}
    for r in lifetimes.select(F.date_from_unix_date(F.floor(F.col("created_ms") / 86400000).cast("int")).alias("day"), "lifetime_ms").collect():
        by_day.setdefault(r.day, []).append(r.lifetime_ms)
    for r in approx_holding_time_quantiles(lifetimes).collect():
        vals = sorted(by_day[r.day])
        n = len(vals)
        assert r.spent_outputs == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            ranks = [i + 1 for i, a in enumerate(vals) if a == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_distributed_numbering_matches_ordered_window(spark):
    from ledgerframe.operators import reshape

    values = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("v")).repartition(7)
    got = reshape.assign_surrogate_ids(values, "v", "id").collect()
    expected = sorted(r.v for r in values.collect())
    assert sorted((r.id, r.v) for r in got) == list(enumerate(expected, start=1))
