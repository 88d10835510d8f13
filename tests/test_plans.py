"""Physical plan shapes: no Python workers, no needless shuffles, pushed-down filters."""

from __future__ import annotations

from ledgerframe.plans import convert, lookups, migrate
from ledgerframe.plans.export import LegacyExport


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conversions_need_no_python_and_no_shuffle(spark, sf001):
    x = LegacyExport(spark, sf001)
    p = plan(convert.convert_blocks(x.blocks))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_dictionary_join_is_broadcast(spark, sf001):
    x = LegacyExport(spark, sf001)
    df = migrate.migrate_transactions(x.transactions, check_keys=False)
    df.collect()  # the join is chosen once the dictionary's size is known
    assert "BroadcastHashJoin" in plan(df)


def test_inputs_dedup_is_one_shuffle(spark, sf001):
    x = LegacyExport(spark, sf001)
    p = plan(migrate.migrate_inputs(x.inputs))
    assert p.count("Exchange hashpartitioning") == 1


def test_column_pruning_reaches_the_scan(spark, sf001):
    x = LegacyExport(spark, sf001)
    p = plan(lookups.latest_transactions(x.transactions, 10))
    assert "ReadSchema: struct<transaction_id:string,block_time:bigint>" in p


def test_range_filter_is_pushed_to_parquet(spark, sf001):
    x = LegacyExport(spark, sf001)
    p = plan(lookups.blocks_by_blue_score(x.blocks, 10, 20))
    assert "PushedFilters: [IsNotNull(blue_score), GreaterThanOrEqual(blue_score,10), LessThanOrEqual(blue_score,20)]" in p
