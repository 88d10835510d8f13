"""Audits of legacy and converted tables: what would fail, what disagrees, what is missing.

Every audit is a report (a DataFrame of findings) rather than an error, so a
team can look at all problems at once before running the migration.  Value
checks use the same expressions as the migration (``hex_is_valid`` and friends),
so "the audit is empty" and "the migration succeeds" agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import (
    hex_is_valid,
    hex_to_binary,
    int_text_is_valid,
    padded_hex,
    padded_hex_to_binary,
    smallint_in_range,
    strip_prefix,
    try_hex_to_binary,
)
from ledgerframe.operators.checks import check_max_length, check_not_null, check_unique
from ledgerframe.operators.reshape import dedupe_first
from ledgerframe.plans import convert, migrate
from ledgerframe.plans.export import LegacyExport
from ledgerframe.sources import tables as store
from ledgerframe.sources.schemas import ADDRESS_PREFIX_LENGTH, LEGACY, LEGACY_TABLES, SCHEMA_VERSION, SCHEMA_VERSION_KEY, TARGET


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Hex-decoded columns of each legacy table: (key column, scalar columns, array columns).
HEX_COLUMNS = {
    "blocks": ("hash", ["hash", "accepted_id_merkle_root", "selected_parent_hash", "hash_merkle_root", "utxo_commitment", "pruning_point"], ["merge_set_blues_hashes", "merge_set_reds_hashes", "parents"]),
    "transactions": ("transaction_id", ["transaction_id", "hash", "accepting_block_hash"], ["block_hash"]),
    "transactions_inputs": ("id", ["transaction_id", "previous_outpoint_hash", "signature_script"], []),
    "transactions_outputs": ("id", ["transaction_id", "script_public_key"], []),
    "tx_id_address_mapping": ("id", ["transaction_id"], []),
}
# Legacy integer columns that narrow to 16 bits: table -> (key column, columns).
SMALLINT_COLUMNS = {
    "blocks": ("hash", ["version"]),
    "transactions_inputs": ("id", ["index", "previous_outpoint_index", "sig_op_count"]),
    "transactions_outputs": ("id", ["index"]),
}


def _checked_text(table: str, column: str) -> Column:
    """The text the migration decodes (pruning points get their padding zero first)."""
    if table == "blocks" and column == "pruning_point":
        return padded_hex(F.col(column))
    return F.col(column)


def _element_entry(name: str):
    def entry(x: Column, i: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), i.alias("position"), x.alias("value"), hex_is_valid(x).alias("ok"))

    return entry


def _element_ref(name: str):
    def ref(x: Column) -> Column:
        return F.struct(F.lit(name).alias("source_column"), hex_to_binary(x, name).alias("ref"))

    return ref


def find_invalid_hex(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null hex value or array element the migration would fail to decode.

    Rows that are fully valid are filtered out first with the cheap validity
    test; only offending rows are expanded into one entry per column/element.
    """
    frames = []
    entry = "struct<column_name:string,position:int,value:string,ok:boolean>"
    for table, (key, scalars, arrays) in HEX_COLUMNS.items():
        df = tables[table]
        row_ok = reduce(
            lambda a, b: a & b,
            [hex_is_valid(_checked_text(table, c)) for c in scalars]
            + [F.coalesce(F.forall(c, lambda x: hex_is_valid(x)), F.lit(True)) for c in arrays],
        )
        parts = [
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("int").alias("position"), F.col(c).alias("value"), hex_is_valid(_checked_text(table, c)).alias("ok"))
                    for c in scalars
                ]
            )
        ]
        for c in arrays:
            parts.append(F.coalesce(F.transform(c, _element_entry(c)), F.array().cast(f"array<{entry}>")))
        bad = (
            df.where(~row_ok)
            .select(F.col(key).cast("string").alias("row_key"), F.explode(F.concat(*parts)).alias("e"))
            .where(~F.col("e.ok") & F.col("e.value").isNotNull())
        )
        frames.append(bad.select(F.lit(table).alias("table_name"), "row_key", "e.column_name", "e.position", "e.value"))
    return _union(frames)


def row_findings(df: DataFrame, table: str, key: str, checks: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """One pass over a table: every (column, reason) whose check fails, per row.

    ``checks`` holds ``(column_name, reason, failed, value)``.  Rows passing every
    check are dropped by one cheap filter first; only offending rows are expanded
    into their findings.  Returns ``table_name, row_key, column_name, reason, value``.
    """
    entry = "struct<column_name:string,reason:string,value:string>"
    failed_any = reduce(lambda a, b: a | b, [F.coalesce(bad, F.lit(False)) for _, _, bad, _ in checks])
    entries = F.array(
        *[
            F.when(F.coalesce(bad, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("reason"), v.cast("string").alias("value")))
            for c, r, bad, v in checks
        ]
    ).cast(f"array<{entry}>")
    return (
        df.where(failed_any)
        .select(F.col(key).cast("string").alias("row_key"), F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .select(F.lit(table).alias("table_name"), "row_key", "e.column_name", "e.reason", "e.value")
    )


def find_int_overflow(tables: dict[str, DataFrame]) -> DataFrame:
    """Legacy integers outside -32768..32767 in columns that narrow to 16 bits (every row)."""
    frames = []
    for table, (key, cols) in SMALLINT_COLUMNS.items():
        checks = [(c, "overflow", ~smallint_in_range(c), F.col(c)) for c in cols]
        frames.append(row_findings(tables[table], table, key, checks))
    return _union(frames).select("table_name", "row_key", "column_name", F.col("value").cast("bigint").alias("value"))


def find_unparseable_mass(transactions: DataFrame) -> DataFrame:
    return transactions.where(~int_text_is_valid("mass")).select("transaction_id", "mass")


def acceptance_flag_mismatch(transactions: DataFrame) -> DataFrame:
    """Transactions whose is_accepted flag is NULL or disagrees with having an accepting block."""
    has = F.col("accepting_block_hash").isNotNull()
    flag = F.col("is_accepted")
    return transactions.where(flag.isNull() | (flag & ~has) | (~flag & has)).select(
        "transaction_id", "is_accepted", has.alias("has_accepting_block")
    )


def odd_length_pruning_points(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("pruning_point").isNotNull() & ((F.length("pruning_point") % 2) == 1)).select(
        "hash", "pruning_point", padded_hex_to_binary("pruning_point", "blocks.pruning_point").alias("padded")
    )


def subnetwork_case_variants(transactions: DataFrame) -> DataFrame:
    """Distinct subnetwork texts that share their lower-case form with another text."""
    counts = transactions.where(F.col("subnetwork_id").isNotNull()).groupBy("subnetwork_id").agg(F.count(F.lit(1)).alias("transactions"))
    w = Window.partitionBy("lowered")
    return (
        counts.withColumn("lowered", F.lower("subnetwork_id"))
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select("lowered", "subnetwork_id", "transactions")
    )


def check_mapping_unique(mapping: DataFrame) -> DataFrame:
    return check_unique(mapping.select("transaction_id", "address"), ["transaction_id", "address"])


def check_required_columns(vars_df: DataFrame, transactions: DataFrame, mapping: DataFrame) -> DataFrame:
    return _union(
        [
            check_not_null(vars_df, ["value"], "vars"),
            check_not_null(mapping, ["transaction_id", "address", "block_time"], "tx_id_address_mapping"),
            check_not_null(transactions, ["subnetwork_id"], "transactions"),
        ]
    )


def check_length_limits(mapping: DataFrame) -> DataFrame:
    return check_max_length(mapping, {"transaction_id": 64, "address": 70}, "id")


def address_prefix_audit(outputs: DataFrame, mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """Per table and six-character prefix: non-null address rows and distinct addresses."""
    sources = [
        ("transactions_outputs", outputs, "script_public_key_address"),
        ("tx_id_address_mapping", mapping, "address"),
        ("address_labels", labels, "address"),
    ]
    frames = []
    for name, df, c in sources:
        per_address = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.substring(c, 1, ADDRESS_PREFIX_LENGTH).alias("prefix"), F.col(c).alias("_a"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        frames.append(
            per_address.groupBy("prefix").agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_addresses")).select(
                F.lit(name).alias("table_name"), "prefix", "rows", "distinct_addresses"
            )
        )
    return _union(frames)


def multi_block_transactions(bridge: DataFrame) -> DataFrame:
    return (
        bridge.select("transaction_id", "block_hash")
        .distinct()
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).cast("int").alias("blocks"))
        .where(F.col("blocks") >= 2)
    )


def dedup_dropped_rows(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Legacy input/output rows that the dedup drops, with the surviving id and a content comparison.

    The winner of each key is found with a partial aggregation (the least
    ``(id, content)`` struct), so a key repeated across a large share of the
    table is reduced before the shuffle; every row is then joined to its key's
    single winner row.  The winners are checkpointed first, so that Spark can
    split a hot key in that join.
    """
    specs = [
        ("transactions_inputs", convert.convert_inputs(inputs, keep_id=True)),
        ("transactions_outputs", convert.convert_outputs(outputs, keep_id=True)),
    ]
    keys = ["transaction_id", "index"]
    frames = []
    for table, conv in specs:
        conv = migrate.guard_null_key(conv, keys, table)
        content = [c for c in conv.columns if c != "id"]
        winners = conv.groupBy(*keys).agg(F.min(F.struct("id", *content)).alias("_winner")).checkpoint()
        joined = conv.join(winners, keys).where(F.col("id") != F.col("_winner.id"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_winner.{c}")) for c in content])
        frames.append(
            joined.select(F.lit(table).alias("table_name"), "id", F.col("_winner.id").alias("winner_id"), same.alias("same_content"))
        )
    return _union(frames)


def orphan_block_references(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """References to block hashes that no legacy block has (decoded bytes compared)."""
    ref = "struct<source_column:string,ref:binary>"

    def elems(c: str) -> Column:
        return F.coalesce(F.transform(c, _element_ref(c)), F.array().cast(f"array<{ref}>"))

    def one(c: str, value: Column) -> Column:
        return F.array(F.struct(F.lit(c).alias("source_column"), value.alias("ref")))

    block_refs = blocks.select(
        F.lit("blocks").alias("source_table"),
        hex_to_binary("hash", "blocks.hash").alias("row_key"),
        F.explode(
            F.concat(
                elems("parents"),
                elems("merge_set_blues_hashes"),
                elems("merge_set_reds_hashes"),
                one("selected_parent_hash", hex_to_binary("selected_parent_hash", "blocks.selected_parent_hash")),
                one("pruning_point", padded_hex_to_binary("pruning_point", "blocks.pruning_point")),
            )
        ).alias("r"),
    )
    tx_refs = transactions.select(
        F.lit("transactions").alias("source_table"),
        hex_to_binary("transaction_id", "transactions.transaction_id").alias("row_key"),
        F.explode(
            F.concat(elems("block_hash"), one("accepting_block_hash", hex_to_binary("accepting_block_hash", "transactions.accepting_block_hash")))
        ).alias("r"),
    )
    refs = block_refs.unionByName(tx_refs).select("source_table", "r.source_column", "row_key", F.col("r.ref").alias("missing_hash"))
    known = blocks.select(hex_to_binary("hash", "blocks.hash").alias("_h"))
    return (
        refs.where(F.col("missing_hash").isNotNull())
        .join(known, F.col("missing_hash") == F.col("_h"), "left_anti")
        .distinct()
    )


def validate_legacy_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the legacy schema's keys, uniqueness, required columns and length limits."""
    keys = {
        "vars": "key",
        "blocks": "hash",
        "transactions": "transaction_id",
        "transactions_inputs": "id",
        "transactions_outputs": "id",
        "tx_id_address_mapping": "id",
    }
    out = []
    for table, key in keys.items():
        counts = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        out.append(
            counts.where((F.col("rows") > 1) | F.col(key).isNull()).select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("constraint_name"),
                F.lit(key).alias("column_names"),
                F.col(key).cast("string").alias("key_text"),
                "rows",
            )
        )
    mapping = tables["tx_id_address_mapping"]
    out.append(
        check_unique(mapping, ["transaction_id", "address"]).select(
            F.lit("tx_id_address_mapping").alias("table_name"),
            F.lit("unique").alias("constraint_name"),
            F.lit("transaction_id,address").alias("column_names"),
            F.concat_ws(",", "transaction_id", "address").alias("key_text"),
            "rows",
        )
    )
    nulls = check_required_columns_legacy(tables)
    out.append(
        nulls.where(F.col("null_count") > 0).select(
            "table_name",
            F.lit("not_null").alias("constraint_name"),
            F.col("column_name").alias("column_names"),
            F.lit(None).cast("string").alias("key_text"),
            F.col("null_count").alias("rows"),
        )
    )
    for c, n in {"transaction_id": 64, "address": 70}.items():
        out.append(
            mapping.where(F.length(c) > n)
            .groupBy(F.col(c).alias("key_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit("tx_id_address_mapping").alias("table_name"),
                F.lit("max_length").alias("constraint_name"),
                F.lit(c).alias("column_names"),
                "key_text",
                "rows",
            )
        )
    return _union(out)


def check_required_columns_legacy(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            check_not_null(tables["vars"], ["value"], "vars"),
            check_not_null(tables["tx_id_address_mapping"], ["transaction_id", "address", "block_time"], "tx_id_address_mapping"),
        ]
    )


def _key_counts(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(F.lit(name).alias("table_name"), "duplicate_keys", "null_keys")


def check_target_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated and NULL keys of the ten keyed target tables, computed before any key check."""
    tx = tables["transactions"]
    stamp = spark.createDataFrame([(SCHEMA_VERSION_KEY, SCHEMA_VERSION)], TARGET["vars"].schema)

    def deduplicated(df: DataFrame) -> DataFrame:
        # rows with a NULL key part have no key to be deduplicated by: all of them count
        whole = F.col("transaction_id").isNotNull() & F.col("index").isNotNull()
        return dedupe_first(df.where(whole), ["transaction_id", "index"], "id").unionByName(df.where(~whole))

    targets = {
        "vars": tables["vars"].select("key", "value").unionByName(stamp),
        "chain_blocks": migrate.empty_table(spark, "chain_blocks"),
        "blocks": convert.convert_blocks(tables["blocks"]),
        "subnetworks": migrate.build_subnetworks(tx),
        "blocks_transactions": convert.convert_bridge(tx, null_elements_fail=False),
        "transactions_acceptances": convert.convert_acceptances(tx),
        "transactions": convert.convert_transactions(tx),
        "transactions_inputs": deduplicated(convert.convert_inputs(tables["transactions_inputs"])),
        "transactions_outputs": deduplicated(convert.convert_outputs(tables["transactions_outputs"])),
        "addresses_transactions": convert.convert_address_map(tables["tx_id_address_mapping"]),
    }
    return _union([_key_counts(name, df, list(TARGET[name].key)) for name, df in targets.items()])


def value_checks(table: str) -> tuple[str, list[tuple[str, str, Column, Column]]]:
    """Key column of a legacy table, and the checks of single rows that the migration makes (see ``row_findings``)."""
    no_value = F.lit(None)
    checks = []
    if table in HEX_COLUMNS:
        _, scalars, arrays = HEX_COLUMNS[table]
        checks += [(c, "bad_hex", ~hex_is_valid(_checked_text(table, c)), no_value) for c in scalars]
        checks += [(c, "bad_hex", F.exists(c, lambda x: ~hex_is_valid(x)), no_value) for c in arrays]
    checks += [(c, "overflow", ~smallint_in_range(c), no_value) for c in SMALLINT_COLUMNS.get(table, (None, []))[1]]
    checks += [(c, "null_key", F.col(c).isNull(), no_value) for c in NEVER_NULL[table]]
    if table == "transactions":
        checks += [
            ("mass", "bad_mass", ~int_text_is_valid("mass"), no_value),
            ("subnetwork_id", "null_subnetwork", F.col("subnetwork_id").isNull(), no_value),
            ("block_hash", "null_key", F.exists("block_hash", lambda x: x.isNull()), no_value),
        ]
    if table == "vars":
        checks.append(("value", "null_value", F.col("value").isNull(), no_value))
    return LEGACY[table].key[0], checks


# Legacy columns that become part of a target key.
NEVER_NULL = {
    "vars": ["key"],
    "blocks": ["hash"],
    "transactions": ["transaction_id"],
    "transactions_inputs": ["transaction_id", "index"],
    "transactions_outputs": ["transaction_id", "index"],
    "tx_id_address_mapping": ["transaction_id", "address"],
}


def unique_keys(table: str) -> dict[str, list[Column]]:
    """Target keys, as columns of the legacy table, whose values may not repeat; inputs and outputs may."""
    transaction_id = try_hex_to_binary("transaction_id")
    return {
        "vars": {"key": [F.col("key")]},
        "blocks": {"hash": [try_hex_to_binary("hash")]},
        "transactions": {"transaction_id": [transaction_id]},
        "tx_id_address_mapping": {"address,transaction_id": [strip_prefix("address", ADDRESS_PREFIX_LENGTH), transaction_id]},
    }.get(table, {})


def repeated_values(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Values of ``keys`` that several rows hold, as columns ``_k0``, ``_k1``...; null parts never repeat."""
    names = [f"_k{i}" for i in range(len(keys))]
    values = df.select(*[k.alias(n) for k, n in zip(keys, names, strict=True)]).dropna()
    return values.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*names)


def repeated_block_links(transactions: DataFrame) -> DataFrame:
    """Decoded ids of transactions (``_k0``) that name a block twice, alone or together."""
    links = transactions.select("transaction_id", F.explode("block_hash").alias("_e"))
    return repeated_values(links, [try_hex_to_binary("transaction_id"), try_hex_to_binary("_e")]).select("_k0").distinct()


def preflight_migration_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Every legacy row and reason that would make the full migration fail.

    Empty exactly when the migration succeeds: the same value rules as the
    conversions, plus NULL and repeated target keys (input and output
    duplicates excepted, since their dedup is part of the migration).
    """
    out = []
    for table in LEGACY_TABLES:
        key, checks = value_checks(table)
        if table == "vars":
            checks.append(("key", "stamped", F.col("key") == SCHEMA_VERSION_KEY, F.lit(None)))
        out.append(row_findings(tables[table], table, key, checks).select("table_name", "row_key", "column_name", "reason"))

    def repeated(df: DataFrame, keys: list[Column], table: str, row_key: Column, column: str) -> None:
        # only rows whose 64-bit key digest repeats are compared by their whole key;
        # both sets are written, so that Spark knows how small they are
        names = [f"_k{i}" for i in range(len(keys))]
        named = df.select(row_key.cast("string").alias("row_key"), *[k.alias(n) for k, n in zip(keys, names, strict=True)]).dropna(subset=names)
        digests = named.select(F.xxhash64(*names).alias("_digest"))
        twice = store.written(repeated_values(digests, [F.col("_digest")]), "repeated-digests").withColumnRenamed("_k0", "_digest")
        likely = store.written(named.withColumn("_digest", F.xxhash64(*names)).join(twice, "_digest", "left_semi"), "repeated-keys")
        found = likely.join(repeated_values(likely, [F.col(n) for n in names]), names, "left_semi")
        out.append(found.select(F.lit(table).alias("table_name"), "row_key", F.lit(column).alias("column_name"), F.lit("duplicate_key").alias("reason")))

    for table in LEGACY_TABLES:
        for column, keys in unique_keys(table).items():
            repeated(tables[table], keys, table, F.col(LEGACY[table].key[0]), column)
    links = tables["transactions"].select("transaction_id", F.explode("block_hash").alias("_e"))
    repeated(links, [try_hex_to_binary("_e"), try_hex_to_binary("transaction_id")], "transactions", F.col("transaction_id"), "block_hash")
    return _union(out).distinct()


# --------------------------------------------------------------------------
# Jobs over a legacy export folder
# --------------------------------------------------------------------------


def _legacy_tables(x: LegacyExport) -> dict[str, DataFrame]:
    return {
        "vars": x.vars,
        "blocks": x.blocks,
        "transactions": x.transactions,
        "transactions_inputs": x.inputs,
        "transactions_outputs": x.outputs,
        "tx_id_address_mapping": x.mapping,
    }


def find_invalid_hex_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return find_invalid_hex(_legacy_tables(LegacyExport(spark, legacy_dir)))


def find_int_overflow_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return find_int_overflow(_legacy_tables(LegacyExport(spark, legacy_dir)))


def find_unparseable_mass_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return find_unparseable_mass(LegacyExport(spark, legacy_dir).transactions)


def acceptance_flag_mismatch_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return acceptance_flag_mismatch(LegacyExport(spark, legacy_dir).transactions)


def odd_length_pruning_points_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return odd_length_pruning_points(LegacyExport(spark, legacy_dir).blocks)


def subnetwork_case_variants_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return subnetwork_case_variants(LegacyExport(spark, legacy_dir).transactions)


def check_mapping_unique_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return check_mapping_unique(LegacyExport(spark, legacy_dir).mapping)


def check_required_columns_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return check_required_columns(x.vars, x.transactions, x.mapping)


def check_length_limits_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return check_length_limits(LegacyExport(spark, legacy_dir).mapping)


def address_prefix_audit_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return address_prefix_audit(x.outputs, x.mapping, x.labels)


def multi_block_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return multi_block_transactions(LegacyExport(spark, legacy_dir).bridge)


def dedup_dropped_rows_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return dedup_dropped_rows(x.inputs, x.outputs)


def orphan_block_references_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    x = LegacyExport(spark, legacy_dir)
    return orphan_block_references(x.blocks, x.transactions)


def validate_legacy_constraints_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return validate_legacy_constraints(_legacy_tables(LegacyExport(spark, legacy_dir)))


def check_target_keys_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return check_target_keys(spark, _legacy_tables(LegacyExport(spark, legacy_dir)))


def preflight_migration_check_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return preflight_migration_check(_legacy_tables(LegacyExport(spark, legacy_dir)))
