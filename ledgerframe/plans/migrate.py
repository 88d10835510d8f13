"""The migration jobs: legacy ledger tables to the compact version-1 schema.

Each ``build_*`` / ``migrate_*`` function maps legacy DataFrames to one target
DataFrame and fails (raises) on anything the target cannot accept: bad hex,
16-bit overflow, unparseable mass, NULL or repeated keys.  Value errors raise
inside the projection; key checks aggregate only the key columns.

The ``*_job`` functions run a whole job against a legacy export folder: they
stage the target tables in a fresh location under the shared folder, check the
keys of what was written, and only then publish (see ``sources.tables``).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.operators.checks import require_empty, require_primary_key
from ledgerframe.operators.reshape import assign_surrogate_ids, dedupe_first, dedupe_first_few, dictionary_encode, distinct_values
from ledgerframe.plans.convert import (
    convert_acceptances,
    convert_address_map,
    convert_blocks,
    convert_bridge,
    convert_inputs,
    convert_outputs,
    convert_transactions,
)
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import read_legacy_table, read_legacy_tables
from ledgerframe.sources.schemas import SCHEMA_VERSION, SCHEMA_VERSION_KEY, TARGET, TARGET_TABLES


def guard_null_key(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Make the first key column raise when any key part of the row is NULL."""
    first = cols[0]
    dtype = dict(df.dtypes)[first]
    any_null = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in cols])
    guarded = F.when(any_null, F.raise_error(F.lit(f"{label}: null key part in {tuple(cols)}")).cast(dtype)).otherwise(F.col(first))
    return df.withColumn(first, guarded)


# --------------------------------------------------------------------------
# DataFrame-level jobs
# --------------------------------------------------------------------------


def migrate_blocks(blocks: DataFrame, check_keys: bool = True) -> DataFrame:
    """Hex to bytes, hex arrays to byte arrays, epoch ms, narrowed version; drops the stale chain flag."""
    df = convert_blocks(blocks)
    if check_keys:
        require_primary_key(df, ["hash"], "blocks")
    return df


def build_subnetworks(transactions: DataFrame) -> DataFrame:
    """Dictionary of distinct subnetwork texts (exact text), numbered from 1 in code-point order."""
    sub = F.col("subnetwork_id")
    guarded = transactions.select(
        F.when(sub.isNull(), F.raise_error(F.lit("transactions.subnetwork_id: null value")).cast("string"))
        .otherwise(sub)
        .alias("subnetwork_id")
    )
    values = distinct_values(guarded, ["subnetwork_id"])
    return assign_surrogate_ids(values, "subnetwork_id", "id").select("id", "subnetwork_id")


def build_blocks_transactions(transactions: DataFrame, check_keys: bool = True) -> DataFrame:
    """Bridge of (block_hash, transaction_id), one row per element of block_hash."""
    df = convert_bridge(transactions)
    if check_keys:
        require_primary_key(df, ["block_hash", "transaction_id"], "blocks_transactions")
    return df


def build_acceptances(transactions: DataFrame, check_keys: bool = True) -> DataFrame:
    """Transaction to accepting block, for every transaction that has one."""
    df = convert_acceptances(transactions)
    if check_keys:
        require_primary_key(df, ["transaction_id"], "transactions_acceptances")
    return df


def migrate_transactions(
    transactions: DataFrame,
    subnetworks: DataFrame | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Compact transactions with the subnetwork text replaced by its dictionary id."""
    if subnetworks is None:
        subnetworks = build_subnetworks(transactions).checkpoint()
    df = convert_transactions(transactions)
    df = df.withColumn(
        "subnetwork_id",
        F.when(F.col("subnetwork_id").isNull(), F.raise_error(F.lit("transactions.subnetwork_id: null value")).cast("string"))
        .otherwise(F.col("subnetwork_id")),
    )
    out = dictionary_encode(df, subnetworks, "subnetwork_id", "id", "subnetwork_id")
    if check_keys:
        require_primary_key(out, ["transaction_id"], "transactions")
    return out


def migrate_inputs(inputs: DataFrame, dedupe: Callable = dedupe_first) -> DataFrame:
    """Convert every input, then keep the whole row of the lowest legacy id per (transaction_id, index).

    ``dedupe_first_few`` suits jobs that write the whole rows of a stored table.
    """
    df = guard_null_key(convert_inputs(inputs, keep_id=True), ["transaction_id", "index"], "transactions_inputs")
    return dedupe(df, ["transaction_id", "index"], "id").drop("id")


def migrate_outputs(outputs: DataFrame, dedupe: Callable = dedupe_first) -> DataFrame:
    """Convert every output, cut the address prefix, keep the lowest legacy id per key."""
    df = guard_null_key(convert_outputs(outputs, keep_id=True), ["transaction_id", "index"], "transactions_outputs")
    return dedupe(df, ["transaction_id", "index"], "id").drop("id")


def migrate_address_map(mapping: DataFrame, check_keys: bool = True) -> DataFrame:
    """(address without prefix, decoded transaction id, block_time); no dedup, collisions fail."""
    df = convert_address_map(mapping)
    if check_keys:
        require_primary_key(df, ["address", "transaction_id"], "addresses_transactions")
    return df


def stamp_schema_version(vars_df: DataFrame) -> DataFrame:
    """Legacy vars plus the ``schema_version`` = ``1`` row; refuses an already stamped table."""
    require_empty(
        vars_df.where(F.col("key") == SCHEMA_VERSION_KEY).select("key"),
        "vars already holds schema_version",
    )
    stamp = vars_df.sparkSession.createDataFrame([(SCHEMA_VERSION_KEY, SCHEMA_VERSION)], TARGET["vars"].schema)
    out = vars_df.select("key", "value").unionByName(stamp)
    require_primary_key(out, ["key"], "vars")
    return out


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], TARGET[table].schema)


def _target_frames(spark: SparkSession, legacy: dict[str, DataFrame], dedupe: Callable) -> dict[str, Callable[[dict], DataFrame]]:
    """Builders for the ten data tables; each receives the tables staged so far."""
    tx = legacy["transactions"]

    def transactions(staged: dict) -> DataFrame:
        subnetworks = spark.read.schema(TARGET["subnetworks"].schema).parquet(staged["subnetworks"][0])
        return migrate_transactions(tx, subnetworks, check_keys=False)

    return {
        "chain_blocks": lambda s: empty_table(spark, "chain_blocks"),
        "blocks": lambda s: migrate_blocks(legacy["blocks"], check_keys=False),
        "subnetworks": lambda s: build_subnetworks(tx),
        "blocks_transactions": lambda s: build_blocks_transactions(tx, check_keys=False),
        "transactions_acceptances": lambda s: build_acceptances(tx, check_keys=False),
        "transactions": transactions,
        "transactions_inputs": lambda s: migrate_inputs(legacy["transactions_inputs"], dedupe),
        "transactions_outputs": lambda s: migrate_outputs(legacy["transactions_outputs"], dedupe),
        "addresses_transactions": lambda s: migrate_address_map(legacy["tx_id_address_mapping"], check_keys=False),
        "addresses_known": lambda s: empty_table(spark, "addresses_known"),
    }


# --------------------------------------------------------------------------
# Staging, validation and publication
# --------------------------------------------------------------------------


def validate_staged(spark: SparkSession, table: str, path: str) -> int:
    """Check the written copy's key and required columns; return its row count.

    One aggregation over the written files: rows per 64-bit digest of the key
    (only the key and required columns are read), then totals of rows, repeated
    digests, NULL key parts and NULLs in required columns.  Whole keys are
    compared only if a digest repeats.
    """
    spec = TARGET[table]
    keys = list(spec.key)
    df = spark.read.schema(spec.schema).parquet(path)
    required = [c for c in spec.required if c not in keys]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(F.xxhash64(*keys)).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(any_null).alias("_null"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("_n") > 1).alias("repeated"),
        F.coalesce(F.sum("_null"), F.lit(0)).alias("null_keys"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_null_{c}") for c in required],
    ).first()
    if totals["repeated"] or totals["null_keys"]:
        require_primary_key(df, keys, table)
    for c in required:
        if totals[f"_null_{c}"]:
            raise MigrationError(f"{table}.{c}: {totals[f'_null_{c}']} null values in a required column")
    return int(totals["rows"])


def stage_and_validate(spark: SparkSession, location: str, table: str, df: DataFrame, attempt: str) -> tuple[str, int]:
    path = store.staged_path(location, table, attempt)
    store.load_table(df, TARGET[table], path)
    return path, validate_staged(spark, table, path)


# Tables whose builder reads another staged table first.
_DEPENDS_ON = {"transactions": "subnetworks"}
# Concurrent Spark jobs submitted while staging a migration.
STAGING_THREADS = 6


def stage_concurrently(builders: dict, stage) -> dict[str, tuple[str, int]]:
    """Stage independent tables as concurrent Spark jobs (dependents after their input).

    The scripts of the legacy migration could run side by side; here each table
    is its own job submitted from a thread pool, so small tables do not wait for
    large ones and the cluster stays busy.  The first failure is raised after
    all submitted jobs finished; nothing is published by this function.
    """
    staged: dict[str, tuple[str, int]] = {}
    first = [t for t in builders if t not in _DEPENDS_ON]
    later = [t for t in builders if t in _DEPENDS_ON]
    for wave in (first, later):
        with ThreadPoolExecutor(max_workers=STAGING_THREADS) as pool:
            futures = {t: pool.submit(stage, t, builders[t], dict(staged)) for t in wave}
            errors = []
            for t, f in futures.items():
                try:
                    staged[t] = f.result()
                except Exception as e:
                    errors.append(e)
            if errors:
                raise errors[0]
    return staged


def _counts_frame(spark: SparkSession, counts: dict[str, int], order: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(t, int(counts[t])) for t in order if t in counts], "table_name string, row_count bigint")


def migrate_tables(
    spark: SparkSession, legacy: dict[str, DataFrame], location: str, run_id: str | None = None, dedupe: Callable = dedupe_first
) -> DataFrame:
    """Migrate the six given legacy tables into the eleven version-1 tables at ``location``.

    Refuses already-stamped input, stages and validates every table, writes the
    stamped ``vars`` last as completion marker, and publishes all eleven tables
    in one log append.  Any failure raises before publication; legacy tables are
    only read.  Returns one row per target table with its written row count.
    ``dedupe_first_few`` shuffles less than ``dedupe_first``, but computes its rows
    several times: it suits tables read straight from files.
    """
    run_id = run_id or store.new_run_id()
    vars_stamped = stamp_schema_version(legacy["vars"])
    builders = _target_frames(spark, legacy, dedupe)
    staged = stage_concurrently(
        builders, lambda table, build, done: stage_and_validate(spark, location, table, build(done), run_id)
    )
    staged["vars"] = stage_and_validate(spark, location, "vars", vars_stamped, run_id)
    store.publish(spark, location, [(t, staged[t][0], staged[t][1]) for t in TARGET_TABLES], run_id)
    return _counts_frame(spark, {t: v[1] for t, v in staged.items()}, TARGET_TABLES)


def migrate_all(spark: SparkSession, legacy_dir: str, location: str, run_id: str | None = None) -> DataFrame:
    """``migrate_tables`` for the legacy export in a folder."""
    return migrate_tables(spark, read_legacy_tables(spark, legacy_dir), location, run_id, dedupe_first_few)


def resume_migration(spark: SparkSession, legacy_dir: str, location: str) -> DataFrame:
    """Finish a migration that stopped part way at ``location``.

    A location whose completion marker (published ``vars``) exists is complete
    and is left as it is.  Otherwise every table directory that a write job
    committed is validated and kept; missing and partly written tables are
    rewritten from the legacy source into a new attempt directory (partial files
    are never read, so no row counts twice); ``vars`` is written last and all
    eleven tables are published together.
    """
    done = store.published(spark, location)
    if "vars" in done:
        return _counts_frame(spark, {t: v[1] for t, v in done.items()}, TARGET_TABLES)
    legacy = {t: read_legacy_table(spark, legacy_dir, t) for t in ("vars", "blocks", "transactions", "transactions_inputs", "transactions_outputs", "tx_id_address_mapping")}
    vars_stamped = stamp_schema_version(legacy["vars"])
    attempt = store.new_run_id()
    builders = _target_frames(spark, legacy, dedupe_first_few)

    def reuse_or_build(table: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
        base = f"{location.rstrip('/')}/{table}"
        for d in reversed(store.list_dirs(spark, base)):
            path = f"{base}/{d}"
            if store.is_committed(spark, path):
                return path, validate_staged(spark, table, path)
        return stage_and_validate(spark, location, table, build(), attempt)

    staged = stage_concurrently(builders, lambda table, build, done: reuse_or_build(table, lambda: build(done)))
    staged["vars"] = stage_and_validate(spark, location, "vars", vars_stamped, attempt)
    store.publish(spark, location, [(t, staged[t][0], staged[t][1]) for t in TARGET_TABLES], attempt)
    return _counts_frame(spark, {t: v[1] for t, v in staged.items()}, TARGET_TABLES)


def split_transactions(spark: SparkSession, legacy_dir: str, location: str) -> DataFrame:
    """Write subnetworks, blocks_transactions, transactions_acceptances and transactions
    from the legacy transactions; all four are published together or none."""
    run_id = store.new_run_id()
    tx = read_legacy_table(spark, legacy_dir, "transactions")
    order = ("subnetworks", "blocks_transactions", "transactions_acceptances", "transactions")
    builders = {
        "subnetworks": lambda s: build_subnetworks(tx),
        "blocks_transactions": lambda s: build_blocks_transactions(tx, check_keys=False),
        "transactions_acceptances": lambda s: build_acceptances(tx, check_keys=False),
        "transactions": lambda s: migrate_transactions(
            tx,
            spark.read.schema(TARGET["subnetworks"].schema).parquet(s["subnetworks"][0]),
            check_keys=False,
        ),
    }
    staged: dict[str, tuple[str, int]] = {}
    for t in order:
        staged[t] = stage_and_validate(spark, location, t, builders[t](staged), run_id)
    store.publish(spark, location, [(t, staged[t][0], staged[t][1]) for t in order], run_id)
    return _counts_frame(spark, {t: v[1] for t, v in staged.items()}, order)


def publish_one(spark: SparkSession, location: str, table: str, df: DataFrame, extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stage, validate and publish one target table (plus optional companions); return it."""
    run_id = store.new_run_id()
    staged = {}
    for t, d in (extra or {}).items():
        staged[t] = stage_and_validate(spark, location, t, d, run_id)
    staged[table] = stage_and_validate(spark, location, table, df, run_id)
    store.publish(spark, location, [(t, p, n) for t, (p, n) in staged.items()], run_id)
    return spark.read.schema(TARGET[table].schema).parquet(staged[table][0])


# --------------------------------------------------------------------------
# Jobs over a legacy export folder
# --------------------------------------------------------------------------


def migrate_all_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return migrate_all(spark, legacy_dir, store.fresh_location(spark, "migration"))


def split_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    return split_transactions(spark, legacy_dir, store.fresh_location(spark, "split-transactions"))


def migrate_blocks_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Write blocks (and the empty chain_blocks) and return the written blocks."""
    blocks = migrate_blocks(read_legacy_table(spark, legacy_dir, "blocks"), check_keys=False)
    return publish_one(spark, store.fresh_location(spark, "blocks"), "blocks", blocks, {"chain_blocks": empty_table(spark, "chain_blocks")})


def build_subnetworks_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = build_subnetworks(read_legacy_table(spark, legacy_dir, "transactions"))
    return publish_one(spark, store.fresh_location(spark, "subnetworks"), "subnetworks", df)


def build_blocks_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = build_blocks_transactions(read_legacy_table(spark, legacy_dir, "transactions"), check_keys=False)
    return publish_one(spark, store.fresh_location(spark, "blocks-transactions"), "blocks_transactions", df)


def build_acceptances_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = build_acceptances(read_legacy_table(spark, legacy_dir, "transactions"), check_keys=False)
    return publish_one(spark, store.fresh_location(spark, "acceptances"), "transactions_acceptances", df)


def migrate_transactions_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = migrate_transactions(read_legacy_table(spark, legacy_dir, "transactions"), check_keys=False)
    return publish_one(spark, store.fresh_location(spark, "transactions"), "transactions", df)


def migrate_inputs_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = migrate_inputs(read_legacy_table(spark, legacy_dir, "transactions_inputs"))
    return publish_one(spark, store.fresh_location(spark, "inputs"), "transactions_inputs", df)


def migrate_outputs_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = migrate_outputs(read_legacy_table(spark, legacy_dir, "transactions_outputs"))
    return publish_one(spark, store.fresh_location(spark, "outputs"), "transactions_outputs", df)


def migrate_address_map_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = migrate_address_map(read_legacy_table(spark, legacy_dir, "tx_id_address_mapping"), check_keys=False)
    return publish_one(spark, store.fresh_location(spark, "address-map"), "addresses_transactions", df)


def stamp_schema_version_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    df = stamp_schema_version(read_legacy_table(spark, legacy_dir, "vars"))
    return publish_one(spark, store.fresh_location(spark, "vars"), "vars", df)


def read_legacy_tables_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Row count per legacy table, each read under its declared schema."""
    from ledgerframe.sources.legacy import legacy_row_counts

    return legacy_row_counts(spark, legacy_dir)

