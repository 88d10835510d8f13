"""Row-by-row comparison of migrated tables with the legacy tables they come from."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerframe.plans import migrate
from ledgerframe.plans.convert import convert_transactions
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import read_legacy_tables
from ledgerframe.sources.schemas import TARGET

#: Compared tables and their keys.  Dictionary ids may differ between migrations, so subnetworks go by their text.
COMPARED = {
    table: ("subnetwork_id",) if table == "subnetworks" else TARGET[table].key
    for table in (
        "vars", "blocks", "subnetworks", "blocks_transactions", "transactions_acceptances",
        "transactions", "transactions_inputs", "transactions_outputs", "addresses_transactions",
    )
}
#: Tables that are compared at the same time.
THREADS = 3


def expected_tables(legacy: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What a migration of the legacy tables must hold, with texts in place of dictionary ids."""
    tx = legacy["transactions"]
    return {
        "vars": migrate.stamp_schema_version(legacy["vars"]),
        "blocks": migrate.migrate_blocks(legacy["blocks"], check_keys=False),
        "subnetworks": tx.select("subnetwork_id").distinct(),
        "blocks_transactions": migrate.build_blocks_transactions(tx, check_keys=False),
        "transactions_acceptances": migrate.build_acceptances(tx, check_keys=False),
        "transactions": convert_transactions(tx),
        "transactions_inputs": migrate.migrate_inputs(legacy["transactions_inputs"]),
        "transactions_outputs": migrate.migrate_outputs(legacy["transactions_outputs"]),
        "addresses_transactions": migrate.migrate_address_map(legacy["tx_id_address_mapping"], check_keys=False),
    }


def found_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The published tables at a location, with texts in place of dictionary ids."""
    found = {table: store.read_published(spark, location, TARGET[table]) for table in COMPARED}
    texts = found["subnetworks"].groupBy(F.col("id").alias("_id")).agg(F.min("subnetwork_id").alias("_text"))
    tx = found["transactions"]
    found["transactions"] = tx.join(texts, tx["subnetwork_id"] == texts["_id"], "left").withColumn("subnetwork_id", F.col("_text")).select(*tx.columns)
    found["subnetworks"] = found["subnetworks"].select("subnetwork_id")
    return found


def row_digest(df: DataFrame) -> Column:
    """128 bits that tell rows apart, nulls included; wide rows need not be moved to be compared."""
    parts = []
    for field in sorted(df.schema.fields, key=lambda f: f.name):
        column = F.col(field.name)
        parts += [column.isNull(), F.transform(column, lambda x: F.struct(x.isNull(), x)) if isinstance(field.dataType, ArrayType) else column]
    return F.struct(F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def compare_rows(expected: DataFrame, found: DataFrame, keys: tuple[str, ...], path: str) -> dict[str, int]:
    """Count missing, extra and changed rows, and write their keys to ``path``.

    ``expected`` has one row for each key.  Equal rows are added up before they are
    shuffled, so a row that is repeated very often does not gather in one task.
    """
    sides = [
        df.select(*keys, row_digest(df).alias("_row"), F.lit(e).alias("_expected"), F.lit(1 - e).alias("_found"))
        for df, e in ((expected, 1), (found, 0))
    ]
    versions = sides[0].unionByName(sides[1]).groupBy(*keys, "_row").agg(F.sum("_expected").alias("_expected"), F.sum("_found").alias("_found"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_expected").alias("expected_rows"), F.sum("_found").alias("found_rows"), F.max((F.col("_expected") > 0) & (F.col("_found") > 0)).alias("_same")
    )
    e, f = F.col("expected_rows"), F.col("found_rows")
    per_key = per_key.withColumns({
        "missing_rows": F.when(f == 0, e).otherwise(0),
        "extra_rows": F.greatest(f - e, F.lit(0)),
        "changed_rows": F.when((e > 0) & (f > 0) & ~F.col("_same"), 1).otherwise(0),
    }).drop("_same")
    counts, names = Observation(), ("expected_rows", "found_rows", "missing_rows", "extra_rows", "changed_rows")
    counted = per_key.observe(counts, *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    store.write_table(counted.where("missing_rows + extra_rows + changed_rows > 0"), path)
    return {c: int(counts.get[c]) for c in names}


def verify_migration(spark: SparkSession, legacy: dict[str, DataFrame], location: str, out: str) -> DataFrame:
    """Compare the published tables at ``location`` with the legacy tables; a good migration has no differences.

    One row for each table: expected and found rows; expected keys that are missing;
    rows found beyond one for each expected key; and keys found in no version that equals
    the expected row.  The keys of all differences are written to ``<out>/<table>``.
    """
    expected, found = expected_tables(legacy), found_tables(spark, location)

    def compare(table: str) -> tuple:
        return table, *compare_rows(expected[table], found[table], COMPARED[table], f"{out.rstrip('/')}/{table}").values()

    with ThreadPoolExecutor(THREADS) as pool:
        rows = list(pool.map(compare, COMPARED))
    return spark.createDataFrame(
        rows, "table_name string, expected_rows bigint, found_rows bigint, missing_rows bigint, extra_rows bigint, changed_rows bigint"
    )


def verify_migration_job(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Migrate the export and compare the result with it."""
    location = store.fresh_location(spark, "migration")
    migrate.migrate_all(spark, legacy_dir, location)
    return verify_migration(spark, read_legacy_tables(spark, legacy_dir), location, store.fresh_location(spark, "differences"))
