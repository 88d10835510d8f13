"""Lazy access to a legacy export folder and to the target tables derived from it.

Analytics and lookups need the migrated form of some tables (decoded ids,
deduplicated inputs and outputs).  ``LegacyExport`` builds those DataFrames on
demand from the legacy files; nothing is materialized until a query runs, so
Catalyst prunes every column a query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import epoch_millis, hex_to_binary, parse_int
from ledgerframe.plans import convert, migrate
from ledgerframe.sources import tables as store
from ledgerframe.sources.legacy import read_legacy_table
from ledgerframe.sources.schemas import TARGET


class LegacyExport:
    def __init__(self, spark: SparkSession, legacy_dir: str):
        self.spark = spark
        self.legacy_dir = legacy_dir

    def legacy(self, table: str) -> DataFrame:
        return read_legacy_table(self.spark, self.legacy_dir, table)

    # legacy tables
    @cached_property
    def blocks(self) -> DataFrame:
        return self.legacy("blocks")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.legacy("transactions")

    @cached_property
    def inputs(self) -> DataFrame:
        return self.legacy("transactions_inputs")

    @cached_property
    def outputs(self) -> DataFrame:
        return self.legacy("transactions_outputs")

    @cached_property
    def mapping(self) -> DataFrame:
        return self.legacy("tx_id_address_mapping")

    @cached_property
    def vars(self) -> DataFrame:
        return self.legacy("vars")

    @cached_property
    def labels(self) -> DataFrame:
        return self.legacy("address_labels")

    # migrated forms (value checks included, key checks left to the migration)
    @cached_property
    def migrated_inputs(self) -> DataFrame:
        return migrate.migrate_inputs(self.inputs)

    @cached_property
    def migrated_outputs(self) -> DataFrame:
        return migrate.migrate_outputs(self.outputs)

    @cached_property
    def address_map(self) -> DataFrame:
        return convert.convert_address_map(self.mapping)

    @cached_property
    def bridge(self) -> DataFrame:
        return convert.convert_bridge(self.transactions)

    @cached_property
    def acceptances(self) -> DataFrame:
        return convert.convert_acceptances(self.transactions)

    @cached_property
    def block_hashes(self) -> DataFrame:
        """Decoded hash of every legacy block."""
        return self.blocks.select(hex_to_binary("hash", "blocks.hash").alias("hash"))

    @cached_property
    def block_times(self) -> DataFrame:
        """Decoded hash and epoch-millisecond timestamp of every legacy block."""
        return self.blocks.select(hex_to_binary("hash", "blocks.hash").alias("hash"), epoch_millis("timestamp").alias("timestamp"))

    @cached_property
    def transaction_times(self) -> DataFrame:
        """Decoded id, block_time and acceptance (non-null accepting block) of every transaction."""
        return self.transactions.select(
            hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"),
            F.col("block_time"),
            F.col("accepting_block_hash").isNotNull().alias("accepted"),
        )

    @cached_property
    def transaction_masses(self) -> DataFrame:
        """Decoded id and parsed mass of every transaction."""
        return self.transactions.select(
            hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id"), parse_int("mass", "transactions.mass").alias("mass")
        )

    @cached_property
    def accepted_ids(self) -> DataFrame:
        """Decoded ids of transactions that have an accepting block (``is_accepted`` is ignored)."""
        return self.transactions.where(F.col("accepting_block_hash").isNotNull()).select(
            hex_to_binary("transaction_id", "transactions.transaction_id").alias("transaction_id")
        )


class MigratedLedger:
    """The published version-1 tables at a location, under the names that ``LegacyExport`` uses for them.

    Reports take either of the two.  Nothing here reads a legacy table.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def target(self, table: str) -> DataFrame:
        return store.read_published(self.spark, self.location, TARGET[table])

    @cached_property
    def migrated_inputs(self) -> DataFrame:
        return self.target("transactions_inputs")

    @cached_property
    def migrated_outputs(self) -> DataFrame:
        return self.target("transactions_outputs")

    @cached_property
    def address_map(self) -> DataFrame:
        return self.target("addresses_transactions")

    @cached_property
    def bridge(self) -> DataFrame:
        return self.target("blocks_transactions")

    @cached_property
    def acceptances(self) -> DataFrame:
        return self.target("transactions_acceptances")

    @cached_property
    def block_hashes(self) -> DataFrame:
        return self.target("blocks").select("hash")

    @cached_property
    def block_times(self) -> DataFrame:
        return self.target("blocks").select("hash", "timestamp")

    @cached_property
    def transaction_times(self) -> DataFrame:
        """Id, block_time and acceptance of every transaction; accepted ones have a row in transactions_acceptances."""
        accepted = self.acceptances.select("transaction_id", F.lit(True).alias("_accepted"))
        joined = self.target("transactions").select("transaction_id", "block_time").join(accepted, "transaction_id", "left")
        return joined.select("transaction_id", "block_time", F.col("_accepted").isNotNull().alias("accepted"))

    @cached_property
    def transaction_masses(self) -> DataFrame:
        return self.target("transactions").select("transaction_id", "mass")

    @cached_property
    def accepted_ids(self) -> DataFrame:
        return self.acceptances.select("transaction_id")
