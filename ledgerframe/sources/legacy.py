"""Typed reads of the legacy export.

Each legacy table is a Parquet dataset ``<legacy_dir>/<table>.parquet`` (a file or
a directory of part files).  Reads use the declared schema; a file whose column
types differ from the declaration fails, instead of being silently widened or
inferred.  Only the Parquet footers are inspected for that check.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError
from ledgerframe.sources.schemas import ADDRESS_LABELS, LEGACY, LEGACY_TABLES, TableSpec
from ledgerframe.sources.tables import create_empty_table, path_exists


def table_path(legacy_dir: str, table: str) -> str:
    return f"{legacy_dir.rstrip('/')}/{table}.parquet"


def _spec(table: str) -> TableSpec:
    if table == ADDRESS_LABELS.name:
        return ADDRESS_LABELS
    return LEGACY[table]


def files_without_columns(spark: SparkSession, files: list[str], columns: list[str]) -> DataFrame:
    """``path, missing`` for each Parquet file that lacks some of ``columns``; tasks read one footer a file."""

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyarrow import fs

        for batch in batches:
            for path in batch["path"].to_pylist():
                store, where = fs.FileSystem.from_uri(path)
                with store.open_input_file(where) as source:
                    held = set(pq.read_schema(source).names)
                if missing := [c for c in columns if c not in held]:
                    yield pa.record_batch([pa.array([path]), pa.array([missing])], names=["path", "missing"])

    paths = spark.createDataFrame([(f,) for f in files], "path string")
    return paths.mapInArrow(inspect, "path string, missing array<string>")


def check_file_schema(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Fail when a declared column is missing or stored with another type.

    The footers of all part files are merged (a distributed footer read, no
    data), so one file holding a column with a different type fails here
    instead of being widened or misread later.  A merged schema hides a column
    that only some files lack, so several files are also looked at one by one.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as e:
        raise MigrationError(f"{spec.name}: part files disagree on column types: {e}") from e
    found = {f.name: f.dataType for f in merged.fields}
    for field in spec.schema.fields:
        if field.name not in found:
            raise MigrationError(f"{spec.name}: column {field.name} missing in {path}")
        if found[field.name] != field.dataType:
            raise MigrationError(
                f"{spec.name}.{field.name}: declared {field.dataType.simpleString()}, "
                f"file holds {found[field.name].simpleString()}"
            )
    files = spark.read.schema(spec.schema).parquet(path).inputFiles()
    if len(files) > 1:
        lacking = files_without_columns(spark, files, spec.columns).first()
        if lacking:
            raise MigrationError(f"{spec.name}: {', '.join(lacking['missing'])} missing in {lacking['path']}")


def read_legacy_table(spark: SparkSession, legacy_dir: str, table: str, check_types: bool = True) -> DataFrame:
    """Read one legacy table under its declared schema (extra columns are ignored)."""
    spec = _spec(table)
    path = table_path(legacy_dir, table)
    if check_types:
        check_file_schema(spark, path, spec)
    return spark.read.schema(spec.schema).parquet(path).select(*spec.columns)


def read_legacy_tables(spark: SparkSession, legacy_dir: str) -> dict[str, DataFrame]:
    return {t: read_legacy_table(spark, legacy_dir, t) for t in LEGACY_TABLES}


def create_missing_tables(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Create each absent legacy table, empty and typed; present ones stay as they are, whatever they hold.

    Returns ``table_name, created, row_count`` for the six legacy tables.
    """
    rows = []
    for table in LEGACY_TABLES:
        path = table_path(legacy_dir, table)
        created = not path_exists(spark, path)
        held = create_empty_table(spark, LEGACY[table], path) if created else spark.read.schema(LEGACY[table].schema).parquet(path)
        rows.append((table, created, held.count()))
    return spark.createDataFrame(rows, "table_name string, created boolean, row_count bigint")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 64) -> DataFrame:
    """Read a legacy table straight from the live database (needs the JDBC driver).

    Tables with a serial ``id`` are split into ``num_partitions`` range reads on it,
    so the scan runs in parallel instead of through one connection.
    """
    spec = _spec(table)
    if "id" in spec.columns:
        bounds = (
            spark.read.jdbc(url, f"(select min(id) lo, max(id) hi from {table}) b", properties=properties).first()
        )
        df = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=int(bounds["lo"] or 0),
            upperBound=int(bounds["hi"] or 0) + 1,
            numPartitions=num_partitions,
            properties=properties,
        )
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def legacy_row_counts(spark: SparkSession, legacy_dir: str) -> DataFrame:
    """Row count of each legacy table, read under its declared schema."""
    frames = [
        read_legacy_table(spark, legacy_dir, t).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in LEGACY_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
