"""Versioned Parquet tables with an append-only publication log.

A *location* holds tables as ``<location>/<table>/<run_id>/`` directories, each
written once by a Spark job (the job commit adds ``_SUCCESS``).  A table becomes
visible only when a row naming that directory is appended to the location's
publication log ``<location>/_published``.  This gives the migration its
"stage, validate, swap, keep the old copy" behavior on a plain file system or
object store:

* staging never touches the published copy, so a failed job publishes nothing;
* the swap is one small log append, written after every table has validated;
* the previous version stays on disk and is still addressable.

Nothing here deletes files.  Shared output goes under the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerframe.errors import MigrationError
from ledgerframe.sources.schemas import TableSpec

PUBLISH_LOG = "_published"
_LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
        StructField("run_id", StringType()),
        StructField("published_at", StringType()),
        StructField("earlier", ArrayType(StringType())),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MigrationError("spark.checkpoint.dir is not set; jobs need a shared folder for their output")
    return root.rstrip("/")


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/ledgerframe/{purpose}/{new_run_id()}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write job committed the directory (``_SUCCESS`` present)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order and assert their types."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for f in spec.schema.fields:
        if f.name not in actual:
            raise MigrationError(f"{spec.name}: missing column {f.name}")
        if actual[f.name] != f.dataType:
            raise MigrationError(
                f"{spec.name}.{f.name}: expected {f.dataType.simpleString()}, got {actual[f.name].simpleString()}"
            )
    return df.select(*spec.columns)


def load_table(df: DataFrame, spec: TableSpec, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``spec`` (declared columns in order, types asserted)."""
    return write_table(conform(df, spec), path, mode)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def create_empty_table(spark: SparkSession, spec: TableSpec, path: str, if_not_exists: bool = False) -> DataFrame:
    """Write a typed table with no rows; with ``if_not_exists`` an existing one is kept."""
    if if_not_exists and is_committed(spark, path):
        return spark.read.schema(spec.schema).parquet(path)
    spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(spec.schema).parquet(path)


#: Ranges that the most frequent value of a column is spread over, if it has over a hundredth of the rows.
HOT_VALUE_RANGES = 4


def spreading_ranges(df: DataFrame, column: str) -> int:
    """How many ranges spread the most frequent value of ``column`` over several files.

    At least the session's shuffle partitions.  Rarer values fit into one file.
    """
    found = df.groupBy(column).count().agg(F.max("count").alias("top"), F.sum("count").alias("rows")).first()
    wanted = -(-HOT_VALUE_RANGES * found["rows"] // found["top"]) if found["top"] else 1
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(wanted, 100 * HOT_VALUE_RANGES))


def write_clustered(
    df: DataFrame,
    path: str,
    sort_by: list[str | Column],
    bloom_columns: list[str] = (),
    num_partitions: int | None = None,
    mode: str = "errorifexists",
) -> str:
    """Lay a table out for selective reads: range-partitioned and sorted on ``sort_by``.

    Range partitioning on the full sort key (not only its first column) splits a
    hot leading value, such as one address holding a tenth of all rows, across
    several files by its second column.  Sorted files give tight Parquet min/max
    statistics for row-group skipping; bloom filters help equality lookups on
    high-cardinality columns.
    """
    # without an explicit count the range shuffle uses the session's partition
    # count and adaptive execution sizes the output files from runtime statistics
    ranged = df.repartitionByRange(num_partitions, *sort_by) if num_partitions else df.repartitionByRange(*sort_by)
    writer = ranged.sortWithinPartitions(*sort_by).write.mode(mode)
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return path


def staged_path(location: str, table: str, run_id: str) -> str:
    return f"{location.rstrip('/')}/{table}/{run_id}"


def publish(
    spark: SparkSession, location: str, entries: list[tuple[str, str, int]], run_id: str, earlier: dict[str, list[str]] | None = None
) -> None:
    """Make staged tables visible: one append of ``(table, path, row_count)`` rows.

    A version may build on the folders of the version before it (``earlier``, by
    table), so that an append writes its new rows only.
    """
    now = _dt.datetime.now(_dt.timezone.utc).isoformat()
    rows = [(t, p, int(n), run_id, now, (earlier or {}).get(t)) for t, p, n in entries]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{location.rstrip('/')}/{PUBLISH_LOG}")


def _latest(spark: SparkSession, location: str) -> dict[str, Row]:
    """The newest log row of each table at a location."""
    log = f"{location.rstrip('/')}/{PUBLISH_LOG}"
    if not path_exists(spark, log):
        return {}
    latest: dict[str, Row] = {}
    for r in spark.read.schema(_LOG_SCHEMA).json(log).collect():
        if r["table_name"] not in latest or r["published_at"] >= latest[r["table_name"]]["published_at"]:
            latest[r["table_name"]] = r
    return latest


def published(spark: SparkSession, location: str) -> dict[str, tuple[str, int, str]]:
    """Latest published ``(path, row_count, run_id)`` per table at a location."""
    return {t: (r["path"], r["row_count"], r["run_id"]) for t, r in _latest(spark, location).items()}


def published_folders(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """All folders that hold the latest version of each table."""
    return {t: [*(r["earlier"] or []), r["path"]] for t, r in _latest(spark, location).items()}


def read_published(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    folders = published_folders(spark, location).get(spec.name)
    if folders is None:
        raise MigrationError(f"{spec.name} is not published at {location}")
    return spark.read.schema(spec.schema).parquet(*folders)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back: it is computed once, and Spark knows its size."""
    path = write_table(df, fresh_location(df.sparkSession, purpose))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_staged_table(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    transform,
    validate=None,
) -> DataFrame:
    """Replace a published table by a transformed copy under the same name.

    The current version is read, ``transform`` builds the new rows, which are
    staged in a new version directory and validated (``validate(df)`` must
    return a DataFrame of violations, empty when the copy may be published).
    Only then is the new version published; the old one stays on disk.
    """
    current = read_published(spark, location, spec)
    run_id = new_run_id()
    path = staged_path(location, spec.name, run_id)
    write_table(conform(transform(current), spec), path)
    staged = spark.read.schema(spec.schema).parquet(path)
    if validate is not None:
        bad = validate(staged).take(1)
        if bad:
            raise MigrationError(f"{spec.name}: staged copy failed validation: {bad[0]}")
    publish(spark, location, [(spec.name, path, staged.count())], run_id)
    return staged


class BatchTable:
    """Rows of each micro-batch under ``<path>/batch_id=<n>/attempt=<k>/``.

    Every write goes to a new attempt folder and readers take, per batch, the
    lowest attempt that Spark committed (``_SUCCESS``).  Files left by an
    attempt whose commit never finished are therefore never read, and a replay
    of a committed batch is skipped.  One glob listing finds all commits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _committed(self) -> dict[int, str]:
        fs, pattern = _hadoop_path(self.spark, f"{self.path}/batch_id=*/attempt=*/_SUCCESS")
        found = fs.globStatus(pattern) or []
        best: dict[int, tuple[int, str]] = {}
        for status in found:
            attempt_dir = status.getPath().getParent()
            batch = int(attempt_dir.getParent().getName().split("=", 1)[1])
            attempt = int(attempt_dir.getName().split("=", 1)[1])
            if batch not in best or attempt < best[batch][0]:
                best[batch] = (attempt, str(attempt_dir))
        return {b: p for b, (_, p) in best.items()}

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._committed()

    def next_batch_id(self) -> int:
        done = self._committed()
        return max(done) + 1 if done else 0

    def read(self, with_batch: bool = False, before: int | None = None) -> DataFrame:
        cols = [f.name for f in self.schema.fields] + (["batch_id"] if with_batch else [])
        paths = [p for b, p in sorted(self._committed().items()) if before is None or b < before]
        if not paths:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("batch_id", F.lit(None).cast("bigint")) if with_batch else empty
        full = StructType(self.schema.fields + [StructField("batch_id", LongType()), StructField("attempt", LongType())])
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*paths).select(*cols)

    def earlier(self, batch_id: int) -> DataFrame:
        """Rows written by batches before ``batch_id``."""
        return self.read(before=batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self.schema.fields]
        attempt = len(list_dirs(self.spark, self.batch_path(batch_id)))
        df.select(*cols).write.mode("errorifexists").parquet(f"{self.batch_path(batch_id)}/attempt={attempt}")
