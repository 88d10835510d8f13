"""Table-level reshaping operators used by the migration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

def add_null_column(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Add a typed all-NULL column."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def unnest_bridge(df: DataFrame, keep: list[str], array_col: str, element: str) -> DataFrame:
    """One row per array element (NULL and empty arrays give none; repeats and NULL
    elements are kept), next to the ``keep`` columns of its row."""
    return df.select(*keep, F.explode(F.col(array_col)).alias(element))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def assign_surrogate_ids(df: DataFrame, order_by: str, id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, 3... in ascending order of a unique ``order_by`` column.

    Rows are range-partitioned and sorted, each partition numbers its own, and
    the partitions' row counts (one row per partition) shift them into one
    global sequence.
    """
    ordered = (
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    low_bits = (1 << 33) - 1
    offsets = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return ordered.join(offsets, "_pid").select(
        (F.col("_offset") + F.expr(f"_mid & {low_bits}") + 1).cast("int").alias(id_col), *df.columns
    )


def dictionary_encode(df: DataFrame, dim: DataFrame, on: str, id_col: str, out_col: str) -> DataFrame:
    """Swap the text in ``on`` for its dictionary id (inner join on exact text).

    Spark broadcasts the dictionary if its measured size allows, and else joins by shuffle.
    """
    d = dim.select(F.col(on).alias("_dict_value"), F.col(id_col).alias("_dict_id"))
    joined = df.join(d, df[on] == d["_dict_value"], "inner")
    cols = [F.col("_dict_id").alias(out_col) if c == on else F.col(c) for c in df.columns]
    return joined.select(*cols)


def dedupe_first(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Keep one whole row per key: the one with the lowest ``order_by`` value.

    One shuffle on the key.  The ``row_number() == 1`` form lets Spark insert a
    partial window group limit before the exchange, so every task forwards at
    most one row per key: a key repeated across a third of the table still
    reaches its final task as one row per upstream task.  (Repartitioning the
    input first would bypass that trimming.)
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


#: Repeated keys that are still broadcast, at 8 bytes each.
FEW_KEYS = 1_000_000


def dedupe_first_few(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """``dedupe_first`` for wide rows of which few repeat a key: all others stay where they are.

    A first pass counts the keys by a 64-bit digest.  Only rows whose digest occurs more
    than once are then shuffled, and compared by their whole key.  The rows are computed
    three times, so they should come straight from files.
    """
    digest = F.xxhash64(*keys)
    repeated = df.groupBy(digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_digest").checkpoint()
    if repeated.count() > FEW_KEYS:
        return dedupe_first(df, keys, order_by)
    marked, repeated = df.withColumn("_digest", digest), F.broadcast(repeated)
    single = marked.join(repeated, "_digest", "left_anti").drop("_digest")
    several = marked.join(repeated, "_digest", "left_semi").drop("_digest")
    return single.unionByName(dedupe_first(several, keys, order_by))
