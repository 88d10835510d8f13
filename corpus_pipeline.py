"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but the
last keep the columns of ``documents``; ``run`` writes each stage's rows to the
shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.decontamination import mark_leaks
from ledgerframe.llm.encoding import tokenizer_definition
from ledgerframe.llm.packing import pack_documents
from ledgerframe.llm.pseudonyms import pseudonym_key, pseudonymize
from ledgerframe.llm.quality import learn_quality, score_quality
from ledgerframe.llm.simhash import near_copies
from ledgerframe.llm.workspace import free_name, staged, table

QUALITY_THRESHOLD = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold."""
    score = free_name(docs, "score")
    model = learn_quality(docs, table(spark, sf_dir, "labels"), F.col("doc_id").isNotNull())
    return score_quality(docs, model, score).where(F.col(score) >= QUALITY_THRESHOLD).drop(score)


def with_row_numbers(docs: DataFrame, row: str) -> DataFrame:
    """``docs``, as read from files, with a number ``row`` for each row that is the same whenever it is read.

    It consists of the file's number and the row's place in the file.  The list of
    files, one short row each, is sent to all executors.
    """
    path, number = free_name(docs, f"{row}_path"), free_name(docs, f"{row}_file")
    origin = docs.metadataColumn("_metadata")
    files = docs.select(origin["file_path"].alias(path)).distinct()
    files = staged(files.withColumn(number, F.row_number().over(Window.orderBy(path)).cast("long")), "pipeline-files")
    placed = docs.withColumns({path: origin["file_path"], row: origin["row_index"]}).join(F.broadcast(files), path)
    return placed.withColumn(row, F.shiftleft(number, 40) + F.col(row)).select(*docs.columns, row)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one that comes first in the input.

    The rows that go are few, as a rule, so that Spark can look them up without moving texts.
    """
    row = free_name(docs, "row")
    numbered = with_row_numbers(docs, row)
    groups = near_copies(numbered.select(F.col(row).alias("doc_id"), "text"))
    gone = staged(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(row)), "pipeline-gone")
    return numbered.join(gone, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = free_name(docs, "leaks")
    return mark_leaks(docs, table(spark, sf_dir, "benchmark"), leaks).where(F.size(leaks) == 0).drop(leaks)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by format-preserving pseudonyms."""
    return pseudonymize(docs, pseudonym_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of token ids; a row per piece."""
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
