"""The corpus pipeline on small tables; the texts are made up."""

import random

import corpus_pipeline
from ledgerframe.llm.workspace import staged


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_first_of_near_copies_stays(spark):
    rng = random.Random(1)
    long = words(rng, 50_000)
    texts = [words(rng, 200), long, None, long + " more", words(rng, 200), "", long, None]
    rows = [(i % 3, t, i) for i, t in enumerate(texts)]
    docs = staged(spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3), "test-documents")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = [r["row"] for r in kept.collect()]
    assert len(found) == 4 and {0, 4} < set(found)
    assert len({1, 3, 6} & set(found)) == len({2, 5, 7} & set(found)) == 1
    assert "Exchange" not in "".join(x for x in kept._jdf.queryExecution().executedPlan().toString().splitlines(True) if "text" in x)


def test_rows_keep_their_numbers(spark):
    docs = staged(spark.range(1000).selectExpr("id AS path", "id AS row").repartition(7), "test-documents")
    numbered = corpus_pipeline.with_row_numbers(docs, "number")
    first = {r["path"]: r["number"] for r in numbered.collect()}
    assert len(set(first.values())) == 1000
    assert first == {r["path"]: r["number"] for r in numbered.select("number", "path").repartition(3).collect()}


def test_all_stages(spark, sf0001):
    given = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    packed = corpus_pipeline.run(spark, sf0001)
    kept = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert kept < given and len(kept) > len(given) / 2
