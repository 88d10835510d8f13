"""Language identification with a string kernel.

Two texts are alike by the character n-grams that occur in both: the blended
spectrum kernel sums the normalised counts of shared n-grams for n = 1, 2 and 3.
Ridge regression in the space that ``LANDMARKS`` texts span (the Nyström
approximation) separates each language from the rest.  As the kernel is a
product of presence vectors, the landmarks fold into one matrix, and a batch of
texts is scored with a single product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import remainder, table

#: Training texts a language, at most about so many.
SAMPLE = 600
LANDMARKS = 400
#: Hashed n-grams of one, two and three characters.
SLOTS = (1_024, 4_096, 8_192)
RIDGE = 1e-3
UNKNOWN = "und"


def ngram_presence(texts: list[str | None]) -> np.ndarray:
    """A row per text: which hashed n-grams occur, each n scaled to unit length over sqrt(3)."""
    made = np.zeros((len(texts), sum(SLOTS)), np.float32)
    for row, text in zip(made, texts, strict=True):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        gram, first = codes, 0
        for n, slots in enumerate(SLOTS):
            if n:
                gram = gram[:-1] * np.uint64(1_000_003) + codes[n:]
            part = row[first : first + slots]
            part[(gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(slots)] = 1
            part /= np.sqrt(max(part.sum(), 1) * len(SLOTS))
            first += slots
    return made


class LanguageModel:
    """``predict`` gives a language and a confidence between 0 and 1 for each text."""

    def __init__(self, texts: list[str], languages: list[str], landmarks: int = LANDMARKS):
        self.languages = sorted(set(languages))
        x = ngram_presence(texts)
        chosen = np.random.default_rng(7).permutation(len(texts))[:landmarks]
        z = x[chosen].astype(np.float64)
        values, vectors = np.linalg.eigh(z @ z.T)
        kept = values > 1e-6 * values[-1]
        root = vectors[:, kept] / np.sqrt(values[kept])
        mapped = np.column_stack([(x @ z.T.astype(np.float32)).astype(np.float64) @ root, np.ones(len(x))])
        wanted = np.where(np.array(languages)[:, None] == np.array(self.languages), 1.0, -1.0)
        # each language's texts weigh the same, however many there are
        weight = 1 / np.array([languages.count(y) for y in languages])
        solved = np.linalg.solve((mapped * weight[:, None]).T @ mapped + RIDGE * np.eye(mapped.shape[1]), (mapped * weight[:, None]).T @ wanted)
        self.weights, self.bias = (z.T @ root @ solved[:-1]).astype(np.float32), solved[-1]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        margins = ngram_presence(texts) @ self.weights + self.bias
        best = margins.argmax(axis=1)
        blank = np.array([not any(map(str.isalpha, text or "")) for text in texts], bool)
        names = [UNKNOWN if b else self.languages[k] for k, b in zip(best.tolist(), blank, strict=True)]
        return names, np.where(blank, 0.0, np.clip((margins.max(axis=1) + 1) / 2, 0, 1))


def learn_languages(docs: DataFrame, usable: Column, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on ``text`` and non-null ``lang`` of the ``usable`` rows, about ``sample`` for each language."""
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)))[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = known.where(drawn < share).select("text", "lang").collect() or known.select("text", "lang").limit(sample).collect()
    return LanguageModel([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` with score 0 for texts that are null or hold no letter."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                names, scores = model.predict(some["text"].to_pylist()) if model else ([UNKNOWN] * len(some), np.zeros(len(some)))
                yield pa.record_batch([some["doc_id"], pa.array(names), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, by a hash of the id, is never learned from."""
    docs, held_out = table(spark, sf_dir, "documents"), remainder("doc_id", 4) == 2
    found = identify_languages(docs, learn_languages(docs, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
