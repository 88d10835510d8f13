"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; everything else, labelled or not, is
unlabelled text of which a known share, the class prior, is good too.  A small
network minimises the non-negative unbiased risk (Kiryo et al., 2017): the risk
that the unlabelled texts add as negatives, less what their good share accounts
for, is never pushed below zero.

Features are figures of the whole text: shares of character kinds, repetition of
words and lines, and lengths.  Who published a text and in which language is not
among them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import remainder, table, with_computed

#: Documents of each kind that a model learns from, at most about so many.
SAMPLE = 12_000
HIDDEN = 24
ROUNDS = 1_500
BATCH = 1_024

_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"?()-", b"!", b"|", b"#$%&*", bytes(range(128, 256))), 1):
    _KINDS[list(_bytes)] = _kind
FEATURES = 11 + 9


def text_figures(text: str | None) -> np.ndarray:
    """The features of a text; null counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    made = np.zeros(FEATURES)
    if not raw:
        return made
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 11)
    made[:11] = np.sqrt(kinds / len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    distinct = len(set(words))
    made[11] = np.log1p(len(raw)) / 10
    made[12] = distinct / max(len(words), 1)
    made[13] = np.log1p(distinct) / 10
    made[14] = len(set(lines)) / len(lines)
    made[15] = min(len(raw) / max(len(words), 1), 40) / 10
    made[16] = len(zlib.compress(raw, 1)) / len(raw)
    pairs = set(zip(words, words[1:], strict=False))
    made[17] = len(pairs) / max(len(words) - 1, 1)
    made[18] = sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(len(words) - 1, 1)
    made[19] = 1
    return made


class QualityModel:
    """One hidden layer; ``scores`` are between 0 and 1."""

    def __init__(self, center: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]):
        self.center, self.scale, self.weights = center, scale, weights

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, bias, last, end = self.weights
        hidden = np.maximum(x @ first + bias, 0)
        return hidden, hidden @ last + end

    def scores(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._run((figures - self.center) / self.scale)[1], -40, 40)))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss by Adam over random batches."""
    rng = np.random.default_rng(seed)
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    width = unlabelled.shape[1]
    weights = [rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    model = QualityModel(center, scale, weights)
    positive, unlabelled = (positive - center) / scale, (unlabelled - center) / scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, ROUNDS + 1):
        p, u = (x[rng.integers(0, len(x), BATCH)] for x in (positive, unlabelled))
        x = np.concatenate([p, u])
        hidden, out = model._run(x)
        good = 1 / (1 + np.exp(-np.clip(out, -40, 40)))
        as_negative = np.logaddexp(0, out)  # the loss if the text were bad
        negative_risk = as_negative[BATCH:].mean() - prior * as_negative[:BATCH].mean()
        slope = np.concatenate([-prior * good[:BATCH], good[BATCH:]]) / BATCH
        if negative_risk < 0:  # the batch is fitted too well: step back
            slope = -slope
        else:
            slope[:BATCH] += prior * (good[:BATCH] - 1) / BATCH
        back = np.outer(slope, weights[2]) * (hidden > 0)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
        for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _figures(texts: pa.Array) -> np.ndarray:
    return np.array([text_figures(x.as_py()) for x in texts]).reshape(len(texts), FEATURES)


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on the documents that are ``usable`` (an expression over doc_id).

    ``labels`` has ``doc_id, quality``; rows of quality 1 are the positives, and
    the share of quality 1 among labelled rows estimates the class prior.  About
    ``sample`` documents of either kind are drawn by a hash of their id.
    Without a positive and another document there is no model.
    """
    known = labels.where(usable & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    total = docs.where(usable).count()
    shares = known.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)), F.lit(0)).alias("good")).first()
    if not total or not shares["good"]:
        return None
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    some = docs.where(usable).select("doc_id", "text").withColumn("drawn", drawn)
    good = known.where((F.col("quality") == 1) & (drawn < sample / shares["good"])).select("doc_id")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(list(_figures(batch["text"])), pa.list_(pa.float64()))], names=["figures"])

    def figures(rows: DataFrame) -> np.ndarray:
        return np.array([r[0] for r in rows.select("text").mapInArrow(compute, "figures array<double>").collect()])

    positive = figures(some.join(good, "doc_id", "left_semi"))
    unlabelled = figures(some.where(F.col("drawn") < sample / total))
    if not len(positive) or not len(unlabelled):
        return None
    return fit_quality(positive, unlabelled, shares["good"] / shares["n"])


def score_quality(docs: DataFrame, model: QualityModel | None, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` (0 to 1, higher is better) for every row; 0.5 without a model."""

    def compute(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(model.scores(_figures(batch["text"])) if model else np.full(len(batch), 0.5))

    return with_computed(docs, name, "double", compute)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of them, by a hash of the id, is never learned from."""
    docs, held_out = table(spark, sf_dir, "documents"), remainder("doc_id", 5) == 0
    model = learn_quality(docs, table(spark, sf_dir, "labels"), ~held_out)
    scored = score_quality(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
