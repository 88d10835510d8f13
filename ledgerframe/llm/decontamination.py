"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if it holds most of it, in whatever order.
Runs of ``SEED_WORDS`` words that occur in both select the items to compare.
Then the longest run of words that both share is marked in both, and again the
longest among what is unmarked, down to the seed length.  Running Karp-Rabin
hashes find the runs.  The share of the item's words that end up marked decides.
Items shorter than a seed, such as a name, occur in many texts that leak nothing.
They count where such items, each whole, make up at least half of the document.

Benchmarks are small beside a corpus.  They are sent to the executors in blocks
of ``BLOCK_CHARS`` characters, and every document meets every block.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import free_name, table, with_computed

SEED_WORDS = 5
COVERAGE = 0.8
#: Share of a text's words that items shorter than a seed must make up to count.
SHORT_SHARE = 0.5
BLOCK_CHARS = 32_000_000
#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|(?![\W_])[{_UNSPACED}]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def split_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; marks and white space do not count.

    In scripts written without spaces each character is a word.
    """
    return _WORD.findall((text or "").lower())


class RunningHashes:
    """Karp-Rabin hashes (modulo 2^64) of all runs of words, of any length, from one pass over the words."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
        self.inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.powers[:n], dtype=np.uint64)])

    def of(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` words at each start."""
        runs = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:runs]) * self.inverse[:runs]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    return RunningHashes(words).of(length)


def _free_starts(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words that are all unmarked."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[: max(len(taken) - length, 0)])


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping shared runs (start in item, start in text, length), longest first.

    A shared run holds shared runs of every smaller length, so bisection finds the longest.
    """
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []
    item_hashes, text_hashes = RunningHashes(item), RunningHashes(text)

    def shared(length: int) -> tuple[np.ndarray, np.ndarray]:
        here, there = _free_starts(free_item, length), _free_starts(free_text, length)
        return here, there[np.isin(text_hashes.of(length)[there], item_hashes.of(length)[here])]

    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            middle = (low + high + 1) // 2
            if len(shared(middle)[1]):
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        here, there = shared(low)
        places = defaultdict(list)
        for i, h in zip(here[::-1].tolist(), item_hashes.of(low)[here[::-1]].tolist(), strict=True):
            places[h].append(i)
        for j, h in zip(there.tolist(), text_hashes.of(low)[there].tolist(), strict=True):
            if not (free_text[j] and free_text[j + low - 1]):
                continue  # marked runs are as long as this one, so they cover an end of it
            starts = places[h]
            while starts and not (free_item[starts[-1]] and free_item[starts[-1] + low - 1]):
                starts.pop()
            if starts and (item[starts[-1] : starts[-1] + low] == text[j : j + low]).all():
                i = starts.pop()
                free_item[i : i + low] = free_text[j : j + low] = False
                tiles.append((i, j, low))
        most = low - 1
    return tiles


class BenchmarkIndex:
    """Benchmark items by their seeds, the runs of ``SEED_WORDS`` words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.items = []
        self.short: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        seeds = []
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)], np.uint64)
            if len(words) >= SEED_WORDS:
                seeds.append(run_hashes(words, SEED_WORDS))
                self.items.append((item_id, words))
            elif len(words):
                self.short[len(words)].append((item_id, words))
        self.short_hashes = {n: np.concatenate([run_hashes(words, n) for _, words in some]) for n, some in self.short.items()}
        owners = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])
        found = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(found, kind="stable")
        self.seeds, self.owners = found[order], owners[order]

    def short_leaks(self, words: np.ndarray) -> list[dict]:
        """Items shorter than a seed that ``words`` hold as a whole, if they make up enough of these."""
        found, held = [], np.zeros(len(words), bool)
        for n, hashes in self.short_hashes.items():
            runs = run_hashes(words, n)
            for k in np.flatnonzero(np.isin(hashes, runs)).tolist():
                item_id, item = self.short[n][k]
                places = [j for j in np.flatnonzero(runs == hashes[k]).tolist() if (words[j : j + n] == item).all()]
                if places:
                    found.append({"item_id": item_id, "coverage": 1.0})
                for j in places:
                    held[j : j + n] = True
        return found if held.sum() >= SHORT_SHARE * len(words) else []

    def leaks(self, text: str | None, coverage: float) -> list[dict]:
        """Items of which the text covers at least the share ``coverage``."""
        known = self.numbers.get
        words = np.array([known(w, 0) for w in split_words(text)], np.uint64)
        found = self.short_leaks(words)
        if len(words) < SEED_WORDS or not len(self.seeds):
            return found
        hashes = run_hashes(words, SEED_WORDS)
        first = np.searchsorted(self.seeds, hashes)
        at = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == hashes)
        places = defaultdict(list)
        for j in at.tolist():
            k = int(first[j])
            while k < len(self.seeds) and self.seeds[k] == hashes[j]:
                places[int(self.owners[k])].append(j)
                k += 1
        for owner, seeds in sorted(places.items()):
            item_id, item = self.items[owner]
            starts = np.unique(seeds)
            held = np.unique((starts[:, None] + np.arange(SEED_WORDS)).ravel())
            if len(np.unique(item[np.isin(item, words[held])])) < coverage * len(np.unique(item)) - 1e-9 and len(held) < coverage * len(item):
                continue
            # words that no seed covers cannot be in a tile; a gap keeps runs apart
            gaps = np.flatnonzero(np.diff(held) > 1) + 1
            near = np.insert(words[held], gaps, np.uint64(0))
            covered = sum(n for _, _, n in tile(item, near)) / len(item)
            if covered >= coverage:
                found.append({"item_id": item_id, "coverage": covered})
        return found


def mark_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", coverage: float = COVERAGE) -> DataFrame:
    """``docs`` with an array column ``name`` of the benchmark items that each text covers.

    ``benchmark`` has ``item_id, text``.  Null and empty texts leak nothing.
    Items of fewer than ``SEED_WORDS`` words count if a text holds them whole and consists
    of such items by at least the share ``SHORT_SHARE``.  An empty benchmark leaves every array empty.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    kind = "array<struct<item_id: bigint, coverage: double>>"
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
    columns, parts = docs.columns, []
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([(r["item_id"], r["text"]) for r in some]))

        def compute(batch: pa.RecordBatch, index=index) -> pa.Array:
            return pa.array([index.value.leaks(x.as_py(), coverage) for x in batch["text"]], arrow)

        parts.append(free_name(docs, f"leaks_{block}"))
        docs = with_computed(docs, parts[-1], kind, compute)
    found = F.concat(*parts) if parts else F.array().cast(kind)
    return docs.select(*columns, found.alias(name))


def leaking_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items and the largest coverage."""
    docs = table(spark, sf_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = mark_leaks(docs, table(spark, sf_dir, "benchmark")).where(F.size("leaks") > 0)
    return found.select("doc_id", F.transform("leaks.item_id", lambda x: x.cast("string")).alias("items"), F.array_max("leaks.coverage").alias("coverage"))
