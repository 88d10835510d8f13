"""Phrases whose words occur together more often than chance, for each language.

Texts become shards of word numbers.  Words that are frequent in a language get an id,
and each shard receives the ids of its own words only.  A shard counts its runs of
frequent words in counting quotient filters (see ``quotient_filter``), cut into parts by
leading key bits.  Tasks merge the filters of a part from many shards; if there are more
shards than one merge takes, merged filters are cut and merged again.

Pairs come first.  The same merges, taken backwards, tell each shard which of its own
pairs are frequent, and it then counts phrases of three to five words made of these.  A
phrase can only be frequent if all words and pairs in it are, so no count is lost.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm import quotient_filter as qf
from ledgerframe.llm.workspace import staged, table
from ledgerframe.operators.reshape import assign_surrogate_ids

LONGEST = 5
LEAST = 100
TOP = 2_000
#: Words of a shard, and bytes of text that are split at a time (more only without any punctuation).
SHARD = 2_000_000
BLOCK = 1 << 20
#: Parts that a filter is cut into, as bits, and shards that one merge takes.
PART_BITS = 8
MERGED = 256
#: An id has so many bits at least, so that a pair has enough for the parts of four merges.
LEAST_BITS = 16
#: A-Z to lower case; punctuation and line ends to a byte that UTF-8 never uses.
_BREAK = b"\xff"
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
SHARDS = "shard long, lang string, words array<string>, counts array<long>, size long, codes binary"
FILTER = "lang string, n int, part long, source long, filter binary"


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Shard:
    def __init__(self, lang: str):
        self.lang, self.numbers, self.codes, self.size = lang, _Numbers({_BREAK: 0}), [], 0

    def add(self, words: list[bytes]) -> None:
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def row(self) -> pa.RecordBatch:
        codes = np.concatenate(self.codes)
        counts = np.bincount(codes, minlength=len(self.numbers))[1:]
        values = [secrets.randbits(62)], [self.lang], [list(self.numbers)[1:]], [counts], [len(codes)], [_squeezed(codes)]
        kinds = pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.binary()
        return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=[c.split()[0] for c in SHARDS.split(", ")])


def _squeezed(codes: np.ndarray) -> bytes:
    """Compressed numbers: their low bytes, then the next bytes, and so on."""
    return pa.compress(np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unsqueezed(data: bytes, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, -1).T).view(np.int32)[:, 0]


def _blocks(text: bytes) -> Iterator[bytes]:
    """The text in blocks that end with a break."""
    text, at = text.translate(_BYTES), 0
    while at < len(text):
        end = text.find(_BREAK, at + BLOCK) + 1 or len(text)
        yield text[at:end]
        at = end


def _sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards: dict[str, _Shard] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            for block in _blocks(text.as_py() or b""):
                shard = shards.setdefault(lang, _Shard(lang))
                shard.add([*block.replace(_BREAK, b" \xff ").split(), _BREAK])
                if shard.size >= SHARD:
                    yield shards.pop(lang).row()
    for shard in shards.values():
        yield shard.row()


def _cut(keys: np.ndarray, counts: np.ndarray, width: int, above: int) -> Iterator[tuple[int, bytes]]:
    """Filters of sorted keys, one for each prefix that is ``PART_BITS`` longer than ``above``."""
    rest = width - above - PART_BITS
    parts = (keys[0] >> np.uint64(rest)).astype(np.int64)
    edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own = keys[:, a:b].copy()
        own[0] &= np.uint64((1 << rest) - 1)
        yield int(parts[a]), qf.encode(own, counts[a:b], rest, width)


def _filter_rows(lang: str, n: int, source: int, made: list[tuple[int, bytes]]) -> pa.RecordBatch:
    size = len(made)
    columns = [lang] * size, [n] * size, [part for part, _ in made], [source] * size, [data for _, data in made]
    kinds = pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "n", "part", "source", "filter"])


def _keys(n: int, part: int, data: bytes, bits: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole keys and counts of the filter of one part."""
    words, each = qf.shape(n, bits)
    keys, counts = qf.decode(data, words, bits * each - prefix, bits * each)
    keys[0] |= np.uint64(part << (bits * each - prefix))
    return keys, counts


def _filters(bits: int, lengths: range):
    """Shards with the ids of their words, and their frequent pairs if there are any yet, to filters."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, lang, known = batch["shard"][row].as_py(), batch["lang"][row].as_py(), batch["known"][row].values
                codes = _unsqueezed(batch["codes"][row].as_py(), batch["size"][row].as_py())
                ids = np.zeros(int(codes.max()) + 1, np.int64)
                ids[known.field("number").to_numpy()] = known.field("id").to_numpy()
                ids = ids[codes]
                joined = (ids[:-1] > 0) & (ids[1:] > 0)
                if "pairs" in batch.schema.names:
                    read = [_keys(2, p["part"], p["filter"], bits, PART_BITS)[0][0] for p in batch["pairs"][row].as_py()]
                    starts = np.flatnonzero(joined)
                    pairs = qf.permute(qf.pack([ids[starts], ids[starts + 1]], bits), 2 * bits)[0]
                    joined[starts] = np.isin(pairs, np.concatenate(read))
                for n in lengths:
                    whole = np.lib.stride_tricks.sliding_window_view(joined, n - 1).all(axis=1) if len(joined) >= n - 1 else joined[:0]
                    starts = np.flatnonzero(whole)
                    width = bits * qf.shape(n, bits)[1]
                    keys, counts = qf.collapse(qf.permute(qf.pack([ids[starts + k] for k in range(n)], bits), width), width)
                    if len(counts):
                        yield _filter_rows(lang, n, shard, list(_cut(keys, counts, width, 0)))

    return compute


def _merged(group: pa.Table, bits: int, prefix: int) -> tuple[str, int, np.ndarray, np.ndarray, int]:
    """Keys and counts of all filters of one part together."""
    lang, n, part = (group[c][0].as_py() for c in ("lang", "n", "part"))
    read = [_keys(n, part, f.as_py(), bits, prefix) for f in group["filter"]]
    width = bits * qf.shape(n, bits)[1]
    return lang, n, *qf.collapse(np.concatenate([k for k, _ in read], axis=1), width, np.concatenate([c for _, c in read])), width


def _merge(bits: int, prefix: int):
    """Filters of one part from some shards to one filter, cut into smaller parts."""

    def compute(group: pa.Table) -> pa.Table:
        lang, n, keys, counts, width = _merged(group, bits, prefix)
        return pa.Table.from_batches([_filter_rows(lang, n, group["group"][0].as_py(), list(_cut(keys, counts, width, prefix)))])

    return compute


def _frequent(bits: int, prefix: int, least: int):
    """All filters of one part to its frequent phrases."""

    def compute(group: pa.Table) -> pa.Table:
        lang, n, keys, counts, width = _merged(group, bits, prefix)
        kept = counts >= least
        ids = qf.unpack(qf.permute(keys[:, kept], width, back=True), n, bits)
        size, part = len(ids), group["part"][0].as_py()
        columns = {"lang": pa.array([lang] * size, pa.string()), "part": pa.array([part] * size, pa.int64()), "key": keys[0, kept].view(np.int64)}
        return pa.table(columns | {"ids": pa.array(list(ids), pa.list_(pa.int32())), "f": counts[kept]})

    return compute


def _answer(bits: int, prefix: int):
    """Filters of one part, and the frequent pairs in it, to those pairs that each filter holds."""

    def compute(filters: pa.Table, frequent: pa.Table) -> pa.Table:
        wanted, made = frequent["key"].to_numpy().view(np.uint64), []
        for lang, part, source, data in zip(*(filters[c].to_pylist() for c in ("lang", "part", "source", "filter")), strict=True) if len(wanted) else ():
            keys, counts = _keys(2, part, data, bits, prefix)
            kept = np.isin(keys[0], wanted)
            if kept.any():
                made += [_filter_rows(lang, 2, source, list(_cut(keys[:, kept], counts[kept], 2 * bits, prefix - PART_BITS)))]
        return pa.Table.from_batches(made, _filter_rows("", 2, 0, []).schema)

    return compute


def _merge_all(filters: DataFrame, sources: int, bits: int, least: int) -> tuple[DataFrame, list[tuple[DataFrame, int]]]:
    """Frequent phrases, and the filters that went into each merge with its number of groups."""
    merges, prefix = [], PART_BITS
    while sources > MERGED:
        sources = -(-sources // MERGED)
        merges.append((filters, sources))
        grouped = filters.withColumn("group", F.col("source") % sources).groupBy("lang", "n", "part", "group")
        filters, prefix = staged(grouped.applyInArrow(_merge(bits, prefix), FILTER), "phrase-filters"), prefix + PART_BITS
    merges.append((filters, 1))
    found = filters.groupBy("lang", "n", "part").applyInArrow(_frequent(bits, prefix, least), "lang string, part long, key long, ids array<int>, f long")
    return staged(found, "phrase-counts"), merges


def _own_pairs(frequent: DataFrame, merges: list[tuple[DataFrame, int]], bits: int) -> DataFrame:
    """``shard, pairs``: for each shard the filters of those of its pairs that are frequent."""
    asked = frequent.select("lang", "part", F.lit(0).cast("long").alias("group"), "key")
    for depth in range(len(merges), 0, -1):
        filters, groups = merges[depth - 1]
        mine = filters.withColumn("group", F.col("source") % groups).groupBy("lang", "part", "group")
        answers = staged(mine.cogroup(asked.groupBy("lang", "part", "group")).applyInArrow(_answer(bits, depth * PART_BITS), FILTER), "phrase-pairs")
        if depth > 1:
            asked = answers.mapInArrow(_asked(bits, depth * PART_BITS), "lang string, part long, group long, key long")
    return answers.groupBy(F.col("source").alias("shard")).agg(F.collect_list(F.struct("part", "filter")).alias("pairs"))


def _asked(bits: int, prefix: int):
    """Answers for merged filters to questions for the filters that were merged."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, part, source, data in zip(*(batch[c].to_pylist() for c in ("lang", "part", "source", "filter")), strict=True):
                keys = _keys(2, part, data, bits, prefix)[0][0].view(np.int64)
                size = len(keys)
                yield pa.record_batch([pa.array([lang] * size), pa.array([part >> PART_BITS] * size), pa.array([source] * size), pa.array(keys)], names=["lang", "part", "group", "key"])

    return compute


def phrase_counts(shards: DataFrame, known: DataFrame, bits: int, least: int) -> DataFrame:
    """``lang, ids, f``: every phrase of two to five words with at least ``least`` occurrences."""
    sources = shards.count()
    # each row of the right side serves one shard only, so no executor needs them all
    numbered = shards.select("shard", "lang", "size", "codes").join(known.hint("merge"), "shard")
    pairs, merges = _merge_all(staged(numbered.mapInArrow(_filters(bits, range(2, 3)), FILTER), "phrase-filters"), sources, bits, least)
    longer = numbered.join(_own_pairs(pairs, merges, bits).hint("merge"), "shard").mapInArrow(_filters(bits, range(3, LONGEST + 1)), FILTER)
    phrases, _ = _merge_all(longer, sources, bits, least)
    return pairs.unionByName(phrases).select("lang", "ids", "f")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to five words within one piece between punctuation marks or line
    ends, and at least ``least`` occurrences (``a``).  ``n`` is the number of words of the
    language, and ``l`` and ``r`` count the two parts of the phrase where it is cut so
    that ``score = floor(1000 a n / (l r))`` is lowest.  A phrase goes if a longer one
    always holds it.  Ties go to the more frequent phrase, then to the first in byte order.

    A null language is ``und``; null and empty texts have no words.  Repeated rows count
    each time.  ``docs`` needs ``lang`` and ``text``; other columns play no part.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = staged(texts.mapInArrow(_sharded, SHARDS), "phrase-shards")
    sizes = staged(shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")), "phrase-sizes")
    held = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")))
    held = held.select("shard", "lang", (F.col("pos") + 1).alias("number"), F.col("col.words").alias("word"), "col.counts")
    held = held.withColumn("f", F.sum("counts").over(Window.partitionBy("lang", "word"))).where(F.col("f") >= least)
    held = staged(held.drop("counts"), "phrase-frequent-words")
    named = held.select("lang", "word", "f").distinct().withColumn("key", F.concat_ws("\t", "lang", "word"))
    words = staged(assign_surrogate_ids(named, "key").drop("key"), "phrase-ids")
    bits = max(LEAST_BITS, int(words.agg(F.max("id")).first()[0] or 1).bit_length())
    mine = held.select("shard", "number", "lang", "word").join(words, ["lang", "word"])
    known = staged(mine.groupBy("shard").agg(F.collect_list(F.struct("number", "id")).alias("known")), "phrase-known")

    found = phrase_counts(shards, known, bits, least).unionByName(words.select("lang", F.array("id").alias("ids"), "f"))
    phrases = found.where(F.size("ids") > 1)
    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), k -> transform(sequence(1, size(ids) - k + 1), i -> slice(ids, i, k))))")
    within = phrases.where(F.size("ids") > 2).select("lang", F.explode(inner).alias("ids"), "f").groupBy("lang", "ids").agg(F.max("f").alias("longer"))
    kept = staged(phrases.join(within, ["lang", "ids"], "left").where("longer IS NULL OR longer < f").select("lang", "ids", F.col("f").alias("a")), "phrase-kept")

    cuts = kept.select("lang", "ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(ids, 1, k)"), "right": F.expr("slice(ids, k + 1, size(ids))")})
    cuts = cuts.join(found.select("lang", F.col("ids").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(found.select("lang", F.col("ids").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(sizes, "lang")
    exact = F.expr("CAST(1000 AS DECIMAL(38, 0)) * a * n DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    best = cuts.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))

    spelled = kept.select("lang", "ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "ids").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    scored = best.join(spelled, ["lang", "ids"]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(table(spark, sf_dir, "documents"))
