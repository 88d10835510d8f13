"""Phrase counts and scores against plain dictionaries; the texts are made up."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from ledgerframe.llm import phrases
from ledgerframe.llm import quotient_filter as qf


@pytest.mark.parametrize("bits", [1, 3, 17, 21, 25, 32])
@pytest.mark.parametrize("n", [2, 3, 4, 5])
def test_filters_give_back_keys_and_counts(n, bits):
    rng = np.random.default_rng(n * bits)
    for m in (1, 5, 3_000):
        columns = [rng.integers(0, 1 << bits, m) for _ in range(n)]
        keys = qf.pack(columns, bits)
        words, each = qf.shape(n, bits)
        assert (qf.unpack(keys, n, bits) == np.stack(columns, axis=1)).all()
        spread = qf.permute(keys, bits * each)
        assert (qf.permute(spread, bits * each, back=True) == keys).all()
        found, counts = qf.collapse(spread, bits * each)
        assert Counter(map(tuple, spread.T.tolist())) == dict(zip(map(tuple, found.T.tolist()), counts.tolist(), strict=True))
        counts = np.where(rng.random(len(counts)) < 0.3, rng.choice([2, 254, 255, 256, 10**12], len(counts)), counts)
        again, same = qf.decode(qf.encode(found, counts, bits * each, bits * each), words, bits * each, bits * each)
        assert (again == found).all() and (same == counts).all()


def expected(rows, least, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, left, right = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up(rng, n):
    words = ["of", "the", "New", "york", "city", "é", "a\x01", "a", "İ", "\x00", "it's", "x" * 50]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x1c", "\xa0"]
    return "".join(rng.choice(words) + rng.choice(ends) if rng.random() < 0.8 else "new york city hall " for _ in range(n))


def test_shards_end_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", 40)
    monkeypatch.setattr(phrases, "BLOCK", 30)
    text = made_up(random.Random(1), 500)
    shards = list(phrases._sharded([pa.record_batch([["en", "en"], [text, "the end"]], names=["lang", "text"])]))
    pieces = []
    for shard in shards:
        words = [None, *shard["words"][0].as_py()]
        codes = phrases._unsqueezed(shard["codes"][0].as_py(), shard["size"][0].as_py()).tolist()
        assert codes[-1] == 0 and shard["counts"][0].as_py() == [codes.count(k) for k in range(1, len(words))]
        pieces += "\n".join(" ".join(words[c] for c in group) if code else "" for code, group in groupby(codes, bool)).split("\n")
    whole = re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text)) + ["the end"]
    assert len(shards) > 5 and [p for p in pieces if p] == [" ".join(re.findall(r"[^ \t]+", p)) for p in whole if p.strip(" \t")]


@pytest.mark.parametrize("merged", [3, 256])
def test_phrases_equal_a_dictionary(spark, monkeypatch, merged):
    monkeypatch.setattr(phrases, "MERGED", merged)
    rng = random.Random(merged)
    rows = [(rng.choice(["en", "de", None]), made_up(rng, rng.randrange(60))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", "new york"), ("und", "the same. " * 40), ("en", made_up(rng, 3_000))] + [("en", "a copy of the text")] * 30
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=5, top=40).collect())
    assert got == expected(rows, 5, 40) and len(got) > 60


def test_scores_beyond_64_bits_and_no_documents(spark):
    assert spark.sql("SELECT CAST(1000 AS DECIMAL(38, 0)) * a * a DIV (CAST(l AS DECIMAL(38, 0)) * l) x FROM VALUES (9000000000000L, 30000000000L) AS t(a, l)").first()[0] == 90_000_000
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b")], "lang string, text string")).count() == 0
