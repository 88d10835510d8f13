"""Licence statements and texts in documents, found with marked-up templates.

A template is the wording of a licence with two kinds of markup: ``[ ... ]`` holds
words that may be left out, and ``{a,b}`` stands for ``a`` to ``b`` words of any
kind, such as a holder's name.  All templates compile into one automaton over
words.  It accepts a stretch of text if all other wording matches exactly, word
for word; case, punctuation and line breaks play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import table, with_computed

#: Short statements: (label, wording).
STATEMENTS = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

_AS_IS = """this software is provided by {1,12} as is and any express or implied warranties including but not limited to
the implied warranties of merchantability and fitness for a particular purpose are disclaimed"""
_REDISTRIBUTION = """redistribution and use in source and binary forms with or without modification are permitted provided
that the following conditions are met [1] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list
of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"""

#: Marked-up templates of common licences: (label, template).
TEMPLATES = [
    ("mit", "mit license"),
    (
        "mit",
        """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the rights to
        use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
        software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
        [including the next paragraph] shall be included in all copies or substantial portions of the software""",
    ),
    (
        "isc",
        """permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    ("bsd-2", f"{_REDISTRIBUTION} {_AS_IS}"),
    (
        "bsd-3",
        f"""{_REDISTRIBUTION} [3] neither the name of {{1,20}} nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission {_AS_IS}""",
    ),
    ("apache-2", "licensed under the apache license [version] 2"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("lgpl-3", "gnu lesser general public license [as published by the free software foundation] [either] version 3"),
    ("agpl-3", "gnu affero general public license [as published by the free software foundation] [either] version 3"),
    ("mpl-2", "mozilla public license [v] [version] 2 0"),
    ("cc-by", "creative commons attribution [{0,3} international] license"),
    ("cc-by-sa", "creative commons attribution share alike [{0,3} international] license"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nc", "creative commons attribution non commercial [{0,3} international] license"),
    ("cc0", "cc0 1 0 [universal]"),
]

#: Upper case to lower case, and every byte that belongs to no word to a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of text that are split into words at a time.
BLOCK = 1 << 20
#: Transitions kept; beyond these the automaton makes them anew.
KEPT = 100_000
MATCHES = "array<struct<template: int, label: string, first_word: long, last_word: long>>"


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """Runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII in UTF-8 text, some at a time."""
    plain, at = (text or b"").translate(_WORD_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + BLOCK)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


class TemplateAutomaton:
    """Recognizes marked-up templates from any word on.

    Each place in a template is a position.  The automaton moves between sets of
    positions; it works out a move when a text first needs it.
    """

    def __init__(self, templates: list[str]):
        self.reads: list[tuple[bytes | None, int] | None] = []  # position: word (None: any) and where it leads
        self.skips: list[list[int]] = []  # position: others that it reaches without a word
        self.ends: dict[int, int] = {}  # position: template that is complete there
        self.start = self._closed([self._compile(t, n) for n, t in enumerate(templates)])
        self.known = {r[0] for r in self.reads if r}
        self.first = {self.reads[p][0] for p in self.start if self.reads[p]}
        if None in self.first or any(p in self.ends for p in self.start):
            raise ValueError("a template must begin with a word that is always there")
        self.moves: dict[tuple[frozenset[int], bytes | None], tuple[frozenset[int], list[int]]] = {}

    def _position(self) -> int:
        self.reads.append(None)
        self.skips.append([])
        return len(self.reads) - 1

    def _compile(self, template: str, number: int) -> int:
        start = at = self._position()
        opened: list[int] = []
        for part in re.findall(r"\{\d+,\d+\}|[\[\]]|[^\s\[\]{}]+", template):
            if part == "[":
                opened.append(at)
            elif part == "]":
                self.skips[opened.pop()].append(at)
            else:
                least, most = map(int, part[1:-1].split(",")) if part[0] == "{" else (1, 1)
                leaves = []
                for k in range(most):
                    if k >= least:
                        leaves.append(at)
                    after = self._position()
                    self.reads[at] = (None if part[0] == "{" else part.encode(), after)
                    at = after
                for place in leaves:
                    self.skips[place].append(at)
        self.ends[at] = number
        return start

    def _closed(self, positions: list[int]) -> frozenset[int]:
        found, left = set(positions), list(positions)
        while left:
            new = [p for p in self.skips[left.pop()] if p not in found]
            found.update(new)
            left += new
        return frozenset(found)

    def move(self, state: frozenset[int], word: bytes) -> tuple[frozenset[int], list[int]]:
        """The state after ``word``, and the templates that are complete there."""
        key = (state, word if word in self.known else None)
        if key not in self.moves:
            if len(self.moves) >= KEPT:
                self.moves.clear()
            reads = [self.reads[p] for p in state]
            after = self._closed([r[1] for r in reads if r and r[0] in (None, key[1])])
            self.moves[key] = after, [self.ends[p] for p in after if p in self.ends]
        return self.moves[key]

    def matches(self, text: bytes | None) -> tuple[int, list[tuple[int, int, int]]]:
        """Number of words, and (first word, last word, template) of each place; the longest reading counts."""
        found, runs, before = [], [], 0
        for words in word_blocks(text):
            if not self.first.isdisjoint(words):
                runs += [(before + k, self.start, {}) for k, word in enumerate(words) if word in self.first]
            going = []
            for first, state, ends in runs:
                for k in range(max(first - before, 0), len(words)):
                    state, complete = self.move(state, words[k])
                    ends.update(dict.fromkeys(complete, before + k))
                    if not state:
                        found += [(first, last, number) for number, last in ends.items()]
                        break
                else:
                    going.append((first, state, ends))
            runs, before = going, before + len(words)
        found += [(first, last, number) for first, _, ends in runs for number, last in ends.items()]
        return before, sorted(found)


def covered(places: list[tuple[int, int, int]]) -> int:
    """Words that lie in at least one place, which are in ascending order."""
    total, done = 0, -1
    for first, last, _ in places:
        total += max(0, last - max(first - 1, done))
        done = max(done, last)
    return total


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]], name: str = "licenses") -> DataFrame:
    """``docs`` with a struct ``name`` of ``n_words``, ``covered`` (words within matches) and ``matches``.

    ``matches`` has a row for every place where a template fits, in order, with the
    template's number and label and its first and last word, counted from 0.  A null
    or empty text has no words and no matches.  Repeated rows each get theirs, other
    columns pass through, and an empty table stays empty.  ``name`` must be free.
    """

    def compute(batch: pa.RecordBatch) -> pa.Array:
        automaton, made = TemplateAutomaton([t for _, t in templates]), []
        for text in batch["text"].cast(pa.binary()):
            n_words, places = automaton.matches(text.as_py())
            rows = [{"template": t, "label": templates[t][0], "first_word": a, "last_word": b} for a, b, t in places]
            made.append({"n_words": n_words, "covered": covered(places), "matches": rows})
        match = pa.struct([("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])
        return pa.array(made, pa.struct([("n_words", pa.int64()), ("covered", pa.int64()), ("matches", pa.list_(match))]))

    return with_computed(docs, name, f"struct<n_words: long, covered: long, matches: {MATCHES}>", compute)


def joined_labels(matches: str) -> Column:
    """Distinct labels of a column of matches, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or holds.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the short
    statements only; ``score`` is the share of the text that licence wording makes up.
    """
    found = find_licenses(table(spark, sf_dir, "documents").select("doc_id", "text"), STATEMENTS + TEMPLATES).select("doc_id", "licenses.*")
    found = found.withColumn("short", F.filter("matches", lambda m: m["template"] < len(STATEMENTS)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("short").cast("long").alias("n_base"),
        F.array_min("short.first_word").alias("first_word"),
        F.array_max("short.first_word").alias("last_word"),
        joined_labels("short").alias("base_labels"),
        joined_labels("matches").alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )
