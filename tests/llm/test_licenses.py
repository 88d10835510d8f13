"""Licence templates against a plain search; the texts are made up."""

import random

import pytest

from ledgerframe.llm import licenses
from ledgerframe.llm.licenses import STATEMENTS, TEMPLATES, TemplateAutomaton, document_licenses, find_licenses, word_blocks


def found(template, text):
    return [(a, b) for a, b, _ in TemplateAutomaton([template]).matches(text.encode())[1]]


def test_mandatory_words_must_match_exactly():
    assert found("a b c", "A, b; c! a b d a b c") == [(0, 2), (6, 8)]
    assert found("a b c", "a b x c") == []


def test_optional_and_replaceable_regions():
    assert found("a [b c] d", "a d a b c d a b d") == [(0, 1), (2, 5)]
    assert found("a [b [c] d] e", "a b d e a b c d e a e a b c e") == [(0, 3), (4, 8), (9, 10)]
    assert found("a {1,2} b", "a b a x b a x y b a x y z b") == [(2, 4), (5, 8)]
    assert found("a {0,1} b", "a b a x b") == [(0, 1), (2, 4)]
    assert found("a [{0,2} b] c", "a c a b c a x y b c a x c") == [(0, 4), (2, 4), (5, 9)]
    assert found("a b [c]", "a b c a b") == [(0, 2), (3, 4)]


def test_a_template_begins_with_a_word():
    with pytest.raises(ValueError):
        TemplateAutomaton(["[a] b"])
        TemplateAutomaton(["{0,3} b"])


def test_matches_may_cross_blocks(monkeypatch):
    rng = random.Random(3)
    words = [rng.choice("ab") for _ in range(400)]
    whole = found("a b {0,2} a a", " ".join(words))
    monkeypatch.setattr(licenses, "BLOCK", 7)
    assert len(list(word_blocks(" ".join(words).encode()))) > 50
    assert whole and found("a b {0,2} a a", " ".join(words)) == whole


def test_long_licence_text_with_names():
    text = dict(TEMPLATES[1:])["bsd-3"].replace("{1,20}", "Example Labs Inc.").replace("{1,12}", "the authors").replace("[", "").replace("]", ".")
    labels = {TEMPLATES[t][0] for _, _, t in TemplateAutomaton([t for _, t in TEMPLATES]).matches(text.upper().encode())[1]}
    assert "bsd-3" in labels and "mit" not in labels


def test_every_document_gets_a_row(spark, tmp_path):
    rows = [
        (1, "Released under the MIT License. Under the MIT license, again.", "x"), (2, None, None), (3, "", "x"), (None, "½ cc-by-nc 4.0", "x"), (3, "", "x"),
        (5, "Licensed under the Apache License, Version 2.0. " + "é word " * 300_000 + "GNU General Public License, version 3", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    assert find_licenses(docs, STATEMENTS, "found").columns == ["doc_id", "text", "licenses", "found"]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r[0], *r[1:-1]) for r in document_licenses(spark, str(tmp_path)).collect()}
    assert got == {
        (1, 10, 2, 1, 5, "mit", "mit"), (2, 0, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""), (None, 6, 1, 1, 1, "cc-by-nc", "cc-by-nc"),
        (5, 8 + 600_000 + 6, 1, 3, 3, "apache-2", "apache-2,gpl-3"),
    }
    assert document_licenses(spark, str(tmp_path)).count() == len(rows)


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string"), STATEMENTS).count() == 0


def test_statements_equal_a_plain_search(spark, sf001):
    import re

    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    wanted = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for label, phrase in STATEMENTS for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        wanted[doc_id] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    got = {r["doc_id"]: tuple(r)[1:6] for r in document_licenses(spark, sf001).collect()}
    assert got == wanted and any(w[1] for w in wanted.values())
