import random
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerframe.llm.language import identify_languages, learn_languages
from ledgerframe.llm.nearest import top_matches
from ledgerframe.llm.page_text import Page, extract_main_text, learn_pages
from ledgerframe.llm.quality import learn_quality, score_quality

SYLLABLES = {"xx": ["ba", "lo", "mi", "tu"], "yy": ["sch", "err", "ung", "keit"], "zz": ["ção", "nho", "que", "ões"]}


def _text(rng, kind, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[kind]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(documents):
    rng = random.Random(2)
    rows = [(i, _text(rng, "xyz"[i % 3] * 2), "xyz"[i % 3] * 2) for i in range(300)]
    docs = documents([*rows, (900, None, "xx"), (901, "12 34 ½ ² ① !", None), (902, "", "yy"), (None, _text(rng, "xx"), "xx")], "doc_id long, text string, lang string")
    model = learn_languages(docs, F.col("doc_id") % 2 == 0)
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, None)] == ["und", "und", "und", "xx"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in identify_languages(docs, learn_languages(docs.where("false"), F.lit(True))).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, documents):
    rng = random.Random(4)
    rows = [(i, _text(rng, "xx") if i % 4 else " ".join(w + "###" for w in _text(rng, "xx").upper().split())) for i in range(800)]
    docs = documents([*((i, t, 1.0) for i, t in rows), (None, None, None), (999, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 800, 3)], "doc_id long, quality int, toxic int")
    model = learn_quality(docs, labels, F.col("doc_id") % 5 != 0)
    found = {r["doc_id"]: r["good"] for r in score_quality(docs, model, "good").collect()}
    right = [(found[i] >= 0.3) == (i % 4 > 0) for i in range(0, 800, 5)]
    assert np.mean(right) > 0.97 and len(found) == 802
    assert {r["good"] for r in score_quality(docs, learn_quality(docs, labels.where("false"), F.lit(True)), "good").collect()} == {0.5}


def test_top_matches_equal_all_products(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.integers(-9, 10, (900, 6)), np.ones((300, 6), int)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 6), (5000, None), (5001, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    data = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>")
    found = top_matches(data, data.where("vec_id % 50 = 0"), 7).collect()
    wanted = set()
    for q in range(0, 1200, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        wanted |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert top_matches(data.where("false"), data.where("false"), 7).count() == 0


def test_main_text_of_unseen_layouts(spark):
    rng = random.Random(8)
    body = [_text(rng, "xx", 40) + "." for _ in range(3)]
    article = f"<h1>{body[0][:30]}</h1><p>{body[0]}<br>&amp; more<p>{body[1]}<div class='advert'>Buy this</div><p>{body[2]}"
    wanted = "\n\n".join([body[0][:30].strip(), body[0] + " & more", body[1], body[2]])
    chrome = "<script>var t='</p>';</script><nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav>"
    pages = [
        f"<html><title>t</title><body>{chrome}<article>{article}</article><footer>(c) me</footer></body></html>",
        f"<body>{chrome}<main>{article}</main><section id=comments><article class=comment><p>Nice text, thanks.</p></article></section>",
        None, "", "<nav><a href=/>Home</a></nav>", "<div", "<!-- only",
    ]
    docs = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    found = [r["text"] for r in extract_main_text(docs, learn_pages(docs)).orderBy("page_id").collect()]
    assert found[:5] == [wanted, wanted, "", "", ""] and len(found) == 7


def test_blocks_and_white_space():
    page = Page("<p>a&nbsp;&lt;b&gt;  <b>c</b>d\n e<br>f</p>g<ul><li>h<li>i</ul>")
    assert list(page.texts.values()) == ["a <b> cd e f", "g", "h", "i"]


def test_text_after_an_empty_drawing_stays():
    page = Page('<p>a <svg class="i" href="/x>y"/>b</p><svg/><p>c<svg><path d="M0"/><text>no</text></svg></p><svg-icon name="x"></svg-icon><p>d</p>')
    assert list(page.texts.values()) == ["a b", "c", "d"]


def test_tags_end_where_html_says():
    def texts(source):
        return list(Page(source).texts.values())

    assert texts('<p title="5"">one</p>') == ["one"]
    assert texts("<p data-x=it's>one</p><p>two's</p>") == ["one", "two's"]
    assert texts('a < b <3<script src="</script>">no</script >c<!-->d<!-- e --!>f') == ["a < b <3cdf"]
    assert texts('one<p class="two') == ["one"]
    started = time.process_time()
    for part in ("<a ", "</script ", '<a b="', "<!a", "<script ", "<!--"):
        texts(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 6
