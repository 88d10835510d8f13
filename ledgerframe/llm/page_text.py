"""Main text of web pages by boosted trees over DOM nodes.

A page becomes a tree of block elements with its text runs as leaves.  Boosted
trees give each node the probability that it holds main text, from text and link
density of its subtree, attribute tokens, depth, and figures of its siblings.
Then the most likely labelling is chosen in which no node is main text below one
that is not: a dropped menu cannot contain a kept paragraph.

The model learns from pages composed here.  Their layouts are ``MAIN_LAYOUTS``
and ``OTHER_LAYOUTS``, their words come from a sample of the given pages, and so
every node's label is known.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.boosting import BoostedTrees
from ledgerframe.llm.workspace import table

#: Pages whose words the composed pages use, at most about so many; and the number of those composed.
SAMPLE_PAGES = 300
COMPOSED_PAGES = 900

# Tags end as HTML says: quotes count only where an attribute's value begins, and a tag that the
# page does not close reaches to its end.  No part is ever read twice, so time grows with the page.
_VALUE = r"\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+"
_TOKEN = re.compile(
    rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:{_VALUE})?+)?+)*+)(?:>|\Z)"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*+(?:>|\Z)",
    re.DOTALL,
)
#: Elements whose content is no text of the page, with the end of each.
_HIDDEN = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE) for name in "script style noscript template title textarea svg iframe object".split()}
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img input ins del kbd label mark q s samp small span strike strong sub sup time tt u var wbr td th link meta source".split())
_CHROME_TAGS = frozenset("nav header footer aside form menu dialog button select".split())
_MAIN_TAGS = frozenset("article main".split())
_CHROME_WORDS = frozenset(
    "ad ads advert advertisement banner sponsored promo sidebar side widget cookie cookies consent notice alert popup modal menu nav navbar navigation breadcrumb breadcrumbs "
    "footer foot header masthead topbar comment comments reply replies disqus share social related recommended more newsletter subscribe signup login search form pagination pager tags".split()
)
_MAIN_WORDS = frozenset("article content post entry story main text body articlebody".split())

P, SHORT, LINKS = "{p}", "{s}", "{l}"
MAIN_LAYOUTS = (
    "<article X>{m}</article>", "<article X>{m}</article>", "<main X>{m}</main>", "<main><article X>{m}</article></main>", '<div class="post-content" X>{m}</div>', '<div id="content" X>{m}</div>',
    '<section class="story-body" X>{m}</section>', '<div class="entry" itemprop="articleBody" X>{m}</div>', "<div X>{m}</div>", '<div class="wrapper"><div class="article-text" X>{m}</div></div>',
    "<article X><header><h1>{s}</h1></header>{m}</article>",
)
OTHER_LAYOUTS = (
    "<nav><ul>{l}</ul></nav>", '<div class="menu"><ul>{l}</ul></div>', "<header><p>{s}</p></header>", '<div id="header"><h1>{s}</h1><ul>{l}</ul></div>', '<div class="ad">{s}</div>',
    '<div class="ad-banner"><p>{s}</p></div>', "<aside><h3>{s}</h3><p>{p}</p></aside>", '<div class="sidebar"><p>{p}</p><ul>{l}</ul></div>', '<div class="cookie-notice"><p>{s}</p></div>',
    '<div id="consent">{s}</div>', "<form><label>{s}</label><button>{s}</button></form>", '<form class="newsletter"><p>{s}</p></form>', "<footer>&copy; {s}</footer>", "<footer><p>{p}</p></footer>",
    '<div class="footer">{p}</div>', '<section id="comments"><h2>{s}</h2><article class="comment"><p>{p}</p></article><article class="comment"><p>{s}</p></article></section>',
    '<div class="comments"><div class="comment"><p>{p}</p></div></div>', '<div class="related"><h3>{s}</h3><ul>{l}</ul></div>', '<div class="share"><ul>{l}</ul></div>', '<div class="breadcrumbs">{l}</div>',
)
BLOCK_LAYOUTS = ("<p>{p}</p>", "<p>{p}</p>", "<p>{p}</p>", "<p>{s}</p>", "<p><b>{p}<br>", "<h2>{s}</h2>", "<ul><li>{s}</li><li>{p}</li></ul>", "<blockquote>{p}</blockquote>", "<div>{p}</div>")


class Page:
    """Block elements and text runs of a page, parents before children."""

    def __init__(self, source: str | None):
        self.parents, self.tags, self.attributes = [-1], ["#page"], [""]
        self.texts: dict[int, str] = {}
        self.links: dict[int, int] = {}
        source, here, start, run, linked, in_link = source or "", 0, 0, [], 0, False
        opened: Counter[str] = Counter()

        def close_run() -> None:
            nonlocal run, linked
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                self.links[len(self.tags)], self.texts[len(self.tags)] = linked, text
                self._add(here, "#text", "")
            run, linked = [], 0

        def leave(name: str, within: tuple[str, ...] = ()) -> int:
            """The element around the innermost open ``name``, which closes with all that it holds."""
            node, left = here, []
            while opened[name] and node > 0:
                if self.tags[node] != name and self.tags[node] in within:
                    return here
                left.append(self.tags[node])
                node = self.parents[node]
                if left[-1] == name:
                    opened.subtract(left)
                    return node
            return here

        while token := _TOKEN.search(source, start):
            if token.start() > start:
                run.append(source[start : token.start()])
                linked += in_link * (token.start() - start)
            start = token.end()
            closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
            if tag in _HIDDEN:
                if not closing and not (tag == "svg" and attributes.endswith("/")):
                    end = _HIDDEN[tag].search(source, start)
                    start = end.end() if end else len(source)
                continue
            if tag == "a":
                in_link = not closing
            if tag in ("br", "td", "th"):
                run.append(" ")
            if not tag or tag in _INLINE or tag == "br":
                continue
            close_run()
            if closing:
                here = leave(tag)
                continue
            if tag in ("p", "li", "dt", "dd", "tr", "option"):
                here = leave(tag, ("ul", "ol", "dl", "table", "div", "section", "article", "select"))
            elif here and self.tags[here] == "p":
                here = leave("p")  # a paragraph ends where another block starts
            if tag != "hr":
                here = self._add(here, tag, attributes)
                opened[tag] += 1
        run.append(source[start:])
        close_run()

    def _add(self, parent: int, tag: str, attributes: str) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.attributes.append(attributes)
        return len(self.tags) - 1

    def features(self) -> np.ndarray:
        n, parents = len(self.tags), self.parents
        chars, links, marks, nodes = (np.zeros(n) for _ in range(4))
        before, total = np.zeros(n), 0
        own, depth = np.zeros((n, 4)), np.zeros(n)
        above = np.zeros((n, 4))
        for k, tag in enumerate(self.tags):
            before[k], nodes[k] = total, 1
            if tag == "#text":
                text = self.texts[k]
                chars[k], links[k], marks[k] = len(text), min(self.links[k], len(text)), sum(map(text.count, ".,;"))
                total += len(text)
            elif k:
                words = set(_PART.findall(" ".join(_NAMES.findall(self.attributes[k])).lower())) if self.attributes[k] else ()
                own[k] = (tag in _CHROME_TAGS, tag in _MAIN_TAGS, len(_CHROME_WORDS.intersection(words)), len(_MAIN_WORDS.intersection(words)))
            if k:
                depth[k] = depth[parents[k]] + 1
                above[k] = above[parents[k]] + own[parents[k]]
        for k in range(n - 1, 0, -1):
            for figure in (chars, links, marks, nodes):
                figure[parents[k]] += figure[k]
        parent = np.maximum(parents, 0)
        siblings = np.bincount(parent[1:], minlength=n)[parent]
        place = np.zeros(n)
        seen = np.zeros(n)
        for k in range(1, n):
            place[k] = seen[parents[k]]
            seen[parents[k]] += 1
        size = np.maximum(chars, 1)
        kind = [[t == "#text", t in ("h1", "h2", "h3", "h4", "h5", "h6"), t == "p", t in ("li", "ul", "ol")] for t in self.tags]
        return np.column_stack([
            np.log1p(chars), links / size, chars / max(total, 1), np.log1p(chars / nodes), 100 * marks / size, depth, place / np.maximum(siblings, 1), np.log1p(siblings),
            np.log1p(chars[parent] / np.maximum(siblings, 1)), before / max(total, 1), own, above, kind,
        ])

    def main_text(self, probabilities: np.ndarray) -> str:
        """Text runs of the most likely labelling in which every ancestor of a main node is one too."""
        p = np.clip(probabilities, 1e-6, 1 - 1e-6)
        kept, dropped = np.log(p), np.log(1 - p)
        kept[0], dropped[0] = 0, 0
        better = np.zeros(len(p), bool)
        for k in range(len(p) - 1, 0, -1):
            better[k] = kept[k] > dropped[k]
            kept[self.parents[k]] += max(kept[k], dropped[k])
            dropped[self.parents[k]] += dropped[k]
        better[0] = True
        for k in range(1, len(p)):
            better[k] &= better[self.parents[k]]
        return "\n\n".join(text for k, text in self.texts.items() if better[k])

    def labels(self) -> np.ndarray:
        """For composed pages: 1 for nodes marked X, those in them but not in ones marked O, and all their ancestors."""
        inside = np.zeros(len(self.tags), bool)
        for k in range(1, len(self.tags)):
            marks = self.attributes[k].split()
            inside[k] = ("X" in marks or inside[self.parents[k]]) and "O" not in marks
        for k in range(len(self.tags) - 1, 0, -1):
            inside[self.parents[k]] |= inside[k]
        return inside.astype(float)


def compose_page(words: list[str], rng: np.random.Generator) -> str:
    """A page of random layout whose text is taken from ``words``."""
    def some(low: int, high: int) -> str:
        first = int(rng.integers(0, len(words)))
        return html.escape(" ".join(words[first : first + int(rng.integers(low, high))]) or words[0])

    def fill(layout: str) -> str:
        links = lambda: "".join(f'<li><a href="/">{some(1, 3)}</a></li>' for _ in range(int(rng.integers(2, 9))))
        for mark, make in ((LINKS, links), (SHORT, lambda: some(1, 14)), (P, lambda: some(8, int(rng.choice([25, 120, 500]))))):
            while mark in layout:
                layout = layout.replace(mark, make().replace("{", "(").replace("}", ")"), 1)
        return layout

    pick = lambda layouts: layouts[int(rng.integers(0, len(layouts)))]
    blocks = [fill(pick(BLOCK_LAYOUTS)) for _ in range(int(rng.choice([0, 1, 1, 2, 4, 8, 16])))]
    if rng.random() < 0.7 or not blocks:
        blocks.insert(0, fill("<h1>{s}</h1>"))
    if rng.random() < 0.3:
        blocks.insert(int(rng.integers(0, len(blocks) + 1)), fill(re.sub(r"^<(\w+)", r"<\1 O ", pick(OTHER_LAYOUTS[4:14]))))
    main = fill(pick(MAIN_LAYOUTS).replace("{m}", "\x00")).replace("\x00", "".join(blocks))
    others = [fill(pick(OTHER_LAYOUTS)) for _ in range(int(rng.integers(1, 7)))]
    cut = int(rng.integers(0, len(others) + 1))
    return "<html><head><title>" + some(1, 9) + "</title></head><body>" + "".join([*others[:cut], main, *others[cut:]]) + "</body></html>"


def learn_pages(pages: DataFrame, sample: int = SAMPLE_PAGES, composed: int = COMPOSED_PAGES) -> BoostedTrees:
    """Fit on ``composed`` pages with words of about ``sample`` of the given ones (column html)."""
    known = pages.where(F.length("html") > 0)
    share = sample / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("page_id", "html"), F.lit(1 << 30)) < share * (1 << 30)).select("html")
    words = [w for r in drawn.collect() for text in Page(r["html"]).texts.values() for w in text.split()] or ["text"]
    rng = np.random.default_rng(7)
    made = [Page(compose_page(words, rng)) for _ in range(composed)]
    return BoostedTrees(np.concatenate([p.features()[1:] for p in made]), np.concatenate([p.labels()[1:] for p in made]))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line.  Null and empty pages, and
    those without main text, give an empty text.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                some = batch.slice(first, 200)
                parsed = [Page(x.as_py()) for x in some["html"]]
                features = [p.features() for p in parsed]
                chances = np.split(model.probabilities(np.concatenate(features)), np.cumsum([len(x) for x in features])[:-1])
                texts = [p.main_text(c) for p, c in zip(parsed, chances, strict=True)]
                yield pa.record_batch([some["page_id"], some["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(compute, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, sf_dir, "pages")
    return extract_main_text(pages, learn_pages(pages))
