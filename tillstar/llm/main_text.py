"""The main text of web pages, without what surrounds it.

A page is cut into a flat run of text blocks. A decision tree tells main text from the rest
by the words of a block and of its neighbours, by how many of them are links, and by where
the page's own markup puts the block. The tree is grown from the small table PAGES.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillstar.llm.texts import bound_batches
from tillstar.sources.tables import read_table

#: Where markup puts a block: in a part that is never main text, in one that is named like
#: such a part, in a form, in none of these, or in an article.
SEALED, ASIDE, FORM, PLAIN, ARTICLE = range(5)

#: Labelled blocks, one page a line. A block is + (main text) or -, a letter for its place
#: (s, n, f, p, a in the order above), its words and, after a slash, how many are links.
PAGES = """
-s1/1 -s1/1 -s2/2 -n9 +a8 +a60 +a35 +a2 +a110 -s8
-s2/2 -s1/1 -n30 +a5 +a1 +a1 +a4 -s12/2
-s1/1 +a12 +a90/3 +a20/9 +a45 -a4/4 -a5/5 -a3/3 -s20 -s45 -s6
-n1/1 -n2/2 -n3/3 +a3 +a7/7 +a50 +a25 -n40 -n60 -n12 -s3
-s3 -s16 +a200 -s55 +a70 +a9 -f3 -f12 -s30/4
+a1
+a2/2 +a40
+a6 +a2/2 +a80 +a12
+a3/3
+a10 +a12/4 +a15 +a9/5 +a12 +a30/10 +a8 +a16/14 +a5
+a40 +a3/3 +a6 +a20 +a4/4 +a12 +a2 +a6/6 +a25/8 +a3
+a7/7 +a18 +a5/5 +a14 -a3/3 -a4/4 -a2/2 -a6/6
+a9 +a30 -a3/3 -a2/2 -a5/5 +a4 +a22 +a2/2 +a60
+a5 +a8/8 +a2 +a1/1 +a70 +a9/9 +a45 +a12/12 +a1
+a50 -a12/12 -a9/9 -a1/1 -a8/8 +a50 +a3/3 +a3
-a2/2 -a2/2 +a6 +a25 -a10/10 -a7/7 +a2 -a1/1 -a1/1
+p8 +p30 +p25 -p2/2 +p44 +p19 -p3/3 +p60 +p33 -p2/2
-p1/1 -p1/1 -p2/2 -p1/1 +p7 +p55 +p80/4 +p6 +p40 -p5/2 -p2/2 -p3/3
-p2/2 -p3/3 -p2/2 +p10 +p30 +p4 +p95 +p18/3 -p4/2 -p1/1 -p1/1
-p1/1 -p4/4 +p5 +p22 +p18 +p12 +p33 -p7/2 -p2/2
+p9 +p120 +p3 +p64
+p25 +p14
+p6
+p1
+p11
-s1/1 +p8 +p45 +p2 +p20 -s9
-s2/2 +p4 +p16 +p9 -n25 +p31 -s5
-f2 -f1 -f6 +p9 +p40 -f3 -f10 -f18
-f1/1 -f2/2 +f9 +f60 +f45/2 +f38 +f5 +f24 +f12 +f22 +f21 -f4/4 -f2/2
-n120 -n45/2 -n8 -n60 +a30 -n15 -n1
-s150 -s90/3 -s40 +p50 -s70 -s2 -s25
"""
PLACES = "snfpa"

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li listing main menu nav ol
optgroup option p plaintext pre search section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset(["hr"])
#: Elements whose content is no text of the page.
SKIPPED_TAGS = frozenset("""script style title textarea noscript iframe template svg button select object canvas
audio video datalist""".split())
SEALED_TAGS = frozenset("nav aside footer menu dialog search".split())
#: An open element of these is closed by the next one of its list, row or definition.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
SCOPES = frozenset("ul ol menu dir dl table select body".split())
#: Words in the class, id or role of an element that tell what it holds.
COMMENT_WORDS = frozenset("comment comments disqus discussion replies reply respond".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
complementary consent contentinfo cookie cookies copyright footer gdpr login masthead menu menubar modal nav navbar
navigation newsletter notice notification pager pagination popup promo promotion recommended related search share
sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)
    |(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""", re.S | re.X)
NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def place_of(tag: str, attributes: str, around: int) -> int:
    """The place of what an element holds, given that of the element itself."""
    if around == SEALED or tag in SEALED_TAGS:
        return SEALED
    words = {w.lower() for value in NAMES.findall(attributes) for w in NAME_WORD.findall(value)}
    if tag in ("body", "html"):
        return around
    if words & COMMENT_WORDS:
        return SEALED
    if tag in ("article", "main") or "main" in words and tag != "nav" and not words & ASIDE_WORDS:
        return ARTICLE
    if words & ASIDE_WORDS or (tag == "header" or "header" in words) and around != ARTICLE and not words & ARTICLE_WORDS:
        return ASIDE
    if words & ARTICLE_WORDS:
        return ARTICLE
    return FORM if tag == "form" else around


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """(text, place, words, linked words) of the blocks of a page, in order.

    White space inside a block becomes one space. Text that no element encloses, broken
    tags and missing end tags are read as browsers do.
    """
    blocks, parts, linked = [], [], 0
    open_tags: list[tuple[str, int]] = []
    open_names: Counter[str] = Counter()
    link_depth, unclosed, at = -1, set(), 0

    def place() -> int:
        return open_tags[-1][1] if open_tags else PLAIN

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split()) if parts else ""
        if text:
            words = text.count(" ") + 1
            blocks.append((text, place(), words, min(words, linked)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text.split()) if link_depth >= 0 else 0

    while tag := TAG.search(page, at):
        add(page[at:tag.start()])
        at, (closing, name, attributes) = tag.end(), tag.groups()
        name = name.lower() if name else ""
        if name == "br":
            parts.append(" ")
        elif name == "a":
            link_depth = -1 if closing else len(open_tags)
        elif name in SKIPPED_TAGS and not closing and name not in unclosed:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            if end:
                at = end.end()
            elif name in ("script", "style", "title", "textarea"):
                at = len(page)
            else:
                unclosed.add(name)
        elif name in BLOCK_TAGS:
            end_block()
            depth = None
            if not closing:
                depth = _ended_by(name, open_tags)
            elif open_names[name]:
                depth = next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name)
            if depth is not None:
                open_names.subtract(n for n, _ in open_tags[depth:])
                del open_tags[depth:]
                if link_depth > depth:
                    link_depth = -1
            if not closing and name not in VOID_TAGS:
                open_tags.append((name, place_of(name, attributes, place())))
                open_names[name] += 1
    add(page[at:])
    end_block()
    return blocks


def _ended_by(name: str, open_tags: list[tuple[str, int]]) -> int | None:
    """Index of the open element that the start of a block named ``name`` closes."""
    if open_tags and open_tags[-1][0] == "p":
        return len(open_tags) - 1
    for i in range(len(open_tags) - 1, -1, -1) if name in SIBLINGS else ():
        if open_tags[i][0] in SIBLINGS[name]:
            return i
        if open_tags[i][0] in SCOPES:
            return None
    return None


def features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Place, words and link density of each block, then the highest words and density of its neighbours."""
    place, words, linked = np.array(blocks, float).reshape(-1, 3).T
    own = np.column_stack([words, linked / np.maximum(words, 1)])
    edge = np.zeros((1, 2))
    return np.column_stack([place, own, np.maximum(np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]))])


def grow(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or a verdict.
    Each split is the one that leaves the least Gini impurity, the first of equal ones."""
    if y.all() or not y.any():
        return bool(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, threshold, low
    if best is None:  # alike blocks with both labels
        return bool(y.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow(x[low], y[low]), grow(x[~low], y[~low])


@cache
def block_tree() -> tuple:
    """The tree grown from PAGES."""
    inputs, labels = [], []
    for line in PAGES.split("\n"):
        blocks = re.findall(r"([+-])(\w)(\d+)(?:/(\d+))?", line)
        if blocks:
            inputs.append(features([(PLACES.index(p), int(w), int(n or 0)) for _, p, w, n in blocks]))
            labels += [mark == "+" for mark, *_ in blocks]
    return grow(np.vstack(inputs), np.array(labels))


def judge(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row."""
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, threshold, below, above = tree
    low, out = x[:, feature] <= threshold, np.zeros(len(x), bool)
    out[low], out[~low] = judge(below, x[low]), judge(above, x[~low])
    return out


def main_text_of(page: str | None) -> str:
    """The blocks judged as main text, one a line; '' for NULL and for pages without any."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    kept = judge(block_tree(), features([b[1:] for b in blocks]))
    return "\n".join(b[0] for b, keep in zip(blocks, kept) if keep)


@F.pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    """``main_text_of`` each page, as a column."""
    return pages.map(main_text_of, na_action=None)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, url, main text and its length in characters of every page."""
    pages = bound_batches(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
