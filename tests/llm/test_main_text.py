"""Main text of pages made up for these tests, and of pages that a template wraps."""

import html
import random
import time

from pyspark.sql import functions as F

from tillstar.llm.main_text import main_text, main_text_of, page_texts

BEFORE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Home</a><p>A place for news</p></header>
<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two things</a></li></ul></nav>
<div class="cookie-notice">We use cookies to show you what you may like. <button>Fine</button></div>
<div class="ad">Buy one now and get another one for free.</div>"""
AFTER = """<section id="comments"><article><p>I read this with joy, and so should everyone else who is here.</p></article></section>
<aside><p>Most read of the week</p></aside><form><label>Search</label><input></form><footer>All rights reserved</footer></body></html>"""


def test_article_without_its_surroundings():
    body = "<h1>The <i>ti</i>tle</h1><p><b>First &amp; foremost\n  a line.<br><p>Short.<ul><li>One<li>Two</ul>"
    want = "The title\nFirst & foremost a line.\nShort.\nOne\nTwo"
    for wrap in ("<article>{}</article>", "<main>{}</main>", '<div class="post-entry">{}</div>'):
        assert main_text_of(BEFORE + wrap.format(body) + AFTER) == want


def test_page_without_marked_parts():
    menu = "".join(f'<p><a href="/{i}">Topic {i}</a></p>' for i in range(6))
    text = [" ".join(["word"] * n) for n in (7, 60, 3, 45)]
    assert main_text_of(menu + "".join(f"<p>{t}</p>" for t in text) + menu) == "\n".join(text)


def test_random_articles_come_back_whole():
    random.seed(3)
    for _ in range(200):
        paragraphs = [" ".join(random.choice(["fish", "a&b", "x<y", "é", "ü,"]) for _ in range(random.choice([1, 4, 90])))
                      for _ in range(random.randrange(1, 9))]
        page = BEFORE + "<article>" + "".join(f"<p>{html.escape(p)}</p>" for p in paragraphs) + "</article>" + AFTER
        assert main_text_of(page) == "\n".join(paragraphs)


def test_odd_pages():
    assert main_text_of(None) == main_text_of("") == main_text_of("<p> &nbsp; </p>") == ""
    assert main_text_of("no markup at all") == "no markup at all"
    assert main_text_of("<article><p>cut in an entity &am") == "cut in an entity &am"
    assert main_text_of("<article><p>cut in a tag <a hre") == "cut in a tag"
    start = time.time()
    for part in ("<a ", '<p title="', "<button>", "<!--", "<", "<div>"):
        main_text_of(part * 50_000 + "</p>" * 20_000)
    assert time.time() - start < 20
    assert main_text_of("<article><p>" + "long " * 300_000) == ("long " * 300_000).strip()


def test_column_keeps_rows_and_clashing_names(spark):
    pages = spark.createDataFrame([(1, "<p>a b</p>", "x"), (1, None, "y"), (None, "<p>a b</p>", None)],
                                  "page_id long, html string, text string")
    got = pages.select("page_id", "text", main_text("html").alias("main")).collect()
    assert sorted((r["main"], str(r["text"])) for r in got) == [("", "y"), ("a b", "None"), ("a b", "x")]
    assert pages.limit(0).select(main_text("html")).count() == 0


def test_every_page_has_a_row(spark, odd_dir):
    out = page_texts(spark, odd_dir)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    assert out.count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert out.where(F.col("text").isNull() | (F.char_length("text") != F.col("n_chars"))).isEmpty()
