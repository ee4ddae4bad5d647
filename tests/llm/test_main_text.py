"""Main texts of pages made up for the test, and of stored pages that label themselves."""

import html
import re

from viewsight.llm.main_text import fit_weights, main_text, main_texts

WORDS = "The council met on Tuesday to discuss the new bridge over the river and its cost to the town"
PAGES = {
    f"<html><body><div class='site-header'>Daily News</div><ul><li><a href=/a>Home</a><li><a href=/b>World</a></ul>"
    f"<div id=content><h1>New   bridge</h1><p>{WORDS}.<p>{WORDS}&nbsp;&amp; more<br>after a break.<div class='ad'>Buy now!</div>"
    f"<p>{WORDS} <a href=/x>with a link</a> inside.</div><div class=comments><p>{WORDS}, says a reader</div><footer>Imprint</footer>": [
        "New bridge", f"{WORDS}.", f"{WORDS} & more after a break.", f"{WORDS} with a link inside."],
    f"<div class=cookie-notice>We use cookies<article><header><h1>Title</h1></header><p>Short.</p><p>{WORDS}</p><aside>{WORDS}</aside><p>End.</p></article><p>Other text</p>": [
        "Title", "Short.", WORDS, "End."],
    f"<body><main><article class=post><h1>Bridge</h1><p>{WORDS}</p></article><div class='comments'><article class='comment'><p>{WORDS}, I think.</p></article></div></main>": ["Bridge", WORDS],
    f"<aside class='related'><article><h2>Other story</h2><p>{WORDS}</p></article></aside><article><p>{WORDS} again</p></article>": [f"{WORDS} again"],
    f"<article><p>{WORDS}</p><article class='comment reply'><p>{WORDS}</p></article></article>": [WORDS],
    f"<article><div class='social-life'><p>{WORDS}</p></div><div class='search-results-study'><p>{WORDS}!</p></div><div class='social-share-buttons'>Share</div></article>": [WORDS, f"{WORDS}!"],
    f"<div class='top-menu'><a href=/>Home</a></div><table><tr><td class=leftSidebar>Links</td><td><h2>Old layout</h2><p>{WORDS}</p><p>{WORDS} too</p></td></tr></table><div id=siteFooter>Imprint</div>": ["Old layout", WORDS, f"{WORDS} too"],
    "": [],
    "<nav>only a menu</nav><script>var x = '<p>no</p>'": [],
    f"plain words 1 < 2 {WORDS}": [f"plain words 1 < 2 {WORDS}"],
}


def test_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for weights in (fit_weights(pages), fit_weights(pages.where("false"))):
        for page, blocks in PAGES.items():
            assert main_text(page, weights) == "\n\n".join(blocks)
        assert main_text(None, weights) == ""


def test_other_columns_and_long_pages(spark):
    long = f"<article><p>{WORDS}</p>" + f"<p>{WORDS}.</p>" * 50_000 + "</article>"
    pages = spark.createDataFrame([(1, "u", long, "x", 2), (None, None, None, None, None)], "page_id long, url string, html string, text string, n int")
    found = main_texts(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert {r.page_id: len(r.text.split("\n\n")) for r in found.collect()} == {1: 50_001, None: 1}


def test_stored_articles(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    found = {r.page_id: r.text for r in main_texts(pages).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b))).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert found[r.page_id] == "\n\n".join(b for b in blocks if b)
    assert main_texts(pages.where("false")).count() == 0
