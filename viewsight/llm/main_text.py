"""The main text of web pages: the contiguous region of the best score.

A page is read as a sequence of words and tags. Words score above zero, words in links and
tags below, and one linear scan finds the region with the highest sum. The weights are
log-odds counted on pages that label themselves: those with an ``article`` element, whose
content is known. Where a page has such an element, words within score higher and words
outside lower. Elements that are never main text (menus, forms, notices, comments and
the like, told by tag, class, id or role) count for nothing and are left out.

Defined results: NULL and empty pages, and pages without words of that kind, give an empty
text. Unclosed comments and scripts end with the page, and a notice or menu that is never
closed ends before the article. Pages of any length are read whole. Repeated rows stay, and
other columns are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Pages that the weights are fitted on, at most.
FIT_PAGES = 2000

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object|head|title|math|canvas|video|audio)\b.*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER = frozenset("nav footer aside form button dialog menu fieldset label".split())
#: Words in class, id and role names of elements that are never main text ...
NEVER_NAMED = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "recommendations comment comments reply replies respond disqus discussion pagination pager widget toolbar copyright contentinfo complementary search".split()
)
COMMENTS = frozenset("comment comments reply replies".split())
#: ... and of those that are not unless they lie in the article.
OUTSIDE_NAMED = frozenset("header masthead notice notices alert alerts message side rail topbar meta tags disclaimer teaser teasers".split())
#: ... if these are the only other words: "comment-list" is left out and "social-life" is not.
BESIDE_NAMES = frozenset(
    "site page main top bottom left right upper lower primary secondary global user reader readers visitor web my the and of by for "
    "box bar block section area container wrapper wrap inner outer content panel pane column col row grid region zone slot unit holder module "
    "list lists item items link links button buttons icon icons tools post posts article articles story stories news text title label count "
    "more other latest popular trending all entry card cards group body thread form field input logo image fixed sticky mobile desktop js wp".split()
)
#: How much more likely main text is inside an article that the page declares, as log-odds.
DECLARED = 3.0
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Item:
    """A run of text or a tag: what it is called for scoring, and its words' count."""

    name: str
    words: int
    text: str
    in_article: bool


def says(names: list[str], listed: frozenset[str]) -> bool:
    """Does one of the names consist of listed words, perhaps with such as mean nothing else?"""
    for name in " ".join(names).replace('"', " ").replace("'", " ").split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & listed and words <= listed | NEVER_NAMED | OUTSIDE_NAMED | BESIDE_NAMES:
            return True
    return False


def closed_tags(pieces: list[re.Match]) -> set[int]:
    """Places of the opening tags that have a closing tag of their own."""
    open_: dict[str, list[int]] = {}
    closed = set()
    for at, m in enumerate(pieces):
        name = (m[3] or "").lower()
        if name and not m[2]:
            open_.setdefault(name, []).append(at)
        elif name and open_.get(name):
            closed.add(open_[name].pop())
    return closed


def read_page(page: str) -> list[Item]:
    items: list[Item] = []
    open_, left_out, article, link = [], 0, 0, 0
    at = 0
    pieces = list(PIECE.finditer(page))
    closed = closed_tags(pieces)

    def text(part: str) -> None:
        if part and not left_out:
            part = html.unescape(part)
            items.append(Item("link" if link else "word", len(part.split()), part, article > 0))

    for place, m in enumerate(pieces):
        text(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            places = [i for i, (tag, *_) in enumerate(open_) if tag == name]
            if places:  # whatever is still open inside ends with it
                for tag, out, _ in open_[places[-1] :]:
                    left_out -= out
                    article -= tag in ("article", "main")
                    link -= tag == "a"
                del open_[places[-1] :]
        elif name not in VOID and not m[4].endswith("/"):
            if name in ("article", "main") and not article and left_out:
                # What was left out and is never closed has ended; a related story's sidebar has not.
                open_ = [(tag, out * ended, ended) for tag, out, ended in open_ if ended or tag != "a"]
                left_out, link = sum(out for _, out, _ in open_), sum(tag == "a" for tag, *_ in open_)
            named = NAMES.findall(m[4]) if m[4] else []
            out = name in NEVER or says(named, NEVER_NAMED) or bool(m[4] and HIDDEN.search(m[4])) or (not article and (name == "header" or says(named, OUTSIDE_NAMED)))
            # A reader's comment may be an article, too.
            out = out and (name not in ("html", "body", "article", "main") or (name == "article" and says(named, COMMENTS)))
            open_.append((name, int(out), int(place in closed)))
            left_out += out
            article += name in ("article", "main")
            link += name == "a"
        if not left_out:
            items.append(Item(name, 0, "", article > 0))
    text(page[at:])
    return items


def region(items: list[Item], weights: Mapping[str, float]) -> tuple[int, int]:
    """Begin and end of the contiguous items with the highest sum, in whole blocks."""
    told = any(i.in_article for i in items)
    best, span, total, begin = 0.0, (0, 0), 0.0, 0
    for at, item in enumerate(items):
        if item.words:
            score = item.words * (weights[item.name] + (DECLARED if item.in_article else -DECLARED if told else 0.0))
        else:
            score = 0.0 if item.name in ("word", "link") else weights.get(item.name, weights["tag"])
        if total <= 0:
            total, begin = 0.0, at
        total += score
        if total > best:
            best, span = total, (begin, at + 1)
    begin, end = span
    while 0 < begin < end and items[begin - 1].name not in BLOCKS:
        begin -= 1
    while begin < end < len(items) and items[end].name not in BLOCKS:
        end += 1
    return begin, end


def main_text(page: str | None, weights: Mapping[str, float]) -> str:
    items = read_page(page or "")
    begin, end = region(items, weights)
    blocks, block = [], []
    for item in items[begin:end]:
        if item.name in BLOCKS:
            blocks.append("".join(block))
            block = []
        else:
            block.append(" " if item.name == "br" else item.text)
    blocks.append("".join(block))
    return "\n\n".join(b for b in (" ".join(x.split()) for x in blocks) if b)


def fit_weights(pages: DataFrame, html_column: str = "html", id_column: str = "page_id") -> dict[str, float]:
    """Scores of words, links and tags from pages with an ``article`` element.

    A word is worth at least 0.2 and a tag at most nothing; a tag costs more the more often
    it lies outside the article. Counts start from a few typical ones, so that missing
    labels leave sound weights.
    """
    labelled = pages.where(F.col(html_column).contains("<article"))
    first = labelled.select(id_column).where(F.col(id_column).isNotNull()).orderBy(id_column).limit(FIT_PAGES).collect()
    sample = labelled.where(F.col(id_column).isin([r[0] for r in first])).select(id_column, html_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch.column(html_column).to_pylist():
                for item in read_page(page):
                    found[item.name, item.in_article] += item.words if item.name in ("word", "link") else 1
        rows = [(*k, n) for k, n in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.bool_(), pa.int64()))], ["name", "inside", "n"])

    rows = sample.mapInArrow(count, "name string, inside boolean, n bigint").groupBy("name", "inside").agg(F.sum("n").alias("n")).collect()
    seen = Counter({(r["name"], r["inside"]): r["n"] for r in rows})
    odds = lambda name, inside, outside: math.log((seen[name, True] + inside) / (seen[name, False] + outside))
    tags = {name for name, _ in seen} - {"word", "link"}
    return {
        "word": min(2.0, max(0.2, odds("word", 100, 30))),
        "link": min(0.1, max(-2.0, odds("link", 5, 20))),
        "tag": -0.5,
        **{tag: min(0.0, max(-4.0, odds(tag, 5, 5))) for tag in tags},
    }


def main_text_of(page: Column, weights: Mapping[str, float]) -> Column:
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p, weights) for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(run, StringType())(page)


def main_texts(pages: DataFrame, html_column: str = "html", id_column: str = "page_id") -> DataFrame:
    """(page_id, url, text) of every page."""
    weights = fit_weights(pages, html_column, id_column)
    return pages.select(F.col(id_column).alias("page_id"), "url", main_text_of(F.col(html_column), weights).alias("text"))


def main_texts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table, and its length."""
    found = main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
