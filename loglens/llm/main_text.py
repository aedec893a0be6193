"""Main text of web pages by site style trees.

The pages of one host share a layout.  Merging their element trees gives the host's style
tree, whose nodes are told apart by tag, class and id.  The entropy of a block in its node is
high for menus, notices and sign-up lines, which return on most pages, and low for what
belongs to one page.  Blocks of low importance are removed, also from within articles.

Presentation counts as well as content, as a host may have a single page.  Navigation,
footers and the like have no importance, and text that is marked as an article has more than
other text.  Class, id and role are evidence only: a branch that they call a sidebar or an
advert is kept if it holds the article, and what they call a header inside an article is part
of it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored
from loglens.llm.url_filter import host_of

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|"                                  # comments, declarations
                   r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|"  # tags; a quote after = hides >
                   r"</?[a-zA-Z][^<>]*\Z|"                                                # a tag cut off at the end
                   r"([^<]+|<)", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is not text of the page, read as raw text up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on within a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that frame the page rather than carry its text.
FRAME = {"nav", "footer", "aside", "button", "select", "head", "menu", "dialog"}
# Words in class, id or role for text that is not the author's, wherever it stands.
FOREIGN = {"ad", "ads", "advert", "advertisement", "comment", "comments", "consent", "cookie", "cookies", "newsletter",
           "popup", "promo", "sponsored", "subscribe"}
# Words for a place on the page, which may also be a place in the article.
PLACES = {"banner", "breadcrumb", "breadcrumbs", "footer", "header", "menu", "modal", "nav", "navbar", "navigation",
          "notice", "related", "share", "sharing", "sidebar", "social", "toolbar", "widget"}
# Words that make a name tell a state ("has-sidebar", "comments-open") instead of a function.
STATES = {"has", "no", "with", "without", "is", "open", "closed", "enabled", "disabled", "free"}
ARTICLE = {"article", "main"}

# Share of a page's text that must be left for its host to judge it, and of a host's pages that
# show a block which no article has.
LEAST_LEFT = 0.2
MOST_PAGES = 0.9

BLOCKS = "array<struct<path:string,text:string,article:boolean>>"


class Branch(NamedTuple):
    """An open element with what it inherits from those above it."""

    tag: str = ""
    path: str = ""
    framed: bool = False
    article: bool = False
    doubts: tuple[int, ...] = ()      # numbers of the doubtful branches around it


class Doubt(NamedTuple):
    """Why a branch may not be part of the main text."""

    foreign: bool
    place: bool
    in_article: bool


def _named(attributes: str) -> tuple[str, set[str]]:
    """Class, id and role without numbers, and the functions they name."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split()
    parts = [set(re.split(r"[^a-z]+", name)) for name in names]
    return (".".join(re.sub(r"\d+", "", name) for name in names),
            set().union(*(p for p in parts if STATES.isdisjoint(p))) & (FOREIGN | PLACES))


def _dropped(doubts: list[Doubt], blocks: list[tuple[Branch, str, int]], articles: list[Branch],
             titles: list[Branch]) -> set[int]:
    """Numbers of the doubtful branches that are not main text.

    A branch with the page's article, or with its title, stays.  So does
    one with most of the text around it, unless it is foreign.  Places in an article belong
    to it unless they are mostly links.
    """
    held = set()
    for marks in (articles or titles, [b for b in titles if b.article]):
        held.update(min(marks, key=lambda b: len(b.doubts), default=Branch()).doubts)
    sizes, linked = [0] * len(doubts), [0] * len(doubts)
    around = {False: 0, True: 0}
    for branch, text, links in blocks:
        around[False] += len(text)
        around[True] += len(text) * branch.article
        for i in branch.doubts:
            sizes[i] += len(text)
            linked[i] += links
    return {i for i, doubt in enumerate(doubts) if i not in held and (
        doubt.foreign or (2 * linked[i] > sizes[i] if doubt.place and doubt.in_article
                          else 2 * sizes[i] <= around[doubt.in_article]))}


def blocks_of(page: str | None) -> list[dict]:
    """Blocks of text in page order that may be main text, each with its place in the style
    tree and whether it lies in an article.

    White space inside a block is one space.  A tag closes what it ends and everything left
    open inside; end tags without a start are ignored, and a paragraph ends the one before.
    Where articles hold most of the text, the page consists of them.
    """
    page = page or ""
    open_ = [Branch()]
    doubts: list[Doubt] = []
    articles, titles = [], []
    blocks, texts, links, at = [], [], 0, 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(texts)).split())
        if text and not open_[-1].framed:
            blocks.append((open_[-1], text, min(links, len(text))))
        texts.clear()
        links = 0

    while at < len(page):
        found = TOKEN.match(page, at)
        at = found.end()
        closing, tag, attributes, text = found.groups()
        if text:
            texts.append(text)
            if any(b.tag == "a" for b in open_[-3:]):
                links += len(text)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            texts.append(" ")
        elif tag not in INLINE:
            end_block()
        if closing:
            depth = next((i for i in reversed(range(len(open_))) if open_[i].tag == tag), None)
            if depth is not None and (tag not in INLINE or all(b.tag in INLINE for b in open_[depth:])):
                del open_[depth:]
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            above = open_[-1]
            if tag in INLINE and not attributes:
                open_.append(above._replace(tag=tag))
                continue
            if tag not in INLINE:
                while open_[-1].tag in INLINE:
                    open_.pop()
                if open_[-1].tag == tag in ("p", "li", "option", "dt", "dd", "tr", "td"):
                    open_.pop()
                above = open_[-1]
            label, named = _named(attributes) if attributes else ("", set())
            around = above.doubts
            if (named or tag == "form") and tag not in ("html", "body", "main") and tag not in INLINE:
                foreign = not FOREIGN.isdisjoint(named)
                doubts.append(Doubt(foreign, tag != "form" and not foreign, above.article))
                around += (len(doubts) - 1,)
            article = above.article or tag in ARTICLE
            path = above.path if tag in INLINE else f"{above.path}/{tag}.{label}" if label else f"{above.path}/{tag}"
            framed = above.framed or tag in FRAME or (tag == "header" and not article)
            open_.append(Branch(tag, path, framed, article, around))
            if not framed and FOREIGN.isdisjoint(named):
                if tag in ARTICLE and not above.article:
                    articles.append(open_[-1])
                elif tag == "h1":
                    titles.append(open_[-1])
    end_block()
    dropped = _dropped(doubts, blocks, articles, titles) if doubts else set()
    kept = [(b, text) for b, text, _ in blocks if dropped.isdisjoint(b.doubts)]
    if 2 * sum(len(text) for b, text in kept if b.article) > sum(len(text) for _, text in kept):
        kept = [(b, text) for b, text in kept if b.article]
    return [{"path": b.path, "text": text, "article": b.article} for b, text in kept]


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
            least_importance: float = 0.4, article_bonus: float = 0.3) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` (blocks joined by a line
    break, empty if there are none) and ``n_chars``.

    The importance of a block is one minus its entropy over the host's pages,
    ``log(pages with the block) / log(pages)``, and ``article_bonus`` more in an article.
    Pages with the same blocks count once, so copies of an article do not make it look like a
    menu.  Where little of a page would be left, it is an edited copy of others: then only blocks
    of hardly any importance go, or none if even that leaves little.
    A null page is empty; pages without a URL form a host of their own.
    """
    @F.pandas_udf(BLOCKS)
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([blocks_of(page) for page in batch])

    host = F.coalesce(host_of(F.col(url_column)), F.lit(""))
    blocks = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host.alias("host"),
                          parsed(F.col(html_column)).alias("blocks")).select(
        "page_id", "url", "host", F.transform("blocks", lambda b: F.struct(
            F.xxhash64(b["path"], b["text"]).alias("node"), b["article"].alias("article"),
            b["text"].alias("text"))).alias("blocks"))
    # Only hashes are stored and dealt out by host here; pages are parsed again for their text.
    nodes = stored(blocks.select("host", F.array_distinct(F.transform("blocks", lambda b: F.struct(
        b["node"].alias("node"), b["article"].alias("article")))).alias("nodes"))
        .withColumn("page", F.xxhash64("nodes")).dropDuplicates(["host", "page"]), "page-nodes")
    sizes = nodes.groupBy("host").agg(F.count("*").alias("pages")).where("pages > 1")
    shown = (nodes.select("host", F.explode("nodes").alias("at")).groupBy("host", "at.node", "at.article")
             .agg(F.count("*").alias("shown")).where(F.col("shown") > F.when(F.col("article"), 2).otherwise(1)))
    importance = 1 - F.log("shown") / F.log("pages") + F.when(F.col("article"), article_bonus).otherwise(0.0)
    # Stored first, so that the join may split a large host over tasks.
    removed = stored(shown.join(sizes, "host").where(importance < least_importance)
                     .groupBy("host").agg(F.collect_set("node").alias("removed"),
                                          F.collect_set(F.when(F.col("shown") > F.col("pages") * MOST_PAGES, F.col("node")))
                                          .alias("everywhere")), "page-removed")

    def without(nodes: str) -> Column:
        return F.filter("blocks", lambda b: ~F.coalesce(F.array_contains(nodes, b["node"]), F.lit(False)))

    def enough(some: Column) -> Column:
        size = lambda x: F.aggregate(x, F.lit(0), lambda n, b: n + F.length(b["text"]))
        return size(some) >= LEAST_LEFT * size(F.col("blocks"))

    kept = (F.when(F.col("removed").isNull() | enough(without("removed")), without("removed"))
            .when(enough(without("everywhere")), without("everywhere")).otherwise(F.col("blocks")))
    return (blocks.join(removed, "host", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
