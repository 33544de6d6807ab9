"""Main text of web pages, with the help of a style tree of each site.

Pages of one host share a layout. Merging their element trees shows, for each branch, in how
many ways its content and its arrangement vary between pages: the entropy over the site's
pages is the branch's importance. A branch that looks the same on nearly every page is
furniture, inside the article too. Where the markup states a branch's role (a menu, a footer, the
article), that settles its importance, also on sites too small to compare. Class names are weaker
evidence: an element whose name sounds like furniture still counts if it holds the page's only article.

A site's tree is kept as rows of (host, branch), built by grouped aggregation, so a host may
hold any share of the pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

MIN_PAGES = 8  # different pages of a host from which its style tree says anything
LOW_IMPORTANCE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navigation|navbar|menu|breadcrumbs?|sidebar|"
    r"header|masthead|footer|contentinfo|complementary|search|comments?|respond|replies|disqus|cookies?|consent|"
    r"gdpr|notices?|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|"
    r"widget|pagination|pager|copyright|disclaimer)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that tell what stands beside an element, such as has-sidebar.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
CLOSED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}


class Block(NamedTuple):
    """A block of text, the branch it hangs on, and the number of its article, 0 outside of any."""

    branch: str
    text: str
    article: int
    doubtful: bool  # whether the article or an element around it is named like furniture


def _sounds_like_furniture(tag: str, names: str, in_article: bool) -> bool:
    if not names or tag in ("html", "body", "main"):
        return False
    names = LAYOUT_NAMES.sub("", names)
    if in_article:  # its own header holds its title
        names = re.sub("header", "", names, flags=re.IGNORECASE)
    return bool(FURNITURE_NAMES.search(names))


def text_blocks(page: str) -> Iterator[Block]:
    """Each block outside the page's stated furniture, in page order.

    The branch names the elements that enclose the block with their classes, from the top.
    """
    stack: list[tuple[str, str]] = []  # open elements: tag and branch
    hidden, doubted = 0, 0  # depths at which furniture, and what sounds like it around articles, began
    articles, number = 0, 0  # open articles; outermost ones so far
    pieces: list[str] = []
    at = 0

    def visible() -> bool:
        return not hidden and (articles > 0 or not doubted)

    def finish() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield Block(stack[-1][1] if stack else "", text, number if articles else 0, doubted > 0)

    def close(depth: int) -> None:
        nonlocal hidden, doubted, articles
        articles -= sum(tag in ("article", "main") for tag, _ in stack[depth:])
        del stack[depth:]
        hidden = 0 if hidden > depth else hidden
        doubted = 0 if doubted > depth else doubted

    for token in _TOKEN.finditer(page):
        if visible() and token.start() > at:
            pieces.append(page[at : token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag in BLOCKS and visible():
            yield from finish()
        elif tag in ("br", "td", "th"):
            pieces.append(" ")
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif tag not in VOID and not token["attributes"].endswith("/"):
            paragraph = next((i for i, (name, _) in enumerate(stack) if name == "p"), None)
            if tag in BLOCKS and paragraph is not None:
                close(paragraph)
            elif stack and stack[-1][0] in CLOSED_BY_NEXT.get(tag, "").split():
                close(len(stack) - 1)
            names = " ".join(filter(None, (n for m in _ROLE.findall(token["attributes"]) for n in m)))
            branch = (stack[-1][1] if stack else "") + "/" + tag + (f".{names}" if names else "")
            stack.append((tag, branch))
            if not hidden and (tag in FURNITURE_TAGS or (tag == "header" and not articles)):
                hidden = len(stack)
            elif not hidden and _sounds_like_furniture(tag, names, articles > 0):
                if articles:
                    hidden = len(stack)
                else:
                    doubted = doubted or len(stack)
            if tag in ("article", "main"):
                number += not articles
                articles += 1
    if visible():
        pieces.append(page[at:])
        yield from finish()


def _code(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)


def page_nodes(page: str) -> set[tuple[int, int, int]]:
    """(branch, arrangement, content) codes of a page for its site's tree.

    A branch has one row for each text in it and one for its arrangement, the number of texts.
    The unused one of the two columns is 0.
    """
    texts: dict[str, list[str]] = {}
    for block in text_blocks(page):
        texts.setdefault(block.branch, []).append(block.text)
    nodes = set()
    for branch, found in texts.items():
        code = _code(branch)
        nodes.add((code, len(found), 0))
        nodes.update((code, 0, _code(branch, text)) for text in found)
    return nodes


def low_importance(pages: DataFrame) -> DataFrame:
    """Unimportant branches and contents of each site, from ``pages`` (host, html).

    Returns host and noise, an array of codes. A content's importance is 1 for one that a single
    page has and 0 for one on every page of its branch; a branch's is the larger of its
    contents' mean and the entropy of its arrangements. Exact copies of a page count once.
    """

    @F.pandas_udf("array<struct<branch:long,arrangement:long,content:long>>")
    def nodes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda page: list(page_nodes(page)))

    seen = cut_lineage(
        pages.select("host", F.xxhash64("html").alias("page"), nodes("html").alias("nodes"))
        .select("host", "page", F.inline("nodes"))
        .distinct()
        .groupBy("host", "branch", "arrangement", "content")
        .agg(F.count("*").alias("pages"))
    )
    n = F.col("pages")
    layout = F.col("arrangement") != 0
    branches = (
        seen.groupBy("host", "branch")
        .agg(
            F.sum(F.when(layout, n)).alias("all"),
            F.sum(F.when(layout, n * F.log(n))).alias("layouts"),
            F.sum(F.when(~layout, n * F.log(n))).alias("contents"),
            F.sum(F.when(~layout, n)).alias("content_pages"),
        )
        .where(F.col("all") >= MIN_PAGES)
    )
    spread = F.log("all")
    varied = 1 - F.col("layouts") / F.col("all") / spread
    fresh = 1 - F.col("contents") / F.col("content_pages") / spread
    dull = branches.where(F.greatest(varied, fresh) < LOW_IMPORTANCE).select("host", F.col("branch").alias("code"))
    repeated = (
        seen.where(~layout)
        .join(branches.select("host", "branch", "all"), ["host", "branch"])
        .where(1 - F.log(n) / spread < LOW_IMPORTANCE)
        .select("host", F.col("content").alias("code"))
    )
    return dull.unionAll(repeated).groupBy("host").agg(F.collect_set("code").alias("noise"))


def _article(blocks: list[Block]) -> list[Block]:
    """Blocks of a page's article: in its main element if that has any, else in all its articles.

    Articles named like furniture, or within such elements, are teasers or comments where there
    are others. Where there are none, the longest is the article.
    """
    sure = [b for b in blocks if b.article and not b.doubtful]
    if sure:
        return [b for b in sure if re.search(r"/main(?:[./]|$)", b.branch)] or sure
    lengths: dict[int, int] = {}
    for b in blocks:
        if b.article:
            lengths[b.article] = lengths.get(b.article, 0) + len(b.text)
    longest = max(lengths, key=lambda n: lengths[n], default=0)
    return [b for b in blocks if b.article == longest]


def main_text(page: str, noise: frozenset[int] = frozenset()) -> str:
    """Blocks of a page's article joined by blank lines, without its site's ``noise``.

    Without an article or main element the whole page counts. An article that is noise for the
    most part stays whole: its site repeats articles, not furniture.
    """
    blocks = _article(list(text_blocks(page)))
    fresh = [b for b in blocks if not noise or noise.isdisjoint((_code(b.branch), _code(b.branch, b.text)))]
    repeats_articles = any(b.article for b in blocks) and 2 * sum(len(b.text) for b in fresh) < sum(len(b.text) for b in blocks)
    return "\n\n".join(b.text for b in (blocks if repeats_articles else fresh))


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url and text.

    A null page is empty and gives an empty text; pages without a host form one site; repeated
    rows are kept; other columns are ignored.
    """
    sited = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    noise = cut_lineage(low_importance(sited))

    @F.pandas_udf("string")
    def text(texts: pd.Series, codes: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, frozenset(() if c is None else c)) for t, c in zip(texts, codes)], dtype=object)

    return sited.join(noise, "host", "left").select("page_id", "url", text("html", "noise").alias("text"))
