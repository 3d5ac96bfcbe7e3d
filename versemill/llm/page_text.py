"""The main text of web pages, found by removing what a site repeats.

A site's menus, notices and footers are the same on many of its pages, an article isn't. So every page is cut
into parts (the subtrees of its layout elements), each part gets a digest, and digests are counted by host.
A part that stands beside many different articles of its host belongs to the site's template and is removed.
Parts that their element or name marks as no article (a menu, a form, comments) go as well, which
also serves hosts with too few pages to show what they repeat.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.llm.page_blocks import Page, read_page
from versemill.session import ship_package, spread

TEMPLATE_ARTICLES = 5
# As a set of Python integers, this many digests take about 100 MB in each Python worker.
BROADCAST_PARTS = 1_000_000


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user and port; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _inside(page: Page, part: int) -> Iterator[int]:
    """A part and all parts around it."""
    while part >= 0:
        yield part
        part = page.parts[part].parent


def _article(page: Page) -> tuple[str, frozenset[int]]:
    """The longest block that may be article text, which stands for the article, and the parts that hold it."""
    best = max((b for b in page.blocks if b[1] < 0 or page.parts[b[1]].kind != "aside"), key=lambda b: len(b[0]), default=("", -1))
    return best[0], frozenset(_inside(page, best[1]))


def _keys(page: Page, host: str) -> list[int]:
    """A key for each part that is the same wherever the host repeats that part."""
    salt = int.from_bytes(blake2b(host.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
    return [part.digest ^ salt for part in page.parts]


def _listed_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, articles, pages = [], [], []
        for host, html, row in zip(batch["host"], batch["html"], batch["page"]):
            page = read_page(html)
            article, holders = _article(page)
            digest = int.from_bytes(blake2b(article.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            found = {key for number, key in enumerate(_keys(page, host)) if number not in holders}
            keys += found
            articles += [digest] * len(found)
            pages += [row] * len(found)
        yield pd.DataFrame({"part": keys, "article": articles, "page": pages}, dtype="int64")


def main_text(html: str, host: str | None, template: Collection[int]) -> str:
    """The blocks of a page outside its template and its other surroundings, joined by blank lines.

    If some of them are in article elements, only those count; failing that, those in a main element.
    """
    page = read_page(html)
    keys = _keys(page, host) if host is not None else []
    _, holders = _article(page)
    dropped, within = set(), [""] * len(page.parts)
    for number, part in enumerate(page.parts):
        if part.kind == "aside" or part.parent in dropped or keys and number not in holders and keys[number] in template:
            dropped.add(number)
        outer = within[part.parent] if part.parent >= 0 else ""
        within[number] = "article" if "article" in (part.kind, outer) else "main" if "main" in (part.kind, outer) else ""
    blocks = [(text, within[part] if part >= 0 else "") for text, part in page.blocks if part not in dropped]
    kinds = {kind for _, kind in blocks}
    wanted = next((kind for kind in ("article", "main") if kind in kinds), None)
    return "\n\n".join(text for text, kind in blocks if wanted is None or kind == wanted)


def extract_main_text(pages: DataFrame, template_articles: int = TEMPLATE_ARTICLES, broadcast_parts: int = BROADCAST_PARTS,
                      url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each row's HTML in ``text_col``, which replaces a column of that name.

    A part is template if it occurs beside ``template_articles`` different articles of the host. Copies of an
    article count once, and the part with a page's longest paragraph always stays, so an article isn't removed
    for being copied. Single paragraphs, list items and table cells are never removed for being repeated.
    Null HTML counts as empty; a page without article text gives an empty text. Pages without a host lose only what
    is marked as no article. Repeated rows each give their row. Up to ``broadcast_parts`` template parts are
    sent to every task; if there are more, each page is joined with its own.
    """
    ship_package(pages.sparkSession)
    html, host = F.coalesce(F.col(html_col), F.lit("")), host_of(F.col(url_col))
    page = F.xxhash64(host, html)
    parts = spread(pages).select(host.alias("host"), html.alias("html"), page.alias("page")).where("host is not null").mapInPandas(
        _listed_parts, "part long, article long, page long")
    template = parts.select("part", "article").distinct().groupBy("part").count().where(
        F.col("count") >= template_articles).select("part")
    known = frozenset(r["part"] for r in template.limit(broadcast_parts + 1).collect())
    if len(known) <= broadcast_parts:
        extract = F.pandas_udf(lambda htmls, hosts: pd.Series([main_text(*row, known) for row in zip(htmls, hosts)], dtype=object), "string")
        return spread(pages).withColumn(text_col, extract(html, host))
    own = parts.join(template, "part", "left_semi").groupBy("page").agg(F.collect_set("part").alias("parts"))
    row, template_parts = "_page_key", "_template_parts"
    joined = pages.withColumn(row, page).join(own.toDF(row, template_parts), row, "left")
    extract = F.pandas_udf(lambda htmls, hosts, found: pd.Series(
        [main_text(text, name, () if some is None else frozenset(some)) for text, name, some in zip(htmls, hosts, found)], dtype=object), "string")
    return joined.withColumn(text_col, extract(html, host, F.col(template_parts))).drop(row, template_parts)
