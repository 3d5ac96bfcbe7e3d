"""Extraction from fetched pages: categories, pagers, item links, fields and bodies.

Each page kind is parsed by one Arrow-batched Python step that returns every
value the profile asks for; all further work (exploding spans and anchors,
building links and sequence numbers) is built-in Spark. Filters on URLs are
applied before the parse, since Catalyst cannot push them through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.markup import parse_index, parse_item, parse_listing
from versemill.operators.pages import latest_pages, page_kind, site_of, url_path
from versemill.profile import DEFAULT_PROFILE, SiteProfile


def spans_of(index_pages: DataFrame, profile: SiteProfile | Column = DEFAULT_PROFILE) -> DataFrame:
    """Every category span of the given index pages: (site, url, cat_pos, reason, category, href, n_items)."""
    return index_pages.select(site_of("url").alias("site"), "url", F.inline(parse_index("html", profile)))


def parsed_spans(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """``spans_of`` every site's current index page."""
    return spans_of(latest_pages(pages, ("index",), profile), profile)


def readable_categories(spans: DataFrame) -> DataFrame:
    """One row per readable index span: (site, cat_pos, category, n_items, link)."""
    return spans.filter(F.col("reason").isNull()).select(
        "site",
        "cat_pos",
        "category",
        "n_items",
        F.concat("site", "href").alias("link"),
    )


def extract_categories(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return readable_categories(parsed_spans(pages, profile))


def listing_links(categories: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame]:
    """The categories' listing URLs without their query: those below the index path, which are nearly all, and the others."""
    links = categories.select(F.substring_index("link", "?", 1).alias("_listing")).distinct()
    below = page_kind("_listing", profile) == "listing"
    return links.filter(below), links.filter(~below)


def at_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """The pages whose URL, up to its query, is one of ``listing_links``."""
    return pages.join(links, F.substring_index("url", "?", 1) == F.col("_listing"), "left_semi")


def pages_at(pages: DataFrame, categories: DataFrame) -> DataFrame:
    """The pages of the categories' listings, for sites whose listings may lie anywhere."""
    return at_links(pages, categories.select(F.substring_index("link", "?", 1).alias("_listing")).distinct())


def parsed_navigation(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Current index and listing pages, each parsed once: (url, site, batch_id, kind, spans, listing).

    They are few beside the item pages, so they are dealt out anew for the parse.
    """
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = latest_pages(pages, ("index", "listing"), profile).repartition(partitions, "url")
    kind = page_kind("url", profile)
    return found.select(
        "url", site_of("url").alias("site"), "batch_id", kind.alias("kind"),
        parse_index(F.when(kind == "index", F.col("html")), profile).alias("spans"),
        parse_listing(F.when(kind == "listing", F.col("html")), profile).alias("listing"),
    )


def listings_of(listing_pages: DataFrame, profile: SiteProfile | Column = DEFAULT_PROFILE) -> DataFrame:
    """The given listing pages, parsed once: (url, site, batch_id, last_page, anchors, pager_hrefs).

    anchors is NULL when the page has no listing.
    """
    return listing_pages.select(
        "url",
        site_of("url").alias("site"),
        "batch_id",
        parse_listing("html", profile).alias("p"),
    ).select("url", "site", "batch_id", "p.last_page", "p.anchors", "p.pager_hrefs")


def parsed_listings(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """``listings_of`` all current pages below the index path."""
    return listings_of(latest_pages(pages, ("listing",), profile), profile)


def extract_last_page(listings: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, last_page) of every listing page under the index path plus '/'."""
    return listings.filter(url_path("url").startswith(profile.index_path + "/")).select(
        "url", "last_page"
    )


# A long page range is expanded in blocks of this many pages, so that no row holds all its numbers.
_PAGE_BLOCK = 1000


def expand_listing_pages(categories: DataFrame, last_pages: DataFrame,
                         page_param: Column | str = "page") -> DataFrame:
    """Listing pages 0..last_page of each category; page 0 is the bare category link."""
    cats = categories.alias("c")
    lp = last_pages.select(F.col("url").alias("_lp_url"), "last_page")
    joined = cats.join(lp, F.col("c.link") == F.col("_lp_url"), "left")
    n = F.coalesce(F.col("last_page"), F.lit(0))
    return joined.select(
        "c.site",
        "c.category",
        "c.cat_pos",
        "c.link",
        n.alias("_last"),
        F.lit(page_param).alias("_param"),
        F.explode(F.sequence(F.lit(0), F.floor(n / _PAGE_BLOCK))).alias("_block"),
    ).withColumn(
        "page_no",
        F.explode(F.sequence(
            (F.col("_block") * _PAGE_BLOCK).cast("int"),
            F.least(F.col("_last").cast("bigint"), (F.col("_block") + 1) * _PAGE_BLOCK - 1).cast("int"))),
    ).select(
        "site",
        "category",
        "cat_pos",
        "page_no",
        F.when(F.col("page_no") == 0, F.col("link"))
        .otherwise(F.concat("link", F.lit("?"), "_param", F.lit("="), F.col("page_no").cast("string")))
        .alias("url"),
    )


def extract_item_links(listing_urls: DataFrame, listings: DataFrame, with_title: bool = False) -> DataFrame:
    """Every anchor with an href in the first table body of each wanted listing page.

    link is site + href (no resolution or trimming); seq is
    (batch_id of the page, cat_pos, page_no, link_pos). Repeats are kept.
    ``with_title`` adds title, the anchor's text.
    """
    pages = listings.select(
        F.col("url").alias("_page_url"), F.col("batch_id").alias("_batch_id"), "anchors"
    ).filter(F.col("anchors").isNotNull())
    joined = listing_urls.join(pages, listing_urls["url"] == F.col("_page_url"))
    rows = joined.select(
        "site", "category", "cat_pos", "page_no", "_batch_id", F.inline("anchors")
    ).filter(F.col("href").isNotNull())
    return rows.select(
        "site",
        "category",
        F.concat("site", "href").alias("link"),
        F.struct(
            F.col("_batch_id").alias("batch_id"),
            F.col("cat_pos"),
            F.col("page_no"),
            F.col("link_pos"),
        ).alias("seq"),
        *(["title"] if with_title else []),
    )


def extract_rejects(spans: DataFrame, listing_urls: DataFrame, listings: DataFrame) -> DataFrame:
    """Unreadable index spans, listing pages without a table body, anchors without href."""
    span_rejects = spans.filter(F.col("reason").isNotNull()).select(
        "url", "reason", F.col("cat_pos").alias("pos")
    )
    wanted = listing_urls.select("url").distinct()
    visited = listings.join(wanted, "url", "left_semi")
    no_tbody = visited.filter(F.col("anchors").isNull()).select(
        "url", F.lit("listing_no_tbody").alias("reason"), F.lit(None).cast("int").alias("pos")
    )
    no_href = (
        visited.filter(F.col("anchors").isNotNull())
        .select("url", F.inline("anchors"))
        .filter(F.col("href").isNull())
        .select("url", F.lit("anchor_no_href").alias("reason"), F.col("link_pos").alias("pos"))
    )
    return span_rejects.unionByName(no_tbody).unionByName(no_href).distinct()


def item_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Current pages of item URLs: (url, page_id, batch_id, fetched_at, html)."""
    return latest_pages(pages, ("item",), profile)


def with_item_fields(df: DataFrame, html_col: str = "html",
                     profile: SiteProfile = DEFAULT_PROFILE, prefix: str = "") -> DataFrame:
    """Add title, the metadata fields and body_html parsed from ``html_col``; drops the HTML.

    Output columns are named ``prefix + name``. A NULL page gives NULL fields.
    """
    parsed = df.withColumn("_item", parse_item(html_col, profile)).drop(html_col)
    cols = ["title", *profile.field_columns, "body_html"]
    return parsed.select(*[c for c in parsed.columns if c != "_item"],
                         *[F.col(f"_item.{c}").alias(prefix + c) for c in cols])


def extract_fields(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    items = with_item_fields(item_pages(pages, profile).select("url", "html"), profile=profile)
    return items.select("url", "title", *profile.field_columns)


def extract_body_html(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    items = with_item_fields(item_pages(pages, profile).select("url", "html"), profile=profile)
    return items.select("url", "body_html")
