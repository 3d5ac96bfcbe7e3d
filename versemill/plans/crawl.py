"""A crawl as the sync plans read it: index and listing pages parsed once, item pages parsed on demand."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.operators import extract as ex
from versemill.operators.pages import fetched_urls, latest_pages, page_kind, site_of
from versemill.profile import DEFAULT_PROFILE, SiteProfile
from versemill.session import bound_python_batches, written


@dataclass
class Crawl:
    """spans: every span of the current index pages.
    listings: (categories) -> those of their listing pages that have a page, as ``listings_of`` gives them.
    items: (links) -> title, metadata fields and body_html of each ``link`` that has a page.
    fetched: (url, usable, n_fetches) of every URL that was ever fetched.
    batches: (site, batch_id) of each current index page.
    """

    spans: DataFrame
    listings: Callable[[DataFrame], DataFrame]
    items: Callable[[DataFrame], DataFrame]
    fetched: DataFrame
    batches: DataFrame


def read_crawl(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> Crawl:
    """The crawl in a table of fetches.

    Index and listing pages are few: they are parsed at once and written. Item pages are
    read only for the links that a plan asks for, so no other item page is shuffled or parsed.
    """
    bound_python_batches(pages.sparkSession)
    navigation = written(ex.parsed_navigation(pages, profile), "navigation")
    index = navigation.filter("kind = 'index'")

    def listings(categories: DataFrame) -> DataFrame:
        below, elsewhere = ex.listing_links(categories, profile)
        found = ex.at_links(navigation.filter("kind = 'listing'").select("url", "site", "batch_id", "listing.*"), below)
        if elsewhere.isEmpty():
            return found
        others = ex.at_links(pages.filter(page_kind("url", profile) == "item"), elsewhere)
        return found.unionByName(ex.listings_of(latest_pages(others, profile=profile), profile))

    def items(links: DataFrame) -> DataFrame:
        wanted = pages.join(links.select(F.col("link").alias("url")), "url", "left_semi")
        found = latest_pages(wanted, profile=profile).select(F.col("url").alias("link"), "html")
        return ex.with_item_fields(found, profile=profile)

    spans = index.select("site", "url", F.inline("spans"))
    return Crawl(spans, listings, items, fetched_urls(pages), index.select(site_of("url").alias("site"), "batch_id"))
