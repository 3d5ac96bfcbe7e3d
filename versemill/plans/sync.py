"""Sync: bring each site's archive up to date from the current crawl.

The plan, per site:

1. read the glossary index into current categories and compare them with the
   stored snapshot (all categories on a first run or a full re-check);
2. expand the visited categories into listing pages and list their item links;
3. keep links not yet stored in the same category (first occurrence wins);
4. join those links to their current page and parse only those pages;
5. append the records, write pending URLs and rejects, and save the snapshot
   last, keeping a category's old entry while it still has pending URLs.

Parsed pages and the small tables derived from them are written as they are found, so no step
repeats another's parsing, and only new links' item pages are read. Records are materialised before they
are appended, since the same plan reads the archive it appends to, and the
snapshot is written after the records, so a crash in between only makes the
next run redo the same categories; that run skips the links already stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.operators.categories import categories_to_visit, latest_categories, stored_snapshot
from versemill.operators.extract import expand_listing_pages, extract_item_links, extract_rejects, readable_categories
from versemill.operators.links import new_links, pending_urls, wanted_urls
from versemill.plans.crawl import Crawl, read_crawl
from versemill.profile import DEFAULT_PROFILE, SiteProfile
from versemill.session import written
from versemill.sources.storage import SyncStore
from versemill.sources.tables import ARCHIVE_COLUMNS


@dataclass
class SyncPlan:
    """Outputs of one sync."""

    records: DataFrame
    visit: DataFrame
    current_rows: DataFrame
    listing_urls: DataFrame
    new_links: DataFrame
    pending: DataFrame
    rejects: DataFrame
    stored: DataFrame
    batches: DataFrame


def plan_sync(crawl: DataFrame | Crawl, archive: DataFrame, snapshots: DataFrame,
              profile: SiteProfile = DEFAULT_PROFILE, full: bool = False) -> SyncPlan:
    """What a sync does with a table of fetches, or with a crawl read already."""
    if isinstance(crawl, DataFrame):
        crawl = read_crawl(crawl, profile)
    rows = readable_categories(crawl.spans)
    stored_rows = stored_snapshot(snapshots)
    visit = written(categories_to_visit(latest_categories(rows), latest_categories(stored_rows), full=full), "visit")

    listings = written(crawl.listings(visit), "listings")
    listing_urls = expand_listing_pages(visit, listings.select("url", "last_page"), profile.page_param)
    fresh = written(new_links(extract_item_links(listing_urls, listings), archive), "links")
    records = fresh.join(crawl.items(fresh), "link").select(
        "site",
        "category",
        "link",
        "seq",
        "title",
        *profile.field_columns,
        F.col("body_html").alias("lyrics"),
    )
    pending = pending_urls(wanted_urls(listing_urls, fresh), crawl.fetched)
    rejects = extract_rejects(crawl.spans, listing_urls, listings)
    return SyncPlan(records, visit, rows, listing_urls, fresh, pending, rejects, stored_rows, crawl.batches)


def next_snapshot(plan: SyncPlan, pending: DataFrame | None = None) -> DataFrame:
    """Snapshot rows to save for sites that visited something.

    A site's current index rows, except that a category with pending URLs
    keeps its stored rows (or is left out when it had none), so the next sync
    visits it again.
    """
    visited_sites = plan.visit.select("site").distinct()
    batch = plan.batches.groupBy("site").agg(F.max("batch_id").alias("batch_id"))
    # A pending URL can be wanted by several categories; all of them wait.
    wanted = plan.listing_urls.select("url", "site", "category").unionByName(
        plan.new_links.select(F.col("link").alias("url"), "site", "category"))
    missing = (plan.pending if pending is None else pending).select("url")
    waiting = wanted.join(missing, "url", "left_semi").select("site", "category").distinct()
    fresh_rows = (
        plan.current_rows.join(visited_sites, "site", "left_semi")
        .join(waiting, ["site", "category"], "left_anti")
    )
    kept_rows = (
        plan.stored.join(visited_sites, "site", "left_semi")
        .join(waiting, ["site", "category"], "left_semi")
        .drop("batch_id")
    )
    rows = fresh_rows.unionByName(kept_rows.select(*fresh_rows.columns))
    return rows.join(batch, "site").select(
        "site",
        "batch_id",
        F.current_timestamp().alias("saved_at"),
        "cat_pos",
        "category",
        "n_items",
        "link",
    )


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing to the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def run_sync(store: SyncStore, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
             full: bool = False) -> DataFrame:
    """Run one sync against ``store`` and return the records it appended.

    Everything derived from the stored state is computed before the archive
    changes: records are materialised, pending URLs and rejects written, and
    the snapshot materialised from the written pending table. Then records are
    appended and the snapshot saved last.
    """
    plan = plan_sync(pages, store.archive(), store.snapshots(), profile, full=full)
    records = materialize(plan.records.select(*ARCHIVE_COLUMNS))
    store.write_side_table("pending", plan.pending)
    store.write_side_table("rejects", plan.rejects)
    pending = store.spark.read.parquet(store.pending_path)
    snapshot = materialize(next_snapshot(plan, pending))
    store.append_records(records)
    store.save_snapshot(snapshot)
    return records
