"""Ready-made jobs over a folder of tables: one function per question, ``(spark, folder)``.

Each job reads the tables it needs from ``folder`` (``<folder>/<name>.parquet``)
and returns a DataFrame. Jobs whose purpose includes a write (exports, sync
state, quarantine) perform it into a fresh folder under the cluster's shared
folder (``spark.checkpoint.dir``) and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versemill.functions import markup
from versemill.functions import text as tx
from versemill.operators import archive as arc
from versemill.operators import blocklist as bl
from versemill.operators import categories as cat
from versemill.operators import census
from versemill.operators import corpus as cor
from versemill.operators import extract as ex
from versemill.operators import links as lk
from versemill.operators import pages as pg
from versemill.operators import review
from versemill.operators.near_duplicates import near_duplicate_lyrics
from versemill.operators.reachability import listing_reachability as _reachability
from versemill.operators.scoring import blog_post_scores
from versemill.plans.crawl import read_crawl
from versemill.plans.sync import run_sync
from versemill.profile import DEFAULT_PROFILE
from versemill.session import bound_python_batches, new_run_dir, ship_package, spread, written
from versemill.sources import tables as tb
from versemill.sources.storage import SyncStore, VersionedTable, upsert

CORPUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in tb.CORPUS_COLUMNS])


def _tables(spark: SparkSession, folder: str):
    ship_package(spark)
    bound_python_batches(spark)
    return lambda name: tb.read_table(spark, folder, name)


# --------------------------------------------------------------------------- pages


def latest_fetch_per_url(spark, folder):
    t = _tables(spark, folder)
    return pg.latest_fetch_per_url(t("crawl_pages"))


def page_intake_validation(spark, folder):
    t = _tables(spark, folder)
    pages = t("crawl_pages")
    verdicts = pg.page_intake_validation(pages).checkpoint(eager=True)
    pg.write_intake(pages, verdicts, new_run_dir(spark, "intake"))
    return verdicts


def fetch_status_summary(spark, folder):
    t = _tables(spark, folder)
    return pg.fetch_status_summary(t("crawl_pages"))


# --------------------------------------------------------------------------- extraction


def extract_categories(spark, folder):
    t = _tables(spark, folder)
    return ex.extract_categories(t("crawl_pages"))


def extract_last_page(spark, folder):
    t = _tables(spark, folder)
    return ex.extract_last_page(ex.parsed_listings(t("crawl_pages")))


def _current(pages):
    return cat.latest_categories(ex.extract_categories(pages))


def _current_listings(pages):
    """Current categories, the URLs of their listing pages, and those pages parsed."""
    crawl = read_crawl(pages)
    current = cat.latest_categories(ex.readable_categories(crawl.spans))
    listings = crawl.listings(current)
    return current, ex.expand_listing_pages(current, listings.select("url", "last_page")), listings


def _all_listing_urls(pages):
    return _current_listings(pages)[1:]


def expand_listing_pages(spark, folder):
    t = _tables(spark, folder)
    urls, _ = _all_listing_urls(t("crawl_pages"))
    return urls


def extract_item_links(spark, folder):
    t = _tables(spark, folder)
    urls, listings = _all_listing_urls(t("crawl_pages"))
    return ex.extract_item_links(urls, listings)


def extract_fields(spark, folder):
    t = _tables(spark, folder)
    return ex.extract_fields(t("crawl_pages"))


def extract_body_html(spark, folder):
    t = _tables(spark, folder)
    return ex.extract_body_html(t("crawl_pages"))


def extract_rejects(spark, folder):
    t = _tables(spark, folder)
    pages = t("crawl_pages")
    urls, listings = _all_listing_urls(pages)
    return ex.extract_rejects(ex.parsed_spans(pages), urls, listings)


def listing_count_check(spark, folder):
    t = _tables(spark, folder)
    pages = t("crawl_pages")
    urls, listings = _all_listing_urls(pages)
    links = ex.extract_item_links(urls, listings)
    latest = pg.latest_pages(pages, with_html=False)
    return lk.listing_count_check(_current(pages), urls, latest, links)


def listing_reachability(spark, folder):
    t = _tables(spark, folder)
    current, _, listings = _current_listings(t("crawl_pages"))
    return _reachability(current, listings)


# --------------------------------------------------------------------------- categories


def latest_categories(spark, folder):
    t = _tables(spark, folder)
    return cat.latest_categories(cat.stored_snapshot(t("category_snapshots")))


def stored_snapshot(spark, folder):
    t = _tables(spark, folder)
    return cat.stored_snapshot(t("category_snapshots"))


def diff_categories(spark, folder):
    t = _tables(spark, folder)
    stored = cat.latest_categories(cat.stored_snapshot(t("category_snapshots")))
    return cat.diff_categories(_current(t("crawl_pages")), stored)


def categories_to_visit(spark, folder):
    t = _tables(spark, folder)
    stored = cat.latest_categories(cat.stored_snapshot(t("category_snapshots")))
    return cat.categories_to_visit(_current(t("crawl_pages")), stored, full=False)


def snapshot_history_diff(spark, folder):
    t = _tables(spark, folder)
    return cat.snapshot_history_diff(t("category_snapshots"))


def category_coverage(spark, folder):
    t = _tables(spark, folder)
    return arc.category_coverage(t("archive_records"), t("category_snapshots"))


# --------------------------------------------------------------------------- links and URLs


def _full_visit(pages, archive):
    urls, listings = _all_listing_urls(pages)
    links = ex.extract_item_links(urls, listings)
    fresh = lk.new_links(links, archive)
    return urls, fresh


def new_links(spark, folder):
    t = _tables(spark, folder)
    _, fresh = _full_visit(t("crawl_pages"), t("archive_records"))
    return fresh


def attach_pages(spark, folder):
    t = _tables(spark, folder)
    pages = t("crawl_pages")
    urls, fresh = _full_visit(pages, t("archive_records"))
    wanted = lk.wanted_urls(urls, fresh)
    return lk.attach_pages(wanted, pg.latest_pages(pages, with_html=False))


def pending_urls(spark, folder):
    t = _tables(spark, folder)
    pages = t("crawl_pages")
    urls, fresh = _full_visit(pages, t("archive_records"))
    wanted = lk.wanted_urls(urls, fresh)
    pending = lk.pending_urls(wanted, pg.fetched_urls(pages))
    pending = pending.checkpoint(eager=True)
    pending.write.parquet(f"{new_run_dir(spark, 'pending')}/pending")
    return pending


# --------------------------------------------------------------------------- sync


def _store(spark, folder, seeded: bool = True) -> SyncStore:
    """A store in a fresh run folder whose base state is the folder's stored tables."""
    t = _tables(spark, folder)
    if not seeded:
        return SyncStore(spark, new_run_dir(spark, "sync"))
    return SyncStore(spark, new_run_dir(spark, "sync"),
                     base_archive=t("archive_records"), base_snapshots=t("category_snapshots"))


def sync_incremental(spark, folder):
    store = _store(spark, folder)
    return run_sync(store, _tables(spark, folder)("crawl_pages"))


def sync_full_recheck(spark, folder):
    store = _store(spark, folder)
    return run_sync(store, _tables(spark, folder)("crawl_pages"), full=True)


def sync_first_run(spark, folder):
    store = _store(spark, folder, seeded=False)
    return run_sync(store, _tables(spark, folder)("crawl_pages"))


def archive_append_and_snapshot(spark, folder):
    store = _store(spark, folder)
    run_sync(store, _tables(spark, folder)("crawl_pages"))
    return store.archive()


# --------------------------------------------------------------------------- blocklist


def read_blocklist(spark, folder):
    ship_package(spark)
    return tb.read_blocklist(spark, f"{folder.rstrip('/')}/blocked_links.parquet")


def resolve_exclusion_file(spark, path: str, links: DataFrame):
    """The stored links that the lines of an exclusion text file mean.

    Written as a table that exports can use as their exclusion list, beside a table of the lines that mean no stored link.
    """
    out, lines = new_run_dir(spark, "exclusions"), tb.read_blocklist(spark, path)
    bl.resolve_exclusions(lines, links).write.parquet(f"{out}/exclusions.parquet")
    resolved = spark.read.parquet(f"{out}/exclusions.parquet")
    bl.unresolved_lines(lines, resolved).write.parquet(f"{out}/unresolved.parquet")
    return resolved


def exclude_blocklisted(spark, folder):
    t = _tables(spark, folder)
    return bl.exclude_blocklisted(t("archive_records"), t("blocked_links"))


def approx_exclude_blocklisted(spark, folder):
    t = _tables(spark, folder)
    return bl.approx_exclude_blocklisted(t("archive_records"), t("blocked_links"))


def blocklist_hits(spark, folder):
    t = _tables(spark, folder)
    return bl.blocklist_hits(t("archive_records"), t("blocked_links"))


def blog_post_scorer(spark, folder):
    t = _tables(spark, folder)
    return blog_post_scores(t("archive_records"), t("blocked_links"))


# --------------------------------------------------------------------------- archive


def archive_dedupe(spark, folder):
    t = _tables(spark, folder)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'archive')}/archive")
    table.replace(t("archive_records"))
    compacted = arc.archive_dedupe(table.read()).checkpoint(eager=True)
    table.replace(compacted.drop("n_copies"))
    return compacted


def cross_category_items(spark, folder):
    t = _tables(spark, folder)
    return arc.cross_category_items(t("archive_records"))


def record_completeness(spark, folder):
    t = _tables(spark, folder)
    return arc.record_completeness(t("archive_records"))


def approx_distinct_links_per_category(spark, folder):
    t = _tables(spark, folder)
    return arc.approx_distinct_links(t("archive_records"))


def content_hash(spark, folder):
    t = _tables(spark, folder)
    return arc.lyrics_hashes(t("archive_records"))


def changed_items(spark, folder):
    t = _tables(spark, folder)
    return arc.changed_items(spread(t("archive_records")), t("crawl_pages"))


def refresh_changed_records(spark, folder):
    t = _tables(spark, folder)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'archive')}/archive")
    table.replace(arc.archive_dedupe(t("archive_records")).drop("n_copies"))
    merged = arc.refresh_changed_records(spread(t("archive_records")), t("crawl_pages")).checkpoint(eager=True)
    changes = merged.filter("changed").drop("changed")
    table.replace(upsert(table.read(), changes, ["site", "category", "link"]))
    return merged


# --------------------------------------------------------------------------- text steps


def _text_step(spark, folder, fn):
    t = _tables(spark, folder)
    records = spread(t("archive_records"))
    return records.select("category", "link", fn(F.col("lyrics")).alias("text"))


def html_to_text(spark, folder):
    return _text_step(spark, folder, markup.html_to_text)


def flatten_text_nodes(spark, folder):
    return _text_step(spark, folder, markup.flatten_text_nodes)


def normalize_unicode(spark, folder):
    return _text_step(spark, folder, markup.markup_to_nfc_text)


def replace_characters(spark, folder):
    return _text_step(spark, folder, lambda c: tx.replace_characters(markup.markup_to_nfc_text(c)))


def fix_punctuation(spark, folder):
    return _text_step(
        spark, folder, lambda c: tx.fix_punctuation(tx.replace_characters(markup.markup_to_nfc_text(c)))
    )


def canonicalize_markers(spark, folder):
    return _text_step(
        spark,
        folder,
        lambda c: tx.canonicalize_markers(
            tx.fix_punctuation(tx.replace_characters(markup.markup_to_nfc_text(c)))
        ),
    )


def tidy_whitespace(spark, folder):
    return _text_step(spark, folder, markup.clean_text)


def clean_text(spark, folder):
    return _text_step(spark, folder, markup.clean_text)


# Characters a reviewer added to the map after a census: zero-width space, capital OE, y with diaeresis.
REVIEWED_ADDITIONS = {"\u200b": "", "\u0152": "OE", "\u00ff": "y"}


def clean_text_custom_map(spark, folder):
    profile = DEFAULT_PROFILE.with_chars(REVIEWED_ADDITIONS)
    return _text_step(spark, folder, lambda c: markup.clean_text(c, profile))


# --------------------------------------------------------------------------- corpus


def _corpus(spark, folder, keep=()):
    t = _tables(spark, folder)
    return cor.build_corpus(spread(t("archive_records")), t("blocked_links"), keep=keep)


def export_corpus(spark, folder):
    out = f"{new_run_dir(spark, 'corpus')}/corpus"
    cor.write_corpus(_corpus(spark, folder), out)
    return spark.read.schema(CORPUS_SCHEMA).json(out)


def export_corpus_ordered(spark, folder):
    t = _tables(spark, folder)
    ordered = cor.ordered_corpus(spread(t("archive_records")), t("blocked_links"))
    out = f"{new_run_dir(spark, 'corpus')}/corpus_ordered"
    ordered.write.mode("overwrite").option("ignoreNullFields", False).json(out)
    schema = T.StructType(CORPUS_SCHEMA.fields + [T.StructField("pos", T.LongType())])
    return spark.read.schema(schema).json(out)


def export_corpus_per_site(spark, folder):
    out = f"{new_run_dir(spark, 'corpus')}/by_site"
    cor.write_corpus_per_site(_corpus(spark, folder, keep=("site",)), out)
    return spark.read.schema(CORPUS_SCHEMA).json(out).select(*tb.CORPUS_COLUMNS, "site")


EXPORT_FROM_BATCH = 4


def export_corpus_since_batch(spark, folder, from_batch: int = EXPORT_FROM_BATCH):
    t = _tables(spark, folder)
    records = cor.since_batch(spread(t("archive_records")), from_batch)
    out = f"{new_run_dir(spark, 'corpus')}/from_batch={from_batch}"
    cor.write_corpus(cor.build_corpus(records, t("blocked_links")), out)
    return spark.read.schema(CORPUS_SCHEMA).json(out)


def corpus_size_by_site(spark, folder):
    return cor.corpus_size_by_site(_corpus(spark, folder, keep=("site",)))


def exact_duplicate_lyrics(spark, folder):
    t = _tables(spark, folder)
    return cor.exact_duplicate_lyrics(spread(t("archive_records")), t("blocked_links"))


def clean_page_text(spark, folder):
    t = _tables(spark, folder)
    return cor.clean_page_text(t("crawl_pages"), t("blocked_links"))


# --------------------------------------------------------------------------- reviews


def _all_records(t):
    """The stored records of all sites, partners' included."""
    return t("archive_records").unionByName(t("partner_records"))


def _all_pages(t):
    return t("crawl_pages").unionByName(t("partner_pages"))


def withdrawn_items(spark, folder):
    t = _tables(spark, folder)
    pages = _all_pages(t)
    current, urls, listings = _current_listings(pages)
    return review.withdrawn_items(_all_records(t), pages, current, urls, ex.extract_item_links(urls, listings))


def listing_order_check(spark, folder):
    t = _tables(spark, folder)
    _, urls, listings = _current_listings(_all_pages(t))
    return review.unsorted_listings(ex.extract_item_links(urls, listings, with_title=True))


def marker_cut_audit(spark, folder):
    t = _tables(spark, folder)
    return review.marker_cuts(spread(_all_records(t)), t("blocked_links"))


def corpus_credits(spark, folder):
    """Writes the corpus and, beside it, the songs and makers behind each of its texts."""
    out = new_run_dir(spark, "corpus")
    corpus = written(_corpus(spark, folder, keep=("link",)), "texts")
    cor.write_corpus(corpus.drop("link"), f"{out}/corpus")
    review.corpus_credits(corpus).write.parquet(f"{out}/credits")
    return spark.read.parquet(f"{out}/credits")


def corpus_near_duplicates(spark, folder):
    """Pairs of songs with nearly equal lyrics, partners' songs included, for review before training."""
    t = _tables(spark, folder)
    return near_duplicate_lyrics(spread(_all_records(t)), t("blocked_links"))


# --------------------------------------------------------------------------- census


def char_census(spark, folder):
    t = _tables(spark, folder)
    return census.char_census(t("archive_records"), "title")


def census_corpus(spark, folder):
    return census.char_census(_corpus(spark, folder), "lyrics")


def approx_char_census(spark, folder):
    return census.approx_char_census(_corpus(spark, folder), "lyrics")


def census_review_new_chars(spark, folder):
    t = _tables(spark, folder)
    rows = _corpus(spark, folder, keep=("link",))
    stats = census.char_census_with_rows(rows, "lyrics", "link")
    return census.unreviewed(stats, t("known_chars"))


def new_chars_by_batch(spark, folder):
    rows = _corpus(spark, folder, keep=("seq",))
    return census.chars_by_batch(rows, "lyrics", F.col("seq.batch_id"))


# --------------------------------------------------------------------------- custom profile

# A profile as a user would supply it (for example from a JSON file), giving only what differs from the default:
# the reviewed character map additions and an extra marker rule for song introductions.
CUSTOM_PROFILE = {"extra_chars": REVIEWED_ADDITIONS, "extra_markers": [["intro(?: ?:)?", "Intro"]]}


def extract_with_site_profile(spark, folder, profile_spec: dict | None = None):
    """Index, listing and item extraction under a supplied profile, with clean text.

    Runs a first-run sync plan (every current category, nothing stored) with
    the profile and returns each new record's metadata and its clean,
    lower-cased text under the profile's character map and marker rules.
    """
    from versemill.plans.sync import plan_sync
    from versemill.profile import SiteProfile

    t = _tables(spark, folder)
    profile = SiteProfile.from_spec(profile_spec or CUSTOM_PROFILE)
    plan = plan_sync(t("crawl_pages"), tb.empty_archive(spark), tb.empty_snapshots(spark), profile)
    return plan.records.select(
        "site", "category", "link", "seq", "title", *profile.field_columns,
        tx.lower_text(markup.clean_text("lyrics", profile)).alias("text"),
    )
