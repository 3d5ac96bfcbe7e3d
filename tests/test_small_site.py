"""Jobs over one small site whose every row is known. The site and its songs are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from versemill.operators.blocklist import unresolved_lines
from versemill.plans import jobs
from versemill.sources.tables import ARCHIVE_SCHEMA, SNAPSHOT_SCHEMA, read_blocklist, read_table

SITE = "https://songs.example"
A, B, C = (f"{SITE}/glossary/{c}" for c in "abc")
SONG = [f"{SITE}/content/{n}" for n in range(6)]
BODY = '<div class="field field-name-body field-type-text-with-summary field-label-hidden"><p>{}</p></div>'


def _index(**counts):
    return "".join(f'<span class="views-summary views-summary-unformatted"><a href="/glossary/{c}">{c.upper()}</a> ({n})</span>'
                   for c, n in counts.items())


def _listing(*songs, last=""):
    return "<table><tbody>" + "".join(f'<a href="/content/{n}">{n}</a>' for n in songs) + "</tbody></table>" + last


LAST = '<li class="pager-last last"><a href="/glossary/a?page=1">last</a></li>'
PAGES = [
    (1, f"{SITE}/glossary", 200, _index(a=3, b=1, c=2)), (2, A, 200, _listing(1, 2, 3, last=LAST)), (4, B, 200, _listing(4)), (5, C, 500, None),
    (6, SONG[2], 200, "<h1 class=title>Two</h1>" + BODY.format("La É")), (7, SONG[3], 404, "gone"),
    (8, SONG[1], 200, "<h1 class=title>One</h1>" + BODY.format("new")), (9, SONG[4], 200, "<h1 class=title>Four</h1>"),
    (10, SONG[5], 200, "<h1 class=title>Five</h1>" + BODY.format("found")),
]


def _stored(category, link, seq, title, lyrics):
    return (SITE, category, link, seq, title, None, None, None, None, None, lyrics)


STORED = [
    _stored("A", SONG[1], (1, 0, 0, 0), "One", BODY.format("old<br/>oo")), _stored("B", SONG[4] + " ", (2, 1, 0, 0), "Four", "None"),
    _stored("B", SONG[5], (2, 1, 0, 1), "Five", "None"),
]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    pages = spark.createDataFrame([(i, u, 6, s, h) for i, u, s, h in PAGES], "page_id long, url string, batch_id long, status int, html string")
    tables = {
        "crawl_pages": pages.withColumn("fetched_at", F.timestamp_seconds("page_id")),
        "archive_records": spark.createDataFrame(STORED, ARCHIVE_SCHEMA),
        "category_snapshots": spark.createDataFrame([(SITE, 2, 0, "A", 2, A), (SITE, 2, 1, "B", 1, B)], (
            "site string, batch_id long, cat_pos int, category string, n_items long, link string")).withColumn(
            "saved_at", F.timestamp_seconds(F.lit(0))).select(SNAPSHOT_SCHEMA.fieldNames()),
        "blocked_links": spark.createDataFrame([(f"{SITE}/blog",)], "link string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(found, *columns):
    return sorted((tuple(r) for r in found.select(*columns or found.columns).collect()), key=repr)


def test_wanted_urls_and_their_pages(spark, site):
    assert _rows(jobs.categories_to_visit(spark, site), "category", "n_items", "reason") == [("A", 3, "grown"), ("C", 2, "new")]
    assert _rows(jobs.attach_pages(spark, site), "url", "page_id", "is_listing") == [(SONG[2], 6, False), (A, 2, True), (B, 4, True)]
    pending = [(SONG[3], SITE, "A", "item", 1), (f"{A}?page=1", SITE, "A", "listing", 0), (C, SITE, "C", "listing", 1)]
    assert _rows(jobs.pending_urls(spark, site)) == pending
    assert _rows(jobs.listing_count_check(spark, site).drop("site")) == [
        ("A", 3, 2, 1, 3, 3, False), ("B", 1, 1, 1, 1, 1, True), ("C", 2, 1, 0, 0, 0, False)]


def test_a_sync_adds_whole_records(spark, site):
    two = _stored("A", SONG[2], (6, 0, 0, 1), "Two", BODY.format("La É"))
    assert _rows(jobs.sync_incremental(spark, site)) == [two]
    assert _rows(jobs.archive_append_and_snapshot(spark, site)) == sorted([two, *STORED], key=repr)


def test_refetched_pages(spark, site):
    assert _rows(jobs.changed_items(spark, site), "link") == [(SONG[1],), (SONG[5],)]
    merged = {r.link: r for r in jobs.refresh_changed_records(spark, site).collect()}
    assert {link: (r.changed, r.seq.batch_id, r.lyrics) for link, r in merged.items()} == {
        SONG[1]: (True, 6, BODY.format("new")), SONG[4]: (False, 2, "None"), SONG[5]: (True, 6, BODY.format("found"))}


def test_corpus_jobs(spark, site):
    assert _rows(jobs.corpus_size_by_site(spark, site)) == [(SITE, 3, 2, 5, 2)]
    texts = [("Five", None), ("Four", None), ("One", "old\noo")]
    assert _rows(jobs.export_corpus_per_site(spark, site), "title", "lyrics", "site") == [(*t, SITE) for t in texts]
    assert _rows(jobs.export_corpus_since_batch(spark, site, 2), "title", "lyrics") == texts[:2]
    assert _rows(jobs.new_chars_by_batch(spark, site)) == [("d", 100, 1, 1, 1), ("l", 108, 1, 1, 1), ("o", 111, 1, 3, 3)]
    assert _rows(jobs.export_corpus_ordered(spark, site), "pos", "title") == [(1, "One"), (2, "Four"), (3, "Five")]
    found = jobs.extract_with_site_profile(spark, site)
    assert _rows(found, "link", "title", "text") == [(SONG[1], "One", "new"), (SONG[2], "Two", "la é"), (SONG[4], "Four", None)]


def test_an_exclusion_text_file_finds_what_it_means(spark, tmp_path):
    file = tmp_path / "excluded.txt"
    file.write_bytes(f"{SITE}/blog\r\n HTTP://songs.example/BLOG\r{SITE}/a%20b\n\nnothing".encode())
    assert _rows(read_blocklist(spark, str(file))) == sorted(
        [("",), ("nothing",), (" HTTP://songs.example/BLOG",), (f"{SITE}/blog",), (f"{SITE}/a%20b",)], key=repr)
    links = spark.createDataFrame([(f"{SITE}/blog",), (f"{SITE}/Blog\n",), (f"{SITE}/a b",), (f"{SITE}/blog",), (None,)], "link string")
    found = jobs.resolve_exclusion_file(spark, str(file), links)
    lines = [" HTTP://songs.example/BLOG", f"{SITE}/blog"]
    assert _rows(found) == sorted([(f"{SITE}/blog", True, lines), (f"{SITE}/Blog\n", False, lines)], key=repr)
    assert _rows(unresolved_lines(read_blocklist(spark, str(file)), found)) == [("",), (f"{SITE}/a%20b",), ("nothing",)]
