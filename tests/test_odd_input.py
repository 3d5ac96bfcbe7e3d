"""Pages, lists and tables that are malformed, extreme or half written. All markup is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from versemill.functions.markup import flatten_text_nodes, html_to_text, parse_item
from versemill.functions.pagemodel import index_spans, item_page, listing_page
from versemill.operators.blocklist import approx_exclude_blocklisted
from versemill.operators.corpus import exact_duplicate_lyrics, ordered_corpus
from versemill.operators.extract import expand_listing_pages
from versemill.operators.reachability import listing_reachability
from versemill.sources.tables import ARCHIVE_SCHEMA

SITE = "https://songs.example"
SPAN = '<span class="views-summary views-summary-unformatted">{}</span>'
BODY = '<div class="field field-name-body field-type-text-with-summary field-label-hidden">{}</div>'


def _record(category, link, seq, lyrics):
    return (SITE, category, link, seq, "t", None, None, None, None, None, lyrics)


def test_deep_nesting_is_written_back():
    html = item_page(BODY.format("<p>" * 5000 + "la"))["body_html"]
    assert html.count("<p>") == html.count("</p>") == 5000 and html.endswith("</p></div>")


@pytest.mark.parametrize("section", ["<![ foo>", "<![weird[x]]>", "<![if gte]>"])
def test_malformed_sections_cost_nothing_but_themselves(spark, section):
    pages = [(1, "<h1 class='title'>Good</h1>" + BODY.format("la")), (2, f"<h1 class='title'>{section}Bad</h1>" + BODY.format(section + "lo"))]
    rows = spark.createDataFrame(pages, "id int, html string").orderBy("id").select(
        parse_item("html").alias("item"), html_to_text("html").alias("text"), flatten_text_nodes("html").alias("nodes")).collect()
    assert [(r.item.title, r.text) for r in rows] == [("Good", "Goodla"), ("Bad", "Badlo")]
    assert rows[0].nodes == "Goodla" and rows[1].nodes.endswith("lo")


def test_numbers_of_any_length():
    digits = "9" * 5000
    spans = index_spans(SPAN.format(f'<a href="/glossary/a">A</a> ({digits})') + SPAN.format('<a href="/glossary/b">B</a> (007)'))
    assert [(s["reason"], s["n_items"]) for s in spans] == [("span_bad_count", None), (None, 7)]
    pager = '<li class="pager-last last"><a href="/glossary/a?page={}">last</a></li>'
    assert [listing_page(pager.format(n))["last_page"] for n in (digits, "2147483648", "12", "0" * 5000 + "3")] == [0, 0, 12, 3]


def test_span_takes_the_anchor_with_an_address():
    (span,) = index_spans(SPAN.format('<a name="a"></a><a href="/glossary/a">A</a> (3)'))
    assert (span["category"], span["href"], span["n_items"]) == ("A", "/glossary/a", 3)


def test_long_page_ranges_are_whole(spark):
    categories = spark.createDataFrame([(SITE, "A", 0, "a"), (SITE, "B", 1, "b")], "site string, category string, cat_pos int, link string")
    pages = expand_listing_pages(categories, spark.createDataFrame([("a", 2500)], "url string, last_page int"))
    rows = pages.orderBy("category", "page_no").collect()
    assert [r.page_no for r in rows] == [*range(2501), 0]
    assert rows[0].url == "a" and rows[2500].url == "a?page=2500"


def test_reachability_follows_a_chain_to_its_end(spark):
    categories = spark.createDataFrame([(SITE, "A", f"{SITE}/g/a")], "site string, category string, link string")
    urls = [f"{SITE}/g/a"] + [f"{SITE}/g/a?page={n}" for n in range(1, 6)]
    pages = [(u, [f"/g/a?page={n + 1}", "/g/b"]) for n, u in enumerate(urls[:-1])]
    found = listing_reachability(categories, spark.createDataFrame(pages, "url string, pager_hrefs array<string>"))
    assert sorted((r.hops, r.url, r.has_page) for r in found.collect()) == [(n, u, n < 5) for n, u in enumerate(urls)]


def test_approximate_exclusion_drops_the_list_and_little_else(spark):
    def links(start, n):
        return spark.range(start, start + n).select(F.concat(F.lit("https://x.example/"), F.col("id")).alias("link"))

    blocked, others = links(0, 50_000), links(1_000_000, 200_000)
    assert approx_exclude_blocklisted(blocked, blocked).count() == 0
    for limit in (64 << 20, 0):
        assert approx_exclude_blocklisted(others, blocked, limit).count() > 0.994 * 200_000
    assert approx_exclude_blocklisted(others, blocked.limit(0)).count() == 200_000


def test_order_counts_blocked_records(spark):
    records = spark.createDataFrame(
        [_record("B", "b1", (1, 0, 0, 0), "one"), _record("B", "b2", (3, 0, 0, 0), "two"), _record("A", "a1", (2, 0, 0, 0), "three")], ARCHIVE_SCHEMA)
    rows = ordered_corpus(records, spark.createDataFrame([("b1",)], "link string")).orderBy("pos").collect()
    assert [r.lyrics for r in rows] == ["two", "three"]


def test_songs_without_text_are_no_duplicates(spark):
    records = spark.createDataFrame(
        [_record("A", f"e{i}", (1, 0, 0, i), "" if i % 2 else None) for i in range(50)]
        + [_record("A", f"d{i}", (1, 0, 1, i), "<p>la la</p>") for i in range(2)], ARCHIVE_SCHEMA)
    (row,) = exact_duplicate_lyrics(records, spark.createDataFrame([], "link string")).collect()
    assert row.links == ["d0", "d1"]
