"""Page extraction on small invented pages in the site family's markup."""

import pytest
from pyspark.sql import functions as F

from versemill.functions import htmltree, pagemodel
from versemill.operators import categories as cat
from versemill.operators import extract as ex
from versemill.operators import pages as pg

# The pages below are invented for the tests, in the markup of the site family.
BASE = "http://example.org"

INDEX = (
    '<span class="views-summary views-summary-unformatted"><a href="/glossary/b"> B </a> (12) </span>'
    '<span class="views-summary views-summary-unformatted"><a>no href</a> (3)</span>'
    '<span class="views-summary views-summary-unformatted"><a href="/glossary/c">C</a> (1.204)</span>'
    '<span class="views-summary views-summary-unformatted"><a href="/glossary/d">D&amp;E</a></span>'
    '<span class="views-summary views-summary-unformatted"><a href="/glossary/e">E</a>\n (+7)\n</span>'
)

LISTING = (
    '<table><tbody><tr><td><a href="/content/1">One</a></td></tr>'
    '<tr><td><a href="/content/2">Two</a></td></tr><tr><td><a name="x">no href</a></td></tr>'
    '<tr><td><a href="/content/1">One again</a></td></tr></tbody></table>'
    '<ul class="pager"><li class="pager-item"><a href="/glossary/b?page=1">2</a></li>'
    '<li class="pager-last last"><a href="/glossary/b?page=2">last</a></li></ul>'
)

ITEM = (
    '<h1 class="page title"> Bloom </h1>'
    '<div class="field field-name-field-artiest field-type-text field-label-inline clearfix">'
    '<div class="field-label">By:</div><div class="field-items"><div>Ann</div><div>Bob</div></div></div>'
    '<div class="field field-name-field-album field-type-text field-label-inline clearfix">'
    '<div class="field-items"></div></div>'
    '<div class="field field-name-body field-type-text-with-summary field-label-hidden">'
    '<div><P class=x>La<BR>Refreng: 2x</P>\n<p>x &amp; y<script>var a="</p>";</script></div></div>'
    '<div id="footer"><p>&copy; 2026</p></div>'
)


def test_index_spans_and_rejects():
    spans = pagemodel.index_spans(INDEX)
    assert [s["reason"] for s in spans] == [None, "span_no_anchor", "span_bad_count", "span_bad_count", None]
    assert (spans[0]["category"], spans[0]["href"], spans[0]["n_items"]) == ("B", "/glossary/b", 12)
    assert spans[4]["n_items"] == 7


def test_listing_page():
    got = pagemodel.listing_page(LISTING)
    assert got["last_page"] == 2
    assert [a["href"] for a in got["anchors"]] == ["/content/1", "/content/2", None, "/content/1"]
    assert got["pager_hrefs"] == ["/glossary/b?page=1", "/glossary/b?page=2"]
    assert pagemodel.listing_page("<p>no table</p>") == {"last_page": 0, "anchors": None, "pager_hrefs": []}


def test_item_page():
    got = pagemodel.item_page(ITEM)
    assert got["title"] == "Bloom"
    assert got["zang"] == "AnnBob"
    assert got["album"] == ""
    assert got["tekst"] is None and got["plaats"] is None
    assert got["body_html"] == (
        '<div class="field field-name-body field-type-text-with-summary field-label-hidden">'
        '<div><p class="x">La<br/>Refreng: 2x</p>\n<p>x &amp; y<script>var a="</p>";</script></p></div></div>'
    )


def _crawl(spark, rows):
    return spark.createDataFrame(
        [(i + 1, u, 6, f"2026-11-0{1 + i % 8} 00:00:00", s, h) for i, (u, s, h) in enumerate(rows)],
        "page_id long, url string, batch_id long, fetched_at string, status int, html string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_latest_fetch_prefers_usable_then_latest(spark):
    pages = _crawl(spark, [
        ("u1", 200, "<p>old</p>"),
        ("u1", 500, None),
        ("u1", 200, "<p>new</p>"),
        ("u2", 404, "<p>gone</p>"),
        ("U1", 200, "<p>case</p>"),
    ])
    got = {r["url"]: (r["html"], r["n_fetches"]) for r in pg.latest_fetch_per_url(pages).collect()}
    assert got == {"u1": ("<p>new</p>", 3), "U1": ("<p>case</p>", 1)}
    verdicts = {r["page_id"]: r["verdict"] for r in pg.page_intake_validation(pages).collect()}
    assert verdicts == {1: "superseded", 2: "http_error", 3: "ok", 4: "http_error", 5: "ok"}


def test_categories_listings_and_links(spark):
    pages = _crawl(spark, [
        (BASE + "/glossary", 200, INDEX),
        (BASE + "/glossary/b", 200, LISTING),
        (BASE + "/glossary/b?page=1", 200, "<table><tbody><tr><td><a href='/content/3'>3</a></td></tr></tbody></table>"),
    ])
    cats = ex.extract_categories(pages).collect()
    assert sorted((r["category"], r["n_items"], r["link"]) for r in cats) == [
        ("B", 12, BASE + "/glossary/b"), ("E", 7, BASE + "/glossary/e")]
    listings = ex.parsed_listings(pages)
    urls = ex.expand_listing_pages(cat.latest_categories(ex.extract_categories(pages)),
                                   ex.extract_last_page(listings))
    assert sorted(r["url"] for r in urls.collect()) == [
        BASE + "/glossary/b", BASE + "/glossary/b?page=1", BASE + "/glossary/b?page=2", BASE + "/glossary/e"]
    links = ex.extract_item_links(urls, listings).collect()
    assert sorted((r["link"], r["seq"]["page_no"], r["seq"]["link_pos"]) for r in links) == [
        (BASE + "/content/1", 0, 0), (BASE + "/content/1", 0, 3), (BASE + "/content/2", 0, 1),
        (BASE + "/content/3", 1, 0)]
    rejects = ex.extract_rejects(ex.parsed_spans(pages), urls, listings).collect()
    assert sorted((r["reason"], r["pos"]) for r in rejects) == [
        ("anchor_no_href", 2), ("span_bad_count", 2), ("span_bad_count", 3), ("span_no_anchor", 1)]


def test_diff_categories_pairs(spark):
    schema = "site string, category string, cat_pos int, n_items long, link string"
    stored = spark.createDataFrame([
        ("s", "b", 0, 2, "/b"), ("s", "c", 1, 2, "/c"), ("s", "d", 2, 5, "/d"), ("s", "e", 3, 2, "/e"),
        ("s", "g", 4, 2, "/g"), ("s", "h", 5, 2, "/h")], schema)
    current = spark.createDataFrame([
        ("s", "a", 0, 1, "/a"), ("s", "b", 1, 3, "/b"), ("s", "c", 2, 2, "/c"), ("s", "d", 3, 4, "/z"),
        ("s", "e", 4, 2, "/f"), ("s", "h", 5, 9, "/h"), ("s", "h", 6, 2, "/h")], schema)
    got = cat.diff_categories(cat.latest_categories(current), cat.latest_categories(stored))
    assert sorted((r["category"], r["change"]) for r in got.collect()) == [
        ("a", "new"), ("b", "grown"), ("e", "grown")]


def test_a_search_by_tag_passes_over_other_elements(monkeypatch):
    page = htmltree.parse("<div><p class=a>1<b><p class='a b'>2</b></p></div><br><p>3")
    in_order = [e for e in htmltree.iter_elements(page) if e.name == "p"]
    monkeypatch.setattr(htmltree, "iter_elements", lambda node: pytest.fail("walks the whole page"))
    assert htmltree.find_all(page, "p") == in_order and len(in_order) == 3
    assert htmltree.find_all(page, "p", "a") == in_order[:2] and htmltree.find_first(page, "h1") is None
