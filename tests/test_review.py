"""Reviews and site layouts, on small records and pages invented for the tests."""

import pytest
from pyspark.sql import functions as F

from versemill.operators import pages as pg
from versemill.operators import review
from versemill.profile import SiteProfile
from versemill.sources.tables import ARCHIVE_SCHEMA

PAGES = "page_id long, url string, batch_id long, fetched_at timestamp, status int, html string"


def _crawl(spark, rows):
    numbered = [(i, url, 6, None, status, html) for i, (url, status, html) in enumerate(rows)]
    return spark.createDataFrame(numbered, PAGES).withColumn("fetched_at", F.timestamp_seconds("page_id"))


def _records(spark, rows):
    return spark.createDataFrame(
        [("s", category, link, (1, 0, 0, i), title, None, None, "Z", None, None, lyrics)
         for i, (category, link, title, lyrics) in enumerate(rows)], ARCHIVE_SCHEMA)


def _no_list(spark):
    return spark.createDataFrame([], "link string")


def test_intake_verdicts(spark):
    pages = _crawl(spark, [("s", 200, "old"), ("s", 200, "new"), ("s", 500, "error"),
                           ("t", 200, "text"), ("t", 200, " \n"), ("u", 200, None)])
    got = {r["page_id"]: r["verdict"] for r in pg.page_intake_validation(pages).collect()}
    assert got == {0: "superseded", 1: "ok", 2: "http_error", 3: "superseded", 4: "no_body", 5: "no_body"}


def test_marker_cuts(spark):
    records = _records(spark, [("A", "/1 ", "t", "<p>Koeplet 2: hey</p><p>la</p>"), ("A", "/1", "t", "<p>couplet 2: hey</p>"),
                               ("A", "/2", "t", "<p>Refrein</p>"), ("A", "/3", "t", None), ("A", "/4", "t", "refr.")])
    got = [tuple(r) for r in review.marker_cuts(records, _no_list(spark)).collect()]
    assert ("Couplet", "2: hey", 2, 1, "/1") in got
    assert all(cut for _, cut, *_ in got)


def test_withdrawn_items(spark):
    records = _records(spark, [("A", "/kept", "t", ""), ("A", "/gone ", "t", ""), ("B", "/gone", "t", ""), ("A", "/lost", "t", "")])
    pages = _crawl(spark, [("/gone", 200, "x"), ("/gone", 404, "x"), ("a", 200, "x"), ("b", 500, None)])
    categories = spark.createDataFrame([("s", "A"), ("s", "B")], "site string, category string")
    urls = spark.createDataFrame([("s", "A", "a"), ("s", "B", "b")], "site string, category string, url string")
    links = spark.createDataFrame([("s", "/kept")], "site string, link string")
    got = {r["link"]: tuple(r)[2:] for r in review.withdrawn_items(records, pages, categories, urls, links).collect()}
    assert got == {"/gone": (["A", "B"], 404, False), "/lost": (["A"], None, True)}
    assert review.withdrawn_items(records, pages, categories.limit(0), urls, links).count() == 0


def test_unsorted_listings(spark):
    titles = {"A": ["a", "B", "b", "é"], "B": ["c", "a", "b", "A"], "C": ["a"]}
    rows = [("s", c, f"/{c}{i}", (6, 0, i // 2, i % 2), t) for c, ts in titles.items() for i, t in enumerate(ts)]
    links = spark.createDataFrame(
        rows, "site string, category string, link string, seq struct<batch_id:long,cat_pos:int,page_no:int,link_pos:int>, title string")
    assert [tuple(r) for r in review.unsorted_listings(links.repartition(3)).collect()] == [("s", "B", 4, 2, "/B1")]


def test_corpus_credits(spark):
    corpus = _records(spark, [("A", "/2", "t", "la"), ("B", "/2 ", "t", "la"), ("A", "/1", None, "la"), ("A", "/3", "t", ""),
                              ("A", "/4", "t", None)])
    (row,) = review.corpus_credits(corpus).collect()
    assert row["n_rows"] == 3
    assert [(s["link"], s["title"]) for s in row["sources"]] == [("/1", None), ("/2", "t")]


def test_unknown_profile_keys_are_errors():
    with pytest.raises(ValueError, match="titel_tag"):
        SiteProfile.from_spec({"titel_tag": "h2"})
