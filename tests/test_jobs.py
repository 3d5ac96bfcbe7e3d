"""Laws and small cases of the table jobs; the larger ones run over the sf0.001 tables."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from versemill.operators import archive as arc
from versemill.operators import blocklist as bl
from versemill.operators import census
from versemill.operators import corpus as cor
from versemill.plans import jobs
from versemill.session import new_run_dir
from versemill.sources.tables import read_table

ARCHIVE_DDL = (
    "site string, category string, link string, "
    "seq struct<batch_id:long,cat_pos:int,page_no:int,link_pos:int>, title string, tekst string, "
    "muziek string, zang string, album string, plaats string, lyrics string"
)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rec(link, cat="A", seq=(1, 0, 0, 0), lyrics="<p>la</p>", zang="Z"):
    return ("s", cat, link, seq, "t", None, None, zang, None, None, lyrics)


def test_exclude_is_exact(spark):
    recs = spark.createDataFrame([_rec("/x"), _rec("/x/"), _rec("/X"), _rec("/x")], ARCHIVE_DDL)
    blocked = spark.createDataFrame([("/x",), ("/x",), ("",)], "link string")
    assert sorted(r["link"] for r in bl.exclude_blocklisted(recs, blocked).collect()) == ["/X", "/x/"]


def test_char_census_counts_code_points(spark):
    df = spark.createDataFrame([("b a\r\n",), ("aB",), ("",), (None,), ("\U0001f600",)], "t string")
    got = {r["ch"]: (r["codepoint"], r["n"]) for r in census.char_census(df, "t").collect()}
    assert got == {" ": (32, 1), "B": (66, 1), "a": (97, 2), "b": (98, 1), "\U0001f600": (0x1F600, 1)}


def test_census_sum_equals_text_length(spark, small):
    corpus = jobs._corpus(spark, small)
    total = corpus.select(F.sum(F.char_length(F.translate("lyrics", "\n\r", "")))).first()[0]
    assert census.char_census(corpus, "lyrics").select(F.sum("n")).first()[0] == total


def test_approx_census_bounds(spark, small):
    corpus = jobs._corpus(spark, small)
    exact = {r["codepoint"]: r["n"] for r in census.char_census(corpus, "lyrics").collect()}
    approx = {r["codepoint"]: r["n"] for r in census.approx_char_census(corpus, "lyrics").collect()}
    total = sum(exact.values())
    for cp, n in exact.items():
        if n >= total / 100000:
            assert cp in approx
    for cp, n in approx.items():
        assert exact.get(cp, 0) <= n <= exact.get(cp, 0) + total / 100000


def test_approx_exclude_is_a_superset_filter(spark, small):
    recs, blocked = read_table(spark, small, "archive_records"), read_table(spark, small, "blocked_links")
    exact = bl.exclude_blocklisted(recs, blocked).groupBy("link").count().collect()
    approx = {r["link"]: r["count"] for r in bl.approx_exclude_blocklisted(recs, blocked).groupBy("link").count().collect()}
    kept = {r["link"]: r["count"] for r in exact}
    assert set(approx) <= set(kept)
    assert all(approx[k] == kept[k] for k in approx)
    assert sum(kept.values()) - sum(approx.values()) <= 0.01 * sum(kept.values()) + 1


def test_approx_distinct_within_five_percent(spark, small):
    recs = read_table(spark, small, "archive_records")
    exact = {(r["site"], r["category"]): r["n_stored"] for r in arc.distinct_links(recs).collect()}
    approx = {(r["site"], r["category"]): r["n_links_est"] for r in arc.approx_distinct_links(recs).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_corpus_json_lines_keep_nulls_and_unicode(spark):
    recs = spark.createDataFrame([_rec("/1", lyrics="<p>Zèng É</p>", zang=None)], ARCHIVE_DDL)
    corpus = cor.build_corpus(recs, spark.createDataFrame([], "link string"))
    out = new_run_dir(spark, "test-corpus")
    cor.write_corpus(corpus, out)
    text = "".join(
        open(os.path.join(out, f), encoding="utf8").read() for f in os.listdir(out) if f.endswith(".json")
    )
    row = json.loads(text.strip())
    assert row == {"title": "t", "tekst": None, "muziek": None, "zang": None, "album": None,
                   "plaats": None, "author": None, "lyrics": "zèng é"}
    assert "zèng é" in text


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    got = cor.with_global_position(df, [F.col("k")]).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 5001))
    assert all(r["pos"] == r["k"] + 1 for r in got)


def test_blog_post_scores_rank_blocked_items_high(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = jobs.blog_post_scorer(spark, folder).toPandas()
    assert scores["score"].between(0, 1).all()
    pos, neg = scores[scores.label == 1]["score"], scores[scores.label == 0]["score"]
    ranks = scores["score"].rank()
    auc = (ranks[scores.label == 1].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.8


def test_full_recheck_includes_incremental(spark, small):
    inc = {(r["category"], r["link"]) for r in jobs.sync_incremental(spark, small).collect()}
    full = {(r["category"], r["link"]) for r in jobs.sync_full_recheck(spark, small).collect()}
    assert inc <= full


def test_python_gets_long_pages_in_small_batches(spark, data_dir):
    rows_at_once = F.pandas_udf(lambda texts: pd.Series([len(texts)] * len(texts)), "int")
    pages = spark.range(0, 5_000, 1, 1).select(F.repeat(F.lit("a"), 4_000).alias("html"))  # 20 MB
    jobs.clean_page_text(spark, f"{data_dir}/sf0.001")
    assert pages.select(rows_at_once("html").alias("n")).agg(F.max("n")).first()[0] < 2_000
