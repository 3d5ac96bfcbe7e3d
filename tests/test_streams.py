"""Streams end with the rows of the batch jobs over the same pages, late and repeated arrivals included."""

import re

import pytest
from pyspark.sql import functions as F

from versemill.operators import census
from versemill.plans import jobs
from versemill.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _arrive(spark, folder, source, first, last):
    """Appends one slice of the crawl, by arrival number, to the stream's source folder."""
    pages = read_table(spark, folder, "crawl_pages")
    share = F.col("page_id") / pages.agg(F.max("page_id")).first()[0]
    pages.where((share > first) & (share <= last)).write.mode("append").parquet(source)


def test_census_counts_rows_and_occurrences(spark):
    rows = spark.createDataFrame([("b", "aab"), ("a", "a\n"), ("c", None), ("d", "")], "link string, text string")
    found = census.char_census_with_rows(rows, "text", "link").orderBy("ch").collect()
    assert [tuple(r) for r in found] == [("a", 97, 3, 2, "a"), ("b", 98, 1, 1, "b")]


def test_census_of_odd_rows(spark):
    rows = [(None, "😀a😀\r\n"), ("b", "a😀"), ("b", "a😀"), ("c", "\n"), ("d", "é.e\u0301.")]
    found = census.char_census_with_rows(spark.createDataFrame(rows, "link string, text string"), "text", "link").collect()
    assert sorted((r["ch"], r["n"], r["n_records"], r["example_link"]) for r in found) == [
        (".", 2, 1, "d"), ("a", 3, 3, "b"), ("e", 1, 1, "d"), ("é", 1, 1, "d"), ("\u0301", 1, 1, "d"), ("😀", 4, 3, "b")]


def test_census_makes_a_row_for_each_different_character_only(spark, capsys):
    rows = spark.createDataFrame([("a", "aaab")], "link string, text string")
    census.char_census_with_rows(rows, "text", "link").explain()
    assert "Generate explode(array_distinct(" in capsys.readouterr().out
