"""Character censuses: what characters a text column holds, and which are new.

Texts are split into code points (splitting at an empty pattern keeps characters outside
the BMP whole, and takes no regex match for each), exploded, and
counted with partial aggregation: each task pre-counts its own characters
before the shuffle, so the exchange carries at most one row per distinct
character per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.session import broadcast_if_small


def code_points(text: Column) -> Column:
    """Array of the text's code points, LF and CR left out; NULL if there are none."""
    return F.split(F.nullif(F.translate(text, "\n\r", ""), F.lit("")), "")


def char_census(df: DataFrame, col: str) -> DataFrame:
    """(ch, codepoint, n) for every code point of ``col``, case-sensitive, sorted by code point."""
    chars = df.select(F.explode(code_points(F.col(col))).alias("ch"))
    return (
        chars.groupBy("ch")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("ch", F.ascii("ch").alias("codepoint"), "n")
        .orderBy("codepoint")
    )


def char_census_with_rows(df: DataFrame, col: str, link_col: str) -> DataFrame:
    """(ch, codepoint, n, n_records, example_link): occurrences, rows holding it, smallest link.

    A row gives each of its different code points once, with the times it occurs there: what the text is
    shorter by without it. These are far fewer than its characters, and a join that picks some code points from the
    census runs before the texts are searched for them.
    """
    text = F.col("_text")
    chars = df.select(F.col(link_col).alias("_link"), F.col(col).alias("_text")).select(
        "_link", "_text", F.explode(F.array_distinct(code_points(text))).alias("ch"))
    times = F.char_length(text) - F.char_length(F.replace(text, F.col("ch"), F.lit("")))
    return chars.select("ch", "_link", times.alias("_n")).groupBy("ch").agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("_link").alias("example_link"),
    ).select("ch", F.ascii("ch").alias("codepoint"), "n", "n_records", "example_link")


def unreviewed(census: DataFrame, known: DataFrame) -> DataFrame:
    """Census rows whose character is not among the reviewed ones (exact match)."""
    return census.join(broadcast_if_small(known.select("ch")), "ch", "left_anti")


def chars_by_batch(df: DataFrame, col: str, batch_col: Column) -> DataFrame:
    """(ch, codepoint, first_batch, n_first, n_total): the batch that first brought each character."""
    per_batch = (
        df.select(batch_col.alias("_batch"), F.explode(code_points(F.col(col))).alias("ch"))
        .groupBy("ch", "_batch")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_batch.groupBy("ch").agg(
        F.min("_batch").alias("first_batch"),
        F.min_by("_n", "_batch").alias("n_first"),
        F.sum("_n").cast("bigint").alias("n_total"),
    ).select("ch", F.ascii("ch").alias("codepoint"), "first_batch", "n_first", "n_total")


def approx_char_census(df: DataFrame, col: str, max_items: int = 1_000_000, k: int = 100_000) -> DataFrame:
    """Estimated census from one frequent-items sketch (bounded memory per task).

    Estimates are upper bounds; with ``max_items`` tracked the error is at most
    about 3.5/max_items of all counted characters, and every character above
    that share is reported.
    """
    chars = df.select(F.explode(code_points(F.col(col))).alias("ch"))
    top = chars.agg(F.expr(f"approx_top_k(ch, {int(k)}, {int(max_items)})").alias("_top"))
    return (
        top.select(F.inline("_top"))
        .select(F.col("item").alias("ch"), F.ascii("item").alias("codepoint"), F.col("count").cast("bigint").alias("n"))
        .orderBy("codepoint")
    )


# The same results in SQL (DuckDB dialect), used to check the Spark jobs: census of the stored titles.
TITLE_CENSUS_SQL = """
SELECT ch, unicode(ch) AS codepoint, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(title, '(?s).')) AS ch FROM archive_records WHERE title IS NOT NULL)
WHERE ch NOT IN (chr(10), chr(13))
GROUP BY ch ORDER BY codepoint
"""
