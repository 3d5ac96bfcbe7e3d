"""Archive maintenance and audits: compaction, coverage, completeness, change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions.markup import corpus_text
from versemill.functions.text import SQL_STRIP_CHARS, content_hash, strip_ws
from versemill.operators.categories import latest_categories, stored_snapshot
from versemill.operators.extract import item_pages, with_item_fields
from versemill.profile import DEFAULT_PROFILE, SiteProfile
from versemill.sources.tables import RECORD_FIELDS


def archive_dedupe(archive: DataFrame) -> DataFrame:
    """One record per (site, category, stripped link): its smallest seq, and n_copies.

    A grouped min over struct(seq, fields...) keeps a row carrying the smallest
    seq (rows tied on seq: the smallest fields, NULL first); partial aggregation folds repeats before the shuffle, so a large
    group of copies never lands whole in one task.
    """
    keyed = archive.withColumn("link", strip_ws("link"))
    return keyed.groupBy("site", "category", "link").agg(
        F.min(F.struct("seq", *RECORD_FIELDS)).alias("_first"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select("site", "category", "link", "_first.*", "n_copies")


def cross_category_items(archive: DataFrame) -> DataFrame:
    """Stripped links stored under two or more categories of one site."""
    keyed = archive.select("site", strip_ws("link").alias("link"), "category")
    per_cat = keyed.groupBy("site", "link", "category").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_cat.groupBy("site", "link")
        .agg(
            F.count(F.lit(1)).alias("n_categories"),
            F.sort_array(F.collect_list("category")).alias("categories"),
            F.sum("_n").cast("bigint").alias("n_rows"),
        )
        .filter(F.col("n_categories") >= 2)
    )


def distinct_links(archive: DataFrame) -> DataFrame:
    """(site, category, n_stored): distinct stripped links per category."""
    return (
        archive.select("site", "category", strip_ws("link").alias("link"))
        .groupBy("site", "category")
        .agg(F.countDistinct("link").alias("n_stored"))
    )


def approx_distinct_links(archive: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(site, category, n_links_est) from HyperLogLog sketches (about 0.8% standard error)."""
    return (
        archive.select("site", "category", strip_ws("link").alias("link"))
        .groupBy("site", "category")
        .agg(F.hll_sketch_agg("link", lg_config_k).alias("_sketch"))
        .select(
            "site",
            "category",
            F.round(F.hll_sketch_estimate("_sketch")).cast("bigint").alias("n_links_est"),
        )
    )


def category_coverage(archive: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Shown count against archived distinct links, per category on either side."""
    shown = latest_categories(stored_snapshot(snapshots)).select("site", "category", "n_items")
    stored = distinct_links(archive)
    return shown.join(stored, ["site", "category"], "full").select(
        "site",
        "category",
        "n_items",
        F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored"),
        (F.col("n_items") - F.coalesce("n_stored", F.lit(0))).alias("gap"),
    )


def record_completeness(archive: DataFrame) -> DataFrame:
    """Per site: rows, and how often each field is NULL or empty; lyrics missing or 'None'."""
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for c in ("title", "tekst", "muziek", "zang", "album", "plaats"):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}_null"))
        aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"n_{c}_empty"))
    aggs.append(
        F.count_if(F.col("lyrics").isNull() | (F.col("lyrics") == F.lit("None"))).alias("n_no_lyrics")
    )
    return archive.groupBy("site").agg(*aggs)


def lyrics_hashes(archive: DataFrame) -> DataFrame:
    return archive.select("category", "link", content_hash("lyrics").alias("lyrics_md5"))


def _stored_with_current_page(archive: DataFrame, pages: DataFrame,
                              profile: SiteProfile, how: str) -> DataFrame:
    """Compacted records joined to the current page of their stripped link, page parsed.

    Only pages that match a stored record are parsed; page fields are ``new_*``.
    """
    stored = archive_dedupe(archive)
    current = item_pages(pages, profile).select(
        F.col("url").alias("_url"), F.col("batch_id").alias("_page_batch"), F.col("html").alias("_html")
    )
    joined = stored.join(current, stored["link"] == current["_url"], how)
    return with_item_fields(joined, html_col="_html", profile=profile, prefix="new_")


def changed_items(archive: DataFrame, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Stored songs whose current page gives other clean lyrics than the archived copy."""
    joined = _stored_with_current_page(archive, pages, profile, "inner")
    hashed = joined.select(
        "site",
        "category",
        "link",
        content_hash(corpus_text("lyrics", profile)).alias("old_md5"),
        content_hash(corpus_text("new_body_html", profile)).alias("new_md5"),
    )
    # Keys are unique here; the aggregate keeps the filter from being pushed
    # below the cleaning, which would clean every text twice.
    per_key = hashed.groupBy("site", "category", "link").agg(
        F.first("old_md5").alias("old_md5"), F.first("new_md5").alias("new_md5")
    )
    return per_key.filter(~F.col("old_md5").eqNullSafe(F.col("new_md5")))


def refresh_changed_records(archive: DataFrame, pages: DataFrame,
                            profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The compacted archive with re-fetched pages merged in, and a changed flag per record.

    A record with a current page takes that page's fields, body and batch_id
    when any of them differs from what is stored; other records stay. Stored lyrics
    'None' equal a page without a body element.
    """
    joined = _stored_with_current_page(archive, pages, profile, "left")
    pairs = [(c, f"new_{c}") for c in ("title", *profile.field_columns)] + [("lyrics", "new_body_html")]
    differs = F.lit(False)
    for old, new in pairs:
        stored = F.nullif(F.col(old), F.lit("None")) if old == "lyrics" else F.col(old)
        differs = differs | ~stored.eqNullSafe(F.col(new))
    changed = F.col("_url").isNotNull() & differs
    merged = [F.when(changed, F.col(new)).otherwise(F.col(old)).alias(old) for old, new in pairs]
    seq = F.when(
        changed,
        F.struct(
            F.col("_page_batch").alias("batch_id"),
            F.col("seq.cat_pos").alias("cat_pos"),
            F.col("seq.page_no").alias("page_no"),
            F.col("seq.link_pos").alias("link_pos"),
        ),
    ).otherwise(F.col("seq"))
    return joined.select("site", "category", "link", seq.alias("seq"), *merged, changed.alias("changed"))


# The same results in SQL (DuckDB dialect), used to check the Spark jobs, over archive_records and category_snapshots.
ARCHIVE_DEDUPE_SQL = f"""
WITH k AS (SELECT *, trim(link, {SQL_STRIP_CHARS}) AS stripped FROM archive_records),
r AS (
  SELECT *, count(*) OVER (PARTITION BY site, category, stripped) AS n_copies,
         row_number() OVER (PARTITION BY site, category, stripped
           ORDER BY seq, title NULLS FIRST, tekst NULLS FIRST, muziek NULLS FIRST, zang NULLS FIRST,
                    album NULLS FIRST, plaats NULLS FIRST, lyrics NULLS FIRST) AS rn
  FROM k)
SELECT site, category, stripped AS link, seq, title, tekst, muziek, zang, album, plaats, lyrics, n_copies
FROM r WHERE rn = 1
"""

CROSS_CATEGORY_ITEMS_SQL = f"""
SELECT site, trim(link, {SQL_STRIP_CHARS}) AS link, count(DISTINCT category) AS n_categories,
       list_sort(list(DISTINCT category)) AS categories, count(*) AS n_rows
FROM archive_records GROUP BY 1, 2 HAVING count(DISTINCT category) >= 2
"""

CATEGORY_COVERAGE_SQL = f"""
WITH st AS (
  SELECT * FROM category_snapshots s
  WHERE batch_id = (SELECT max(batch_id) FROM category_snapshots t WHERE t.site = s.site)),
shown AS (SELECT site, category, arg_max(n_items, cat_pos) AS n_items FROM st GROUP BY site, category),
arc AS (SELECT site, category, count(DISTINCT trim(link, {SQL_STRIP_CHARS})) AS n_stored
        FROM archive_records GROUP BY site, category)
SELECT coalesce(s.site, a.site) AS site, coalesce(s.category, a.category) AS category, s.n_items,
       coalesce(a.n_stored, 0)::BIGINT AS n_stored, s.n_items - coalesce(a.n_stored, 0) AS gap
FROM shown s FULL OUTER JOIN arc a ON s.site = a.site AND s.category = a.category
"""

RECORD_COMPLETENESS_SQL = "SELECT site, count(*) AS n_records, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}_null, count(*) FILTER (WHERE {c} = '') AS n_{c}_empty"
    for c in ("title", "tekst", "muziek", "zang", "album", "plaats")
) + ", count(*) FILTER (WHERE lyrics IS NULL OR lyrics = 'None') AS n_no_lyrics FROM archive_records GROUP BY site"

CONTENT_HASH_SQL = "SELECT category, link, md5(lyrics) AS lyrics_md5 FROM archive_records"
