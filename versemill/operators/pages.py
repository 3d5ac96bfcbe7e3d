"""Fetched responses: page kinds, the current page of each URL, and crawl health.

``latest_pages`` is the one place that decides which response later jobs
treat as a URL's page: one grouped aggregate by URL, which also counts every
fetch of the URL, usable or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.text import SQL_STRIP_CHARS, strip_ws
from versemill.profile import DEFAULT_PROFILE, SiteProfile


def site_of(url: Column | str) -> Column:
    """Base URL: everything before the third '/'."""
    return F.substring_index(_c(url), "/", 3)


def url_path(url: Column | str) -> Column:
    """The part of the URL after its site."""
    u = _c(url)
    return F.substr(u, F.char_length(site_of(u)) + 1)


def page_kind(url: Column | str, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    rest = url_path(url)
    idx = profile.index_path
    return (
        F.when(rest == F.lit(idx), F.lit("index"))
        .when(rest.startswith(idx + "/") | rest.startswith(idx + "?"), F.lit("listing"))
        .otherwise(F.lit("item"))
    )


def is_usable(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_pages(pages: DataFrame, kinds: tuple[str, ...] | None = None,
                 profile: SiteProfile = DEFAULT_PROFILE, with_html: bool = True) -> DataFrame:
    """The chosen usable response of every URL, with batch_id kept for link positions.

    A grouped max over the narrow columns (usable, fetched_at, page_id, ...) picks the latest usable
    fetch (ties: greatest page_id) with partial aggregation, so many refetches of one URL are folded before
    the shuffle. The bodies of the chosen fetches are looked up afterwards by a hash join, so
    no body is ever sorted. ``kinds`` restricts to index, listing or item URLs first; all fetches of one URL
    share its kind, so the choice per URL is unchanged. Without ``with_html`` no body is fetched (html is NULL).
    """
    src = pages.select("page_id", "url", "batch_id", "fetched_at", "status", "html")
    if kinds is not None:
        src = src.filter(page_kind("url", profile).isin(list(kinds)))
    best = F.max(F.struct("usable", "fetched_at", "page_id", "batch_id"))
    chosen = (
        src.select("url", is_usable(src).alias("usable"), "fetched_at", "page_id", "batch_id")
        .groupBy("url")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_fetches"))
        .filter(F.col("_best.usable"))
        .select("url", "_best.page_id", "_best.batch_id", "_best.fetched_at", "n_fetches")
    )
    if with_html:
        bodies = src.filter(is_usable(src)).select("url", "page_id", "html")
        chosen = bodies.join(chosen.hint("shuffle_hash"), ["url", "page_id"])
    else:
        chosen = chosen.withColumn("html", F.lit(None).cast("string"))
    return chosen.select("url", "page_id", "batch_id", "fetched_at", "html", "n_fetches")


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """One row per URL with a usable fetch: the latest such fetch (ties: greatest page_id)."""
    return latest_pages(pages).select("url", "page_id", "fetched_at", "html", "n_fetches")


def page_intake_validation(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every response with its site, kind and verdict (http_error, no_body, superseded, ok).

    Bodies are reduced to a flag before any shuffle, and a URL's responses are never gathered:
    a grouped maximum finds the current one, which is then looked up by its page_id.
    """
    no_body = F.col("html").isNull() | (strip_ws("html") == F.lit(""))
    rows = pages.select("page_id", "url", "status", no_body.alias("_no_body"))
    current = latest_pages(pages, profile=profile, with_html=False).select("page_id", F.lit(True).alias("_current"))
    verdict = (
        F.when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("_no_body"), F.lit("no_body"))
        .when(F.col("_current").isNull(), F.lit("superseded"))
        .otherwise(F.lit("ok"))
    )
    return rows.join(current, "page_id", "left").select(
        "page_id",
        "url",
        site_of("url").alias("site"),
        page_kind("url", profile).alias("kind"),
        "status",
        verdict.alias("verdict"),
    )


def write_intake(pages: DataFrame, validation: DataFrame, out_dir: str) -> None:
    """Quarantine every response that is not 'ok'; write the 'ok' ones as the clean page table."""
    tagged = pages.join(validation.select("page_id", "site", "kind", "verdict"), "page_id")
    tagged.filter(F.col("verdict") != "ok").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    tagged.filter(F.col("verdict") == "ok").drop("verdict").write.mode("overwrite").parquet(
        f"{out_dir}/clean_pages"
    )


def fetch_status_summary(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Responses, distinct URLs and missing bodies per (site, kind, status)."""
    return (
        pages.select(
            site_of("url").alias("site"),
            page_kind("url", profile).alias("kind"),
            "status",
            "url",
            "html",
            "fetched_at",
        )
        .groupBy("site", "kind", "status")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("url").alias("n_urls"),
            F.sum(F.when(F.col("html").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_html"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def fetched_urls(pages: DataFrame) -> DataFrame:
    """(url, usable, n_fetches): whether any fetch of the URL is usable, and how many there were."""
    return pages.select("url", is_usable(pages).alias("usable")).groupBy("url").agg(
        F.max("usable").alias("usable"), F.count(F.lit(1)).alias("n_fetches"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The same results in SQL (DuckDB dialect), used to check the Spark jobs, over the crawl_pages table.
_SQL_SITE = "array_to_string(string_split(url, '/')[1:3], '/')"

LATEST_FETCH_PER_URL_SQL = """
SELECT url, page_id, fetched_at, html, n_fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
         row_number() OVER (PARTITION BY url
           ORDER BY (status = 200 AND html IS NOT NULL) DESC, fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages) t
WHERE rn = 1 AND status = 200 AND html IS NOT NULL
"""

PAGE_INTAKE_VALIDATION_SQL = f"""
WITH r AS (
  SELECT *, {_SQL_SITE} AS site,
         row_number() OVER (PARTITION BY url
           ORDER BY (status = 200 AND html IS NOT NULL) DESC, fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages)
SELECT page_id, url, site,
  CASE WHEN substr(url, length(site) + 1) = '/glossary' THEN 'index'
       WHEN starts_with(substr(url, length(site) + 1), '/glossary/')
         OR starts_with(substr(url, length(site) + 1), '/glossary?') THEN 'listing'
       ELSE 'item' END AS kind,
  status,
  CASE WHEN status <> 200 THEN 'http_error'
       WHEN html IS NULL OR trim(html, {SQL_STRIP_CHARS}) = '' THEN 'no_body'
       WHEN rn <> 1 THEN 'superseded'
       ELSE 'ok' END AS verdict
FROM r
"""

FETCH_STATUS_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {_SQL_SITE} AS site FROM crawl_pages),
k AS (
  SELECT *, CASE WHEN substr(url, length(site) + 1) = '/glossary' THEN 'index'
       WHEN starts_with(substr(url, length(site) + 1), '/glossary/')
         OR starts_with(substr(url, length(site) + 1), '/glossary?') THEN 'listing'
       ELSE 'item' END AS kind
  FROM r)
SELECT site, kind, status, count(*) AS n_rows, count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE html IS NULL) AS n_null_html,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM k GROUP BY site, kind, status
"""
