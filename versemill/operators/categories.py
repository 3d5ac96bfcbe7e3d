"""Category snapshots: collapsing repeated headings, the stored state, and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_categories(categories: DataFrame, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """One row per (keys..., category): smallest cat_pos; n_items and link of the greatest cat_pos."""
    return categories.groupBy(*keys, "category").agg(
        F.min("cat_pos").alias("cat_pos"),
        F.max_by(F.struct("n_items", "link"), "cat_pos").alias("_last"),
    ).select(*keys, "category", "cat_pos", "_last.n_items", "_last.link")


def stored_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of each site's greatest batch_id: (site, batch_id, cat_pos, category, n_items, link)."""
    newest = snapshots.groupBy("site").agg(F.max("batch_id").alias("_newest"))
    return (
        snapshots.join(newest, "site")
        .filter(F.col("batch_id") == F.col("_newest"))
        .select("site", "batch_id", "cat_pos", "category", "n_items", "link")
    )


def _grown(n, link, old_n, old_link):
    return F.struct(n, link) > F.struct(old_n, old_link)


def diff_categories(current: DataFrame, stored: DataFrame, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """New and grown categories of sites that have a stored snapshot.

    grown compares the pair (n_items, link): a larger count, or an equal count
    with a later link in code-point order. Shrunk or removed ones give no row.
    """
    old = stored.select(
        *keys,
        "category",
        F.col("n_items").alias("old_n_items"),
        F.col("link").alias("old_link"),
    )
    has_state = stored.select(*keys).distinct()
    joined = current.join(has_state, list(keys), "left_semi").join(
        old, [*keys, "category"], "left"
    )
    change = F.when(F.col("old_n_items").isNull() & F.col("old_link").isNull(), F.lit("new")).when(
        _grown(F.col("n_items"), F.col("link"), F.col("old_n_items"), F.col("old_link")),
        F.lit("grown"),
    )
    return (
        joined.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(*keys, "category", "cat_pos", "n_items", "link", "old_n_items", "old_link", "change")
    )


def categories_to_visit(current: DataFrame, stored: DataFrame, full: bool = False) -> DataFrame:
    """Categories the next sync crawls: (site, category, cat_pos, link, n_items, reason).

    A site without a stored snapshot is visited whole ('first_run'); otherwise
    only its new or grown categories. With ``full`` every current category is
    visited ('full').
    """
    cols = ["site", "category", "cat_pos", "link", "n_items"]
    if full:
        return current.select(*cols, F.lit("full").alias("reason"))
    has_state = stored.select("site").distinct()
    first = current.join(has_state, "site", "left_anti").select(*cols, F.lit("first_run").alias("reason"))
    delta = diff_categories(current, stored).select(*cols, F.col("change").alias("reason"))
    return first.unionByName(delta)


def snapshot_history_diff(snapshots: DataFrame) -> DataFrame:
    """For each saved batch after a site's first: categories new or grown since the previous save."""
    per_batch = latest_categories(snapshots, keys=("site", "batch_id"))
    batches = snapshots.select("site", "batch_id").distinct()
    prev = batches.withColumn(
        "prev_batch", F.lag("batch_id").over(Window.partitionBy("site").orderBy("batch_id"))
    ).filter(F.col("prev_batch").isNotNull())
    current = per_batch.join(prev, ["site", "batch_id"])
    old = per_batch.select(
        "site",
        F.col("batch_id").alias("prev_batch"),
        "category",
        F.col("n_items").alias("old_n_items"),
        F.col("link").alias("old_link"),
    )
    joined = current.join(old, ["site", "prev_batch", "category"], "left")
    change = F.when(F.col("old_n_items").isNull() & F.col("old_link").isNull(), F.lit("new")).when(
        _grown(F.col("n_items"), F.col("link"), F.col("old_n_items"), F.col("old_link")),
        F.lit("grown"),
    )
    return (
        joined.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("site", "batch_id", "category", "n_items", "old_n_items", "change")
    )


# The same results in SQL (DuckDB dialect), used to check the Spark jobs, over category_snapshots.
STORED_SNAPSHOT_SQL = """
SELECT site, batch_id, cat_pos, category, n_items, link
FROM category_snapshots s
WHERE batch_id = (SELECT max(batch_id) FROM category_snapshots t WHERE t.site = s.site)
"""

LATEST_CATEGORIES_SQL = f"""
WITH s AS ({STORED_SNAPSHOT_SQL})
SELECT site, category, min(cat_pos) AS cat_pos,
       arg_max(n_items, cat_pos) AS n_items, arg_max(link, cat_pos) AS link
FROM s GROUP BY site, category
"""

SNAPSHOT_HISTORY_DIFF_SQL = """
WITH lc AS (
  SELECT site, batch_id, category, min(cat_pos) AS cat_pos,
         arg_max(n_items, cat_pos) AS n_items, arg_max(link, cat_pos) AS link
  FROM category_snapshots GROUP BY site, batch_id, category),
b AS (SELECT DISTINCT site, batch_id FROM category_snapshots),
p AS (SELECT site, batch_id, lag(batch_id) OVER (PARTITION BY site ORDER BY batch_id) AS prev FROM b)
SELECT c.site, c.batch_id, c.category, c.n_items, o.n_items AS old_n_items,
       CASE WHEN o.category IS NULL THEN 'new' ELSE 'grown' END AS change
FROM lc c
JOIN p ON c.site = p.site AND c.batch_id = p.batch_id AND p.prev IS NOT NULL
LEFT JOIN lc o ON o.site = c.site AND o.batch_id = p.prev AND o.category = c.category
WHERE o.category IS NULL
   OR c.n_items > o.n_items OR (c.n_items = o.n_items AND c.link > o.link)
"""
