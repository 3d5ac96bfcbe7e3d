"""Listing pages reachable through pager links, breadth first.

Each round joins the newest frontier to the pager links of its pages and
keeps targets not reached before; the frontier is checkpointed so lineage
stays one round deep. Rounds equal the largest hop count, not the number
of pages, and every round is a distributed join.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.operators.pages import url_path


def listing_reachability(categories: DataFrame, listings: DataFrame) -> DataFrame:
    """(site, category, url, hops, has_page) for every listing URL reached from a category link.

    Only pager hrefs equal to the category's path, or starting with that path
    followed by '?', are followed; hops is the fewest steps from the category link.
    """
    edges = listings.select(
        F.col("url").alias("_from"), F.explode("pager_hrefs").alias("_href")
    ).checkpoint(eager=True)
    keys = ["site", "category", "url"]
    start = categories.select(
        "site",
        "category",
        url_path("link").alias("_path"),
        F.col("link").alias("url"),
        F.lit(0).alias("hops"),
    ).checkpoint(eager=True)
    reached = start
    frontier = start
    for hops in count(1):
        step = (
            frontier.join(edges, frontier["url"] == edges["_from"])
            .filter((F.col("_href") == F.col("_path")) | F.col("_href").startswith(F.concat("_path", F.lit("?"))))
            .select("site", "category", "_path", F.concat("site", "_href").alias("url"))
            .distinct()
        )
        fresh = step.join(reached.select(*keys), keys, "left_anti").withColumn("hops", F.lit(hops))
        fresh = fresh.checkpoint(eager=True)
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh
    with_page = listings.select(F.col("url").alias("_page"))
    return reached.join(with_page, reached["url"] == with_page["_page"], "left").select(
        *keys, "hops", F.col("_page").isNotNull().alias("has_page")
    )
