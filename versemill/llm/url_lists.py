"""Judges every capture of a web page by the URL lists that were in force when it was fetched.

List entries are dated: an entry applies from the time it was listed until it was
taken off. Captures meet the intervals of their own URL, hosts and paths in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.llm.tables import written
from versemill.session import broadcast_if_small


def _parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host without port or final dot, and the path; both empty for other strings."""
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:]*+)(?::[0-9]*+)?([^?#]*+)"
    host = F.rtrim(F.lower(F.regexp_extract(url, pattern, 1)), F.lit("."))
    return host, F.regexp_extract(url, pattern, 2)


def url_keys(url: Column) -> Column:
    """Every list key that covers a URL: (kind, value) for its host and parent domains, its path's folders, and itself."""
    host, path = _parts(url)
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(
        F.lit("domain").alias("kind"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("value")))
    paths = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.struct(
        F.lit("path").alias("kind"), F.concat(host, F.array_join(F.slice(folders, 1, i), "/")).alias("value")))
    own = F.array(F.struct(F.lit("url").alias("kind"), url.alias("value")))
    return F.array_distinct(F.when(host == "", own).otherwise(F.concat(domains, paths, own)))


def validity(entries: DataFrame) -> DataFrame:
    """(kind, value, since, until) intervals of (kind, value, at, listed) entries; ``until`` is exclusive, null if open.

    Of entries for one key at one time, being listed wins. An entry that only repeats the state before it starts
    no new interval. Entries with a null in any of these columns don't count.
    """
    dated = entries.dropna(subset=["kind", "value", "at", "listed"]).groupBy("kind", "value", "at").agg(
        F.max("listed").alias("listed"))
    in_time = Window.partitionBy("kind", "value").orderBy("at")
    changes = dated.withColumn("before", F.lag("listed", 1, False).over(in_time)).where("listed <> before")
    return changes.withColumn("until", F.lead("at").over(in_time)).where("listed").select(
        "kind", "value", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per capture: its id, url, fetched_at, allowed, entries (how many applied) and first_entry.

    ``captures`` has an id, url and fetched_at. An entry of kind ``domain`` covers a host
    and its subdomains, ``path`` a host's path and all below it, ``url`` one exact URL.
    A capture is allowed when no entry applied at its fetch time; so is one without a URL or time.
    ``first_entry`` (kind, value, since) is the one listed longest. Each capture is judged by its own fetch time, also
    where ids are repeated. An empty table gives no rows; other columns are ignored.

    Intervals whose measured size allows it are sent to every task, so that a domain with very many captures, or the top-level
    domain that all of its captures ask for, gathers nothing. A longer list is joined by key, where
    adaptive execution splits a key with very many captures.
    """
    seen = captures.select(F.col(id_col).alias("_id"), "url", "fetched_at")
    asked = seen.select("url", "fetched_at").dropna().distinct()
    intervals = broadcast_if_small(written(validity(entries), "intervals"))
    met = (
        asked.select("url", "fetched_at", F.inline(url_keys(F.col("url"))))
        .join(intervals, ["kind", "value"])
        .where("fetched_at >= since and (until is null or fetched_at < until)")
        .groupBy("url", "fetched_at")
        .agg(F.countDistinct("kind", "value").alias("entries"), F.min(F.struct("since", "kind", "value")).alias("first_entry"))
    )
    return seen.join(met, ["url", "fetched_at"], "left").select(
        F.col("_id").alias(id_col), "url", "fetched_at", F.col("entries").isNull().alias("allowed"),
        F.coalesce("entries", F.lit(0)).alias("entries"), "first_entry")
