"""Reviews of songs and listings: withdrawn songs, text lost to markers, unsorted listings, credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions.markup import markup_to_nfc_text
from versemill.functions.text import content_hash, fix_punctuation, lower_text, replace_characters, strip_ws, unify_markers
from versemill.operators.blocklist import exclude_blocklisted
from versemill.operators.corpus import with_global_position
from versemill.profile import DEFAULT_PROFILE, SiteProfile


def withdrawn_items(records: DataFrame, pages: DataFrame, categories: DataFrame, listing_urls: DataFrame,
                    item_links: DataFrame) -> DataFrame:
    """Stored songs that none of their site's listings shows any more: (site, link, categories, last_status, sure).

    last_status is the HTTP status of the newest response to the song's URL. A song isn't ``sure`` to be gone
    while a listing page of one of its categories is missing. Sites without a readable index give no rows.
    """
    stored = records.select("site", strip_ws("link").alias("link"), "category").distinct()
    gone = stored.join(categories.select("site").distinct(), "site", "left_semi").join(
        item_links.select("site", "link").distinct(), ["site", "link"], "left_anti")
    usable = pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select("url").distinct()
    unseen = listing_urls.join(usable, "url", "left_anti").select("site", "category").distinct()
    songs = (
        gone.join(unseen.withColumn("_unseen", F.lit(True)), ["site", "category"], "left")
        .groupBy("site", "link")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"), F.count("_unseen").alias("_unseen"))
    )
    newest = pages.groupBy(F.col("url").alias("link")).agg(
        F.max(F.struct("fetched_at", "page_id", "status"))["status"].alias("last_status"))
    return songs.join(newest, "link", "left").select(
        "site", "link", "categories", "last_status", (F.col("_unseen") == 0).alias("sure"))


def marker_cuts(records: DataFrame, blocklist: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """What the cleaning cuts after chorus and verse markers: (marker, cut, n, n_links, example_link)."""
    text = unify_markers(fix_punctuation(replace_characters(markup_to_nfc_text("lyrics"), profile)), profile)
    line = F.lit(profile.marker_line())
    lines = exclude_blocklisted(records.select("link", "lyrics"), blocklist).select(
        strip_ws("link").alias("link"), F.explode(F.regexp_extract_all(text, line, F.lit(0))).alias("_line"))
    cuts = lines.select("link", F.regexp_extract("_line", profile.marker_line(), 1).alias("marker"),
                        strip_ws(F.regexp_extract("_line", profile.marker_line(), 2)).alias("cut"))
    # Counted by link first, so that a cut found in very many songs is added up before it is shuffled.
    by_link = cuts.filter(F.col("cut") != "").groupBy("marker", "cut", "link").agg(F.count(F.lit(1)).alias("n"))
    return by_link.groupBy("marker", "cut").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_links"), F.min("link").alias("example_link"))


def unsorted_listings(item_links: DataFrame) -> DataFrame:
    """Listings with links out of title order: (site, category, n_links, n_unsorted, first_link).

    A link is compared with the one before it by position in one global order, so that no listing,
    however long, is gathered in a task. Case and outer white space of titles don't matter.
    """
    order = [F.col("site"), F.col("category"), F.col("seq.page_no"), F.col("seq.link_pos")]
    rows = with_global_position(item_links.withColumn("title", lower_text("title")), order)
    before = rows.select((F.col("pos") + 1).alias("pos"), F.struct("site", "category").alias("_listing"),
                         F.col("title").alias("_before"))
    smaller = (F.col("_listing") == F.struct("site", "category")) & (F.col("title") < F.col("_before"))
    return (
        rows.join(before, "pos", "left")
        .withColumn("_unsorted", F.coalesce(smaller, F.lit(False)))
        .groupBy("site", "category")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_if("_unsorted").alias("n_unsorted"),
            F.min_by("link", F.when(F.col("_unsorted"), F.col("pos"))).alias("first_link"),
        )
        .filter(F.col("n_unsorted") > 0)
    )


def corpus_credits(corpus: DataFrame) -> DataFrame:
    """The songs and makers behind each distinct text of a corpus that keeps its links: (lyrics_md5, n_rows, sources)."""
    source = F.struct(strip_ws("link").alias("link"), "title", "tekst", "muziek", "zang")
    return (
        corpus.filter(F.col("lyrics") != "")
        .groupBy(content_hash("lyrics").alias("lyrics_md5"), source.alias("source"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("lyrics_md5")
        .agg(F.sum("n").alias("n_rows"), F.sort_array(F.collect_list("source")).alias("sources"))
    )
