"""The training corpus: blocklist, cleaning, lower-casing, and its JSON Lines exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.markup import clean_text, corpus_text
from versemill.functions.text import code_point_length, content_hash, lower_text, strip_ws
from versemill.operators.blocklist import exclude_blocklisted
from versemill.operators.extract import item_pages, with_item_fields
from versemill.profile import DEFAULT_PROFILE, SiteProfile
from versemill.session import broadcast_if_small, ship_package
from versemill.sources.tables import CORPUS_COLUMNS


def corpus_columns(lyrics: Column, profile: SiteProfile = DEFAULT_PROFILE) -> list[Column]:
    """title .. plaats unchanged, author copied from the performer (zang), clean lyrics."""
    return [
        F.col("title"),
        F.col("tekst"),
        F.col("muziek"),
        F.col("zang"),
        F.col("album"),
        F.col("plaats"),
        F.col("zang").alias("author"),
        corpus_text(lyrics, profile).alias("lyrics"),
    ]


def build_corpus(records: DataFrame, blocklist: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One corpus row per record not on the exclusion list; repeats stay.

    ``keep`` names archive columns to carry along (such as site or seq).
    """
    ship_package(records.sparkSession)
    kept = exclude_blocklisted(records, blocklist)
    return kept.select(*corpus_columns(F.col("lyrics"), profile), *[F.col(c) for c in keep])


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Replace ``path`` with UTF-8 JSON Lines; every key written, NULL as null, non-ASCII as is."""
    corpus.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_corpus_per_site(corpus: DataFrame, path: str) -> None:
    """One JSON Lines folder per site; only the folders of the sites in ``corpus`` are replaced."""
    (
        corpus.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .partitionBy("site")
        .json(path)
    )


def since_batch(records: DataFrame, from_batch: int) -> DataFrame:
    return records.filter(F.col("seq.batch_id") >= F.lit(from_batch))


def with_global_position(df: DataFrame, order: list[Column], checkpoint: bool = True) -> DataFrame:
    """Sort ``df`` and add pos, its 1-based position, without gathering rows in one task.

    Rows are range-partitioned and sorted; each row's rank inside its
    partition comes from monotonically_increasing_id, and the partitions'
    offsets from their row counts (one small row per partition).
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_rid", F.monotonically_increasing_id())
    if checkpoint:
        ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_rid"), 33)).withColumn(
        "_local", F.col("_rid") - F.shiftleft(F.col("_part"), 33)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("pos", F.col("_offset") + F.col("_local") + 1)
        .drop("_rid", "_part", "_local", "_offset")
    )


def _running():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def ordered_corpus(records: DataFrame, blocklist: DataFrame,
                   profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The corpus in archive insertion order, with pos.

    Sites in code-point order; in a site, categories by their smallest seq in the
    whole archive, blocked records included;
    in a category, rows by seq. Category minima come from a grouped
    aggregate joined back; they are few, and broadcast when their measured size allows,
    so a large category is never gathered in one task.
    """
    kept = exclude_blocklisted(records, blocklist)
    first_seq = records.groupBy("site", "category").agg(F.min("seq").alias("_cat_seq"))
    keyed = kept.join(broadcast_if_small(first_seq), ["site", "category"])
    order = [F.col("site"), F.col("_cat_seq"), F.col("category"), F.col("seq"), F.col("link")]
    positioned = with_global_position(keyed, order)
    return positioned.select(*corpus_columns(F.col("lyrics"), profile), "pos")


def corpus_size_by_site(corpus_with_site: DataFrame) -> DataFrame:
    """Per site: rows, NULL lyrics, characters (LF and CR excluded) and lines."""
    lyr = F.col("lyrics")
    lines = F.char_length(lyr) - F.char_length(F.replace(lyr, F.lit("\n"), F.lit(""))) + 1
    return corpus_with_site.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lyr.isNull()).alias("n_null"),
        F.coalesce(F.sum(code_point_length(lyr)), F.lit(0)).cast("bigint").alias("n_chars"),
        F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def exact_duplicate_lyrics(records: DataFrame, blocklist: DataFrame,
                           profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Groups of distinct stripped links whose clean, lower-cased lyrics are identical.

    One pass: texts are hashed where they are cleaned, and only (hash, link)
    pairs are shuffled; a group's link list is its output. Records without text
    lose their link before grouping, so their group gathers nothing, and are dropped
    after it: a filter on the cleaned text itself would be pushed below the
    projection and clean every text twice.
    """
    kept = exclude_blocklisted(records, blocklist)
    hashed = kept.select(
        strip_ws("link").alias("link"), content_hash(corpus_text("lyrics", profile)).alias("lyrics_md5")
    )
    empty_md5 = "d41d8cd98f00b204e9800998ecf8427e"
    has_text = F.col("lyrics_md5").isNotNull() & (F.col("lyrics_md5") != empty_md5)
    hashed = hashed.select("lyrics_md5", F.when(has_text, F.col("link")).alias("link"))
    # The flag is an aggregate, so this filter stays above the aggregation.
    no_text = F.max(F.col("lyrics_md5").isNull() | (F.col("lyrics_md5") == empty_md5))
    return (
        hashed.groupBy("lyrics_md5")
        .agg(F.sort_array(F.collect_set("link")).alias("links"), no_text.alias("_no_text"))
        .withColumn("n_links", F.size("links").cast("bigint"))
        .filter(~F.col("_no_text") & (F.col("n_links") >= 2))
        .select("lyrics_md5", "n_links", "links")
    )


def clean_page_text(pages: DataFrame, blocklist: DataFrame,
                    profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Clean, lower-cased training text of every current item page not on the list."""
    items = item_pages(pages, profile).select(F.col("url").alias("link"), "html")
    allowed = exclude_blocklisted(items, blocklist)
    parsed = with_item_fields(allowed, profile=profile)
    return parsed.select(
        F.col("link").alias("url"),
        "title",
        lower_text(clean_text("body_html", profile)).alias("text"),
    )


CORPUS_FIELDS = CORPUS_COLUMNS
