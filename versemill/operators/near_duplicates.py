"""Songs whose clean lyrics are nearly equal, found by the word sequences they share.

Two texts that share most of their sequences also share one among the rarest of
each. So only those few are joined, rarest first, and every pair that meets is measured
exactly: no pair is missed, and a chorus line that many songs hold brings few together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.functions.markup import corpus_text
from versemill.functions.text import STRIP_CHARS, content_hash, strip_ws
from versemill.operators.blocklist import exclude_blocklisted
from versemill.profile import DEFAULT_PROFILE, SiteProfile
from versemill.session import written

SHINGLE_WORDS = 3
MIN_PERCENT = 80
_WHITE_SPACE = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in STRIP_CHARS) + "]+"


def _shingles(words: Column) -> Column:
    """Hashes of the distinct sequences of successive words; a shorter text is one sequence."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    each = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) >= SHINGLE_WORDS, F.array_distinct(each)).when(
        F.size(words) > 0, F.array(F.xxhash64(words)))


def _distinct_texts(records: DataFrame, blocklist: DataFrame, profile: SiteProfile) -> DataFrame:
    """(id, md5, link, shingles, n) of every different text that has words."""
    texts = exclude_blocklisted(records, blocklist).select(
        strip_ws("link").alias("link"), corpus_text("lyrics", profile).alias("text"))
    # Written before any filter: a filter on cleaned text would be pushed down and clean it twice.
    songs = written(
        texts.select("link", content_hash("text").alias("md5"),
                     F.filter(F.split("text", _WHITE_SPACE), lambda w: w != "").alias("words"))
        .select("link", "md5", _shingles(F.col("words")).alias("shingles")), "songs")
    different = songs.where("size(shingles) > 0").groupBy("md5").agg(
        F.min("link").alias("link"), F.first("shingles").alias("shingles"))
    return written(different.select(F.monotonically_increasing_id().alias("id"), "*", F.size("shingles").alias("n")), "texts")


def _rarest(texts: DataFrame) -> DataFrame:
    """(id, n, shingle): of each text, so many of its rarest shingles that a similar text shares one."""
    rows = texts.select("id", "n", F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    ranked = rows.join(common, "shingle").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("ranked"))
    must_share = F.ceil(F.col("n") * MIN_PERCENT / 100).cast("int")
    return ranked.select("id", "n", F.inline(F.slice("ranked", F.lit(1), F.col("n") - must_share + 1))).where(
        "texts > 1").select("id", "n", "shingle")


def near_duplicate_lyrics(records: DataFrame, blocklist: DataFrame,
                          profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Pairs of different texts that share at least ``MIN_PERCENT`` of their word sequences.

    (md5_a, md5_b, link_a, link_b, similarity), md5_a being the smaller; a text's link is the smallest that
    has it. Equal texts count as one. Texts without words and records on the exclusion list are left out.
    """
    texts = _distinct_texts(records, blocklist, profile)
    rarest = written(_rarest(texts), "rarest")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c == "shingle" else f"{c}_{name}") for c in df.columns])

    met = side(rarest, "a").join(side(rarest, "b"), "shingle").where(
        (F.col("id_a") < F.col("id_b"))
        & (100 * F.least("n_a", "n_b") >= MIN_PERCENT * F.greatest("n_a", "n_b"))
    ).select("id_a", "id_b").distinct()
    both = met.join(side(texts, "a"), "id_a").join(side(texts, "b"), "id_b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    measured = both.select(
        *[F.struct(F.col(f"md5_{s}").alias("md5"), F.col(f"link_{s}").alias("link")).alias(s) for s in "ab"],
        shared.alias("shared"), (F.col("n_a") + F.col("n_b") - shared).alias("all"))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return measured.where(100 * F.col("shared") >= MIN_PERCENT * F.col("all")).select(
        first["md5"].alias("md5_a"), second["md5"].alias("md5_b"), first["link"].alias("link_a"),
        second["link"].alias("link_b"), (F.col("shared") / F.col("all")).alias("similarity"))
