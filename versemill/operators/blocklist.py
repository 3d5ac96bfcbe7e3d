"""The exclusion list: exact filtering, a compact approximate filter, and an audit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.functions.text import SQL_STRIP_CHARS, lower_text, strip_ws
from versemill.session import DEFAULT_BROADCAST_BYTES, broadcast_if_small


def exclude_blocklisted(records: DataFrame, blocklist: DataFrame,
                        max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Records whose link is not exactly (byte for byte) a line of the list; repeats kept."""
    lines = blocklist.select("link").distinct()
    return records.join(broadcast_if_small(lines, max_broadcast_bytes), "link", "left_anti").select(
        *records.columns
    )


def _meaning(link):
    """What a hand-written line and a stored link have in common: no outer white space, lower case, https."""
    return F.regexp_replace(lower_text(strip_ws(link)), r"\Ahttp://", "https://")


def resolve_exclusions(lines: DataFrame, links: DataFrame) -> DataFrame:
    """(link, exact, lines) of every stored link that some line of a hand-written list means.

    Upper case, outer white space and http for https don't matter; percent-encoding isn't decoded. ``link`` is
    as stored, so the result serves as an exclusion list that misses nothing the lines mean.
    ``lines`` are the different lines that mean it, as written; ``exact`` tells whether one equals it.
    """
    written = lines.select(F.col("link").alias("_line"), _meaning("link").alias("_meaning")).dropna().distinct()
    stored = links.select("link", _meaning("link").alias("_meaning")).dropna().distinct()
    found = stored.join(broadcast_if_small(written), "_meaning")
    return found.groupBy("link").agg(
        F.max(F.col("_line") == F.col("link")).alias("exact"), F.sort_array(F.collect_list("_line")).alias("lines"))


def unresolved_lines(lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """The different lines (link) that mean no stored link, for a person to correct."""
    return lines.distinct().join(resolved.select(F.explode("lines").alias("link")), "link", "left_anti")


# Bits per entry and hash count for a false-positive rate of about 0.3%.
_BITS_PER_ENTRY = 12
_HASHES = 8
# Bits of one bitmap bucket (the fixed size of Spark's bitmap aggregates).
_BUCKET_BITS = 32768


def _bucket(link, n_buckets: int):
    return F.pmod(F.xxhash64(link), F.lit(n_buckets))


def _bit_offsets(link):
    """A link's bits, all within its bucket, by double hashing of a second 64-bit hash."""
    h = F.xxhash64(F.lit("bits"), link)
    first, step = h.bitwiseAND(F.lit(_BUCKET_BITS - 1)), F.shiftright(h, 20).bitwiseAND(F.lit(_BUCKET_BITS - 1))
    return [F.pmod(first + i * step.bitwiseOR(F.lit(1)), F.lit(_BUCKET_BITS)) for i in range(_HASHES)]


def bloom_filter(lines: DataFrame, n_buckets: int) -> DataFrame:
    """A Bloom filter of the lines as (bucket, bits) bitmap rows.

    Its size is fixed by the number of buckets, not by the records it is applied to.
    """
    positions = lines.select(
        _bucket(F.col("link"), n_buckets).alias("bucket"), F.explode(F.array(*_bit_offsets(F.col("link")))).alias("pos"))
    return positions.groupBy("bucket").agg(F.bitmap_construct_agg("pos").alias("bits"))


def _bit_is_set(bits, offset):
    byte = F.conv(F.hex(F.substring(bits, (offset / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (offset % 8).cast("int")) == 1, F.lit(False))


def approx_exclude_blocklisted(records: DataFrame, blocklist: DataFrame,
                               max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Drop records whose link may be on the list, using a Bloom filter of the list.

    No blocked link passes; about 0.3% of the other links are dropped too, and
    equal links always share one fate. The filter takes 1.5 bytes a line; it is
    broadcast up to ``max_broadcast_bytes`` and joined by shuffle beyond, with the same result.
    """
    lines = blocklist.select("link").distinct()
    n_buckets = max(1, math.ceil(lines.count() * _BITS_PER_ENTRY / _BUCKET_BITS))
    bits = bloom_filter(lines, n_buckets).select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    if n_buckets * _BUCKET_BITS // 8 <= max_broadcast_bytes:
        bits = F.broadcast(bits)
    hit = F.lit(True)
    for offset in _bit_offsets(F.col("link")):
        hit = hit & _bit_is_set(F.col("_bits"), offset)
    joined = records.withColumn("_bucket", _bucket(F.col("link"), n_buckets)).join(bits, "_bucket", "left")
    return joined.filter(~hit).select(*records.columns)


def blocklist_hits(archive: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per distinct line: occurrences, exact archive matches, and near matches.

    A near match differs from the line but equals it once both are stripped
    and lower-cased: a line with no exact but some near matches is probably mistyped.
    """
    lines = blocklist.groupBy("link").agg(F.count(F.lit(1)).alias("n_lines"))
    lines = lines.withColumn("_norm", lower_text(strip_ws("link")))
    stored = (
        archive.groupBy(F.col("link").alias("_stored"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_norm", lower_text(strip_ws("_stored")))
    )
    joined = lines.join(stored, "_norm", "left")
    exact = F.col("_stored") == F.col("link")
    return joined.groupBy("link", "n_lines").agg(
        F.coalesce(F.sum(F.when(exact, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(~exact, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_near"),
    ).select("link", "n_lines", "n_records", "n_near")


# The same results in SQL (DuckDB dialect), used to check the Spark jobs, over archive_records and blocked_links.
READ_BLOCKLIST_SQL = "SELECT link FROM blocked_links"

EXCLUDE_BLOCKLISTED_SQL = """
SELECT a.* FROM archive_records a
WHERE NOT EXISTS (SELECT 1 FROM blocked_links b WHERE b.link = a.link)
"""

BLOCKLIST_HITS_SQL = f"""
WITH l AS (SELECT link, count(*) AS n_lines FROM blocked_links GROUP BY link)
SELECT l.link, l.n_lines,
  (SELECT count(*) FROM archive_records a WHERE a.link = l.link) AS n_records,
  (SELECT count(*) FROM archive_records a
    WHERE a.link <> l.link
      AND lower(trim(a.link, {SQL_STRIP_CHARS})) = lower(trim(l.link, {SQL_STRIP_CHARS}))) AS n_near
FROM l
"""
