"""Readers for the crawl, archive and review tables, and the exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQ_TYPE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("cat_pos", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("link_pos", T.IntegerType()),
    ]
)

RECORD_FIELDS = ("title", "tekst", "muziek", "zang", "album", "plaats", "lyrics")
ARCHIVE_COLUMNS = ("site", "category", "link", "seq") + RECORD_FIELDS
CORPUS_COLUMNS = ("title", "tekst", "muziek", "zang", "album", "plaats", "author", "lyrics")

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("seq", SEQ_TYPE),
    ]
    + [T.StructField(c, T.StringType()) for c in RECORD_FIELDS]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("cat_pos", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("n_items", T.LongType()),
        T.StructField("link", T.StringType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crawl_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_pages")


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_records")


def category_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_snapshots")


def blocked_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blocked_links")


def known_chars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "known_chars")


def read_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """The exclusion list exactly as written: one row per line, nothing trimmed or decoded.

    A ``.parquet`` path is read as a one-column table; anything else as a plain
    text file with one entry per line.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("link")
    return spark.read.text(path).withColumnRenamed("value", "link")


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A table without rows. ``createDataFrame`` would keep a second set of Python workers alive on every executor just to read it."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def empty_archive(spark: SparkSession) -> DataFrame:
    return empty_table(spark, ARCHIVE_SCHEMA)


def empty_snapshots(spark: SparkSession) -> DataFrame:
    return empty_table(spark, SNAPSHOT_SCHEMA)
