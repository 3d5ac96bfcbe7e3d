"""Import of archives kept in the project's nested single-file JSON form.

One file per site: ``{"count": [{CATEGORY: [N_ITEMS, LINK]}, ...],
"links": {CATEGORY: [{title, tekst, muziek, zang, album, plaats, lyrics, link}, ...]}}``.
Metadata fields are strings or ``false`` when missing; a page without a body
stored the text ``None``. Fields are read as variants so that ``false`` and
the text "false" stay apart, and map entries keep the file's key order.

``read_archive_json`` reads files of any layout, each by one task, as a file is one JSON document.
``read_indented_archives`` reads files indented by four spaces, as the project always wrote them. There a
line's depth tells what it is, so a file of any size is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from versemill.session import written

_FIELDS = ("title", "tekst", "muziek", "zang", "album", "plaats")

ARCHIVE_JSON_SCHEMA = (
    "count array<map<string, array<variant>>>, "
    "links map<string, array<struct<title: variant, tekst: variant, muziek: variant, zang: variant, "
    "album: variant, plaats: variant, lyrics: string, link: string>>>"
)


def _text_or_null(v):
    """A JSON string as text; false, null or anything else as NULL."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def _site(link):
    return F.substring_index(F.ltrim(link), "/", 3)


def read_archive_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, categories) of every archive file under ``path``.

    records: (site, category, link, pos, title .. plaats, lyrics), pos being
    the record's index in its category list; categories: (site, cat_pos,
    category, n_items, link) from the count list. A missing path or a file
    without ``links`` gives no records; an unreadable file fails the job.
    """
    try:
        docs = spark.read.schema(ARCHIVE_JSON_SCHEMA).option("multiLine", True).option(
            "mode", "FAILFAST"
        ).json(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        empty = spark.createDataFrame([], "site string")
        return (
            empty.selectExpr("site", "cast(null as string) category", "cast(null as string) link",
                             "cast(null as int) pos", *[f"cast(null as string) {c}" for c in _FIELDS],
                             "cast(null as string) lyrics").limit(0),
            empty.selectExpr("site", "cast(null as int) cat_pos", "cast(null as string) category",
                             "cast(null as bigint) n_items", "cast(null as string) link").limit(0),
        )
    doc = docs.withColumn("_doc", F.monotonically_increasing_id())
    per_cat = doc.select("_doc", F.posexplode(F.map_entries("links")).alias("_cpos", "_entry"))
    recs = per_cat.select(
        "_doc",
        F.col("_entry.key").alias("category"),
        F.posexplode("_entry.value").alias("pos", "_r"),
    )
    lyrics = F.col("_r.lyrics")
    records = recs.select(
        _site(F.col("_r.link")).alias("site"),
        "category",
        F.col("_r.link").alias("link"),
        F.col("pos").cast("int").alias("pos"),
        *[_text_or_null(F.col(f"_r.{c}")).alias(c) for c in _FIELDS],
        F.when(lyrics != F.lit("None"), lyrics).alias("lyrics"),
    )
    counts = doc.select(F.posexplode("count").alias("cat_pos", "_m")).select(
        "cat_pos", F.explode(F.map_entries("_m")).alias("_e")
    )
    link = F.variant_get(F.col("_e.value")[1], "$", "string")
    categories = counts.select(
        _site(link).alias("site"),
        F.col("cat_pos").cast("int").alias("cat_pos"),
        F.col("_e.key").alias("category"),
        F.variant_get(F.col("_e.value")[0], "$", "bigint").alias("n_items"),
        link.alias("link"),
    )
    return records, categories


def read_indented_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records, categories) as ``read_archive_json`` gives them, from files indented by four spaces.

    Lines are read in blocks of files. Records and categories are counted within each block, and a row a
    block carries the counts and the category on to the next, so that no task holds a whole file. A line
    that the layout doesn't have, or a file without its last line, fails the job.
    """
    name = r'^"((?:[^"\\]|\\.)*+)": '
    text, depth = F.col("text"), F.col("depth")
    bare = F.regexp_replace(F.trim("value"), ",$", "")

    def decoded(json):
        return F.when(json.startswith('"'), F.from_json(F.concat(F.lit("["), json, F.lit("]")), "array<string>")[0])

    key = F.when(text.rlike(name), decoded(F.concat(F.lit('"'), F.regexp_extract(text, name, 1), F.lit('"'))))
    known = text.rlike(r'(?s)^(?:[\[\]{}]+|".*|-?[0-9.]+|false|true|null|)$') & (depth % 4 == 0) & (depth <= 16)
    try:
        read = spark.read.text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return read_archive_json(spark, path)
    lines = written(
        read.select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"), bare.alias("text"),
            (F.length("value") - F.length(F.ltrim("value"))).alias("depth"))
        .select("file", "block", "line", "depth", F.when(known, text).otherwise(F.raise_error(
            F.concat(F.lit("not a line of an indented archive: "), text))).alias("text"), key.alias("key")),
        "archive-lines")
    so_far = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    named = F.col("key").isNotNull()
    lines = (
        lines.withColumn("record", F.count(F.when((depth == 12) & text.startswith("{"), 1)).over(so_far))
        .withColumn("entry", F.count(F.when((depth == 12) & named, 1)).over(so_far))
        .withColumn("within", F.last(F.when((depth == 8) & named, F.struct(F.col("key").alias("category"), "record")), True).over(so_far))
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    closed = F.max("closed").over(Window.partitionBy("file"))
    blocks = (
        lines.groupBy("file", "block").agg(
            F.max("record").alias("records"), F.max("entry").alias("entries"), F.max_by("within", "line").alias("last"),
            F.max((depth == 0) & (text == "}")).alias("closed"))
        .withColumn("records_before", F.coalesce(F.sum("records").over(before), F.lit(0)))
        .withColumn("entries_before", F.coalesce(F.sum("entries").over(before), F.lit(0)))
        .withColumn("last", F.when(F.col("last").isNotNull(), F.struct(
            "last.category", (F.col("last.record") + F.col("records_before")).alias("record"))))
        .select("file", "block", "entries_before", F.last("last", True).over(before).alias("carried"), F.when(
            closed, F.col("records_before")).otherwise(F.raise_error(F.lit("an archive file ends early"))).alias("records_before"))
    )
    placed = lines.join(blocks, ["file", "block"]).select(
        "file", "depth", "text", "key", (F.col("record") + F.col("records_before")).alias("record"),
        (F.col("entry") + F.col("entries_before")).alias("entry"),
        F.coalesce(F.when(F.col("within").isNotNull(), F.struct(
            "within.category", (F.col("within.record") + F.col("records_before")).alias("record"))), "carried").alias("within"))
    value = decoded(F.regexp_replace(text, name, ""))
    fields = {f: F.max(F.when(F.col("key") == f, value)) for f in (*_FIELDS, "lyrics", "link")}
    records = placed.where((depth == 16) & named).groupBy("file", "record").agg(
        F.max("within").alias("within"), *[v.alias(f) for f, v in fields.items()]
    ).select(
        _site(F.col("link")).alias("site"), "within.category", "link",
        (F.col("record") - F.col("within.record") - 1).cast("int").alias("pos"), *_FIELDS,
        F.nullif("lyrics", F.lit("None")).alias("lyrics"))
    entries = placed.where(((depth == 12) & named) | ((depth == 16) & ~named)).groupBy("file", "entry").agg(
        F.max("key").alias("category"), F.max(F.when(depth == 16, text.try_cast("bigint"))).alias("n_items"),
        F.max(F.when(depth == 16, decoded(text))).alias("link"))
    return records, entries.select(
        _site(F.col("link")).alias("site"), (F.col("entry") - 1).cast("int").alias("cat_pos"), "category", "n_items", "link")
