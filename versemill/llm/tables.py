"""Shared table helpers of the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.session import new_run_dir
from versemill.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage at a table that survives lost executors, and fixes
    row numbers that depend on how rows were dealt to tasks.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Stands for a missing id where rows pass through pandas, which would turn a column with nulls into
# floating-point numbers and so round large ids.
_NO_ID = -(1 << 63)


def known_id(column: Column) -> Column:
    return F.coalesce(column.cast("long"), F.lit(_NO_ID))


def real_id(column: Column) -> Column:
    """The id that ``known_id`` was given."""
    return F.nullif(column, F.lit(_NO_ID))


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` with a whole number that no two rows share, and the name of its column.

    A row keeps its id as its key where no other row has that id. Rows without an id and rows whose id
    repeats get numbers above all ids; only these rows are written, which fixes their numbers. Where there
    are such rows, ids must lie below 2^62.
    """
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    keyed = docs.withColumn(key, F.col(id_col).cast("long"))
    ids = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    shared = F.col(key).isNull() | (F.col("n") > 1)
    found = ids.agg(F.max(key).alias("largest"), F.count_if(shared).alias("shared")).first()
    if not found["shared"]:
        return keyed, key
    repeated = written(ids.where(shared).select(key).dropna(), "repeated-ids")
    own = keyed.join(repeated, key, "left_anti").where(F.col(key).isNotNull()).select(*keyed.columns)
    others = keyed.join(repeated, key, "left_semi").select(*keyed.columns).unionByName(keyed.where(F.col(key).isNull()))
    first = max(found["largest"] or 0, 0) + 1
    numbered = written(others.withColumn(key, F.lit(first).cast("long") + F.monotonically_increasing_id()), "numbered-rows")
    return own.unionByName(numbered), key


def text_bytes(column: str) -> Column:
    """UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
