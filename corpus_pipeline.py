"""From raw documents to packed training sequences, one written table after each stage.

Every stage takes (spark, docs, folder): the documents that the stage before it kept, and the folder
with the labels. All stages but the last return documents with their columns unchanged.

Every row is judged by itself, also where its id is missing or repeats. A null text counts as empty, and empty
texts are copies of each other. Of equal or near-identical rows the one with the smallest id stays; rows
that have no id of their own come after all others, so of a row given twice one stays. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from versemill.llm.tables import documents, with_row_key, written
from versemill.sources.tables import read_table


def _only(docs: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The documents whose key is among the ids in ``kept``, without the key."""
    return docs.join(kept.select(F.col("doc_id").alias(key)), key, "left_semi").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels)
    keyed, key = with_row_key(docs)
    return _only(keyed, model.score(keyed, key).where(F.col("score") < toxicity.TOXIC_FROM), key)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    keyed, key = with_row_key(docs)
    return _only(keyed, exact_dedup.exact_duplicates(keyed, key).where("kept"), key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-identical texts."""
    keyed, key = with_row_key(docs)
    return _only(keyed, simhash.near_duplicates(keyed, key).where("doc_id = component_id"), key)


def mix_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thins out text of poor quality until good text has at least its target share of the tokens."""
    keyed, key = with_row_key(docs)
    labels = jobs.quality_labels(spark, folder).withColumnRenamed("doc_id", key)
    mixed = mixing.mix(keyed, labels, jobs.QUALITY_TARGETS, key, at_least="good")
    return _only(keyed, mixed.where("copies > 0"), key)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_quality),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the folder's documents and returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
