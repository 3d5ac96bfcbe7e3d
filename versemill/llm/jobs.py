"""Training-data jobs: each reads its whole table from a folder and returns a row for every result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versemill.llm import exact_dedup, lexical_search, mixing, neighbours, packing, page_text, personal_data, simhash, toxicity, whitening
from versemill.llm import training_order as shards
from versemill.llm.tables import documents
from versemill.sources.tables import read_table

QUALITY_TARGETS = {"good": 0.95, "poor": 0.05}


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out third."""
    docs, doc_id = documents(spark, folder), F.col("doc_id")
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out(doc_id))
    scores = toxicity.fit_toxicity(docs, labels).score(docs)
    return scores.select("doc_id", toxicity.held_out(doc_id).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain): the reviewed quality of labelled documents as a domain name."""
    quality = F.col("quality")
    return read_table(spark, folder, "labels").select(
        "doc_id", F.when(quality == 1, "good").when(quality == 0, "poor").alias("domain"))


def quality_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring text of good quality to at least 95% of the training tokens."""
    return mixing.mix(documents(spark, folder), quality_labels(spark, folder), QUALITY_TARGETS, at_least="good")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2048."""
    return packing.packed_sequences(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical texts that every document belongs to."""
    return simhash.near_duplicates(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans to redact."""
    found = personal_data.personal_data(documents(spark, folder))
    # A second parameter of the lambda, even one with a default, would be given the span's position.
    counts = [F.size(F.filter("base", lambda span: span["kind"] == n)).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' tokens in a shuffled order and tells where each sequence went."""
    return shards.shuffled_shards(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without what its site repeats."""
    pages = page_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item, to review what training text may give away."""
    return lexical_search.search(documents(spark, folder), read_table(spark, folder, "benchmark"))
