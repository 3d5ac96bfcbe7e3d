"""Ranked search for the documents that share a text's rarest terms.

One pass over the documents notes how often each holds the terms that are asked for, and a second one ranks them.
The second takes documents in blocks: each block gets posting lists of its own, and every query goes through its terms
one at a time, rarest first. A document gets an accumulator for its score when a term meets it. Once all
terms left can't lift a new document to the score that the k-th best already has, no more accumulators are made, and later,
longer posting lists only serve to complete those that exist. So the scores are exact and no possible result is missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versemill.llm.tables import text_bytes, written
from versemill.session import measured_size, ship_package

RESULTS = 50
# The text of the queries that go through the documents together; more text takes more passes.
QUERY_BYTES = 16 << 20

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and all other non-ASCII characters; only A-Z are lower-cased."""
    return text.translate(_TERM_BYTES).split()


class Postings(NamedTuple):
    """The documents of a block by term: those of term t, ascending, are at starts[t] to starts[t + 1]."""

    starts: np.ndarray
    rows: np.ndarray
    impacts: np.ndarray


def _postings(found: pa.RecordBatch, term_count: int, documents: int, words: int) -> Postings:
    """Posting lists of one block; an impact is what a term adds to a score before its weight."""
    lists = found["terms"]
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(found)), lengths)
    listed = lists.flatten().to_numpy()
    times = found["counts"].flatten().to_numpy().astype(np.int64)
    length = 50 + 50 * found["n"].to_numpy().astype(np.int64) * documents // words
    impacts = 1_000_000_000 * times // (1000 * times + 20 * length[rows])
    order = np.argsort(listed, kind="stable")
    starts = np.searchsorted(listed[order], np.arange(term_count + 1))
    return Postings(starts, rows[order], impacts[order])


def _best(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, or 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[-k]) if len(scores) >= k else 0


def _ranked(postings: Postings, asked: np.ndarray, weights: np.ndarray, size: int, k: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block, with exact scores, that hold all which can be among a query's ``k`` best.

    ``asked`` are the query's terms, rarest first; ``enough`` is a score that ``k`` documents of earlier blocks reach.
    """
    spans = [slice(postings.starts[t], postings.starts[t + 1]) for t in asked]
    most = [int(w) * int(postings.impacts[s].max(initial=0)) for s, w in zip(spans, weights[asked])]
    scores, rows = np.zeros(size, dtype=np.int64), None
    for number, (span, weight) in enumerate(zip(spans, weights[asked])):
        listed, gains = postings.rows[span], postings.impacts[span] * weight
        if rows is None:
            left = sum(most[number:])
            if left < max(enough, _best(scores[scores > 0], k) if left < scores.max(initial=0) else 0):
                rows = np.flatnonzero(scores)
            else:
                scores[listed] += gains
                continue
        if len(listed) and len(rows):
            at = np.minimum(np.searchsorted(listed, rows), len(listed) - 1)
            scores[rows] += np.where(listed[at] == rows, gains[at], 0)
    rows = np.flatnonzero(scores) if rows is None else rows
    return rows, scores[rows]


def _search(items: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int):
    """Each block's documents that can be among the ``k`` best of a query."""

    def search(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = defaultdict(lambda: np.zeros(0, dtype=np.int64))
        for block in blocks:
            postings = _postings(block, len(weights), documents, words)
            item, row, score = [], [], []
            for number, asked in enumerate(items):
                enough = _best(best[number], k)
                rows, scores = _ranked(postings, asked, weights, len(block), k, enough)
                keep = (scores >= max(enough, _best(scores, k))) & (scores > 0)
                best[number] = np.sort(np.append(best[number], scores[keep]))[-k:]
                item.append(np.full(keep.sum(), number))
                row.append(rows[keep])
                score.append(scores[keep])
            if item:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(item), pa.int32()), block["doc_id"].take(pa.array(np.concatenate(row))), pa.array(np.concatenate(score))],
                    ["item", "doc_id", "score"])

    return search


def _search_together(documents: DataFrame, asked: list, ids: DataFrame, k: int) -> DataFrame:
    """Searches for the terms of each entry of ``asked``; ``ids`` holds (item, item_id) with its place there."""
    index = {term: number for number, term in enumerate(sorted(set().union(*asked)))}

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def count_terms(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            held = terms(text)
            found = [(index[t], times) for t, times in Counter(held).items() if t in index]
            rows.append((len(held), [t for t, _ in found], [times for _, times in found]))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    found = written(documents.select("doc_id", count_terms("text").alias("found")).select("doc_id", "found.*").where("n > 0"), "term_counts")
    total, words = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(index))
    for term, times in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term asked for
        holding[term] = times
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)
    order = [np.array(sorted((index[t] for t in item), key=lambda t: (holding[t], t)), dtype=np.int64) for item in asked]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    near = found.mapInArrow(_search(order, weights, total, words, k), f"item int, doc_id {id_type}, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = RESULTS, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score for each item, ties by smaller doc_id.

    A term's weight falls with the number of documents that hold it; what it adds grows with its occurrences,
    ever more slowly, and is less in long documents. All is whole-number arithmetic, so a rerun gives equal scores.
    Rows of ``items`` with one id (null included) are one item, whose terms count once. Null texts have no terms;
    documents without terms don't count, and items without terms or without a match give no rows. Every row of
    ``documents`` is a document, also if its id is null or repeated. An empty table on either side gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select("doc_id", text_bytes("text").alias("text"))
    items = items.select("item_id", text_bytes("text").alias("text"))
    passes = -(-measured_size(items)[1] // query_bytes)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(passes, 1)))
    results = []
    for number in range(passes):
        asked = defaultdict(set)
        for row in items.where(part == number).collect():
            asked[row["item_id"]].update(terms(bytes(row["text"])))
        if any(asked.values()):
            id_type = items.schema["item_id"].dataType.simpleString()
            ids = spark.createDataFrame(list(enumerate(asked)), f"item int, item_id {id_type}")
            results.append(_search_together(documents, list(asked.values()), ids, k))
    if not results:
        item, doc = (t.schema[c].dataType.simpleString() for t, c in ((items, "item_id"), (documents, "doc_id")))
        return spark.createDataFrame([], f"item_id {item}, rank int, doc_id {doc}, score long")
    return reduce(DataFrame.unionByName, results)
