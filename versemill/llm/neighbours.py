"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order, and posted in the inverted file of the first of them. A query
reads the files of the pivots nearest to it, the nearest ones first. In each, vectors are ranked by the footrule distance
between their order of pivots and the query's, and only the best of them are compared with the query itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.llm.tables import written
from versemill.session import ship_package

# Pivots grow with the table, so that an inverted file holds about this many vectors.
VECTORS_PER_PIVOT = 400
LEAST_PIVOTS, MOST_PIVOTS = 128, 4096
# Shares that find nine in ten neighbours where vectors have no clusters; clustered ones need far less.
FILES_READ = 0.65
COMPARED = 0.25
ORDER_LENGTH = 128
# Vectors, and queries, that one task takes at a time.
PART_ROWS = 4096


def _usable(vector: Column) -> Column:
    """No null vector, no null or non-finite component, and not all zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Unit pivots: the distinct vectors with the smallest hashes, so that a rerun chooses the same."""
    count = min(max(vectors.count() // VECTORS_PER_PIVOT, LEAST_PIVOTS), MOST_PIVOTS)
    rows = vectors.select("vector", F.xxhash64("vector").alias("h")).distinct().orderBy("h").limit(count).collect()
    return _unit(np.array([r["vector"] for r in rows], dtype=float)) if rows else np.zeros((0, 0))


def _ordered(pivots: np.ndarray, files_read: float):
    """Adds each vector's order of pivots and, for queries, the pivots whose files they read."""
    read = int(np.ceil(files_read * len(pivots)))

    def order(vectors: pd.Series) -> pd.DataFrame:
        near = np.argsort(-(_unit(np.stack(vectors).astype(float)) @ pivots.T), axis=1, kind="stable")
        return pd.DataFrame({"pivots": list(near[:, :ORDER_LENGTH]), "files": list(near[:, :read])})

    return F.pandas_udf(order, "pivots array<int>, files array<int>")


def _places(orders: np.ndarray, pivot_count: int) -> np.ndarray:
    """For each pivot, its place in each order; pivots beyond an order's end share the place after its last."""
    places = np.full((pivot_count, len(orders)), orders.shape[1], dtype=np.int32)
    places[orders.T, np.arange(len(orders))] = np.arange(orders.shape[1])[:, None]
    return places


def _searched(k: int, pivot_count: int, compared: float):
    """Searches one part of an inverted file for the nearest of each query."""

    def search(queries: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(posted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids = _unit(np.stack(posted["vector"]).astype(float)), posted["vec_id"].to_numpy()
        places = _places(np.stack(posted["pivots"]), pivot_count)
        asked = _unit(np.stack(queries["asked"]).astype(float))
        fewest = min(len(ids), max(int(np.ceil(compared * len(ids))), 8 * k))
        found = []
        for query_id, vector, order in zip(queries["query_id"].to_numpy(), asked, queries["order"]):
            listed = places[order]
            # The footrule distance, but for what all vectors have in common.
            footrule = (np.abs(listed - np.arange(len(order))[:, None]) + listed).sum(axis=0)
            likely = np.flatnonzero(footrule <= np.partition(footrule, fewest - 1)[fewest - 1])
            likely = likely[ids[likely] != query_id]
            score = vectors[likely] @ vector
            best = np.lexsort((ids[likely], -score))[:k]
            found.append((np.full(len(best), query_id), ids[likely][best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def _parts(rows: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): the parts into which so many rows with one key are split."""
    return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias(name))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", files_read: float = FILES_READ, compared: float = COMPARED) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query by cosine.

    ``is_query`` is a condition on the id column; a query is never its own neighbour, and ties go to the
    smaller id. A query reads the files of the share ``files_read`` of the pivots and is compared with the share ``compared`` of the
    vectors in them. Vectors that are null, zero, or hold null or non-finite components take no part. Of equal vectors only
    the ``k + 1`` smallest ids can be among any query's nearest, so only those are indexed. Long inverted files, and the
    queries of a file, are searched in parts. Repeated ids count as equal vectors; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    usable = embeddings.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
        is_query.alias("asks"))
    pivots = choose_pivots(usable)
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = written(usable.withColumn("near", _ordered(pivots, files_read)("vector")).select(
        "vec_id", "vector", "near.pivots", F.when(F.col("asks"), F.col("near.files")).alias("files")), "vectors")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    posted = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select(
        "vec_id", "vector", "pivots", F.col("pivots")[0].alias("file"))
    asked = rows.where("files is not null").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.col("pivots").alias("order"), F.explode("files").alias("file"))
    parts = F.broadcast(_parts(posted, "file", "vector_parts").join(_parts(asked, "file", "query_parts"), "file"))  # a row for each pivot

    def dealt(table: DataFrame, id_name: str, own: str, other: str) -> DataFrame:
        """Each row in one part of its own kind, beside every part of the other."""
        part = F.pmod(F.xxhash64(id_name), F.col(own)).cast("int")
        return table.join(parts, "file").withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).withColumns(
            {own: part, other: F.col("other")}).drop("other")

    keys = ("file", "vector_parts", "query_parts")
    found = dealt(asked, "query_id", "query_parts", "vector_parts").groupBy(*keys).cogroup(
        dealt(posted, "vec_id", "vector_parts", "query_parts").groupBy(*keys)).applyInPandas(
        _searched(k, len(pivots), compared), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
