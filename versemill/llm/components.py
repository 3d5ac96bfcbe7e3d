"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.llm.tables import written


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``edges`` has two long columns ``u`` and ``v``; direction, repeats and
    self-links don't matter. Returns one row (``node``, ``component``) for each
    node of a link between different nodes, ``component`` being the smallest node it can
    reach. An empty or all-self-link graph gives no rows.

    Alternates two star operations until the links no longer change: every node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. Links never multiply, the number of passes grows with the logarithm
    of the longest chain, and each pass is written to the shared folder.
    """
    links = written(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(),
        "links",
    )
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (
            both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        large = written(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").unionByName(
            least.select("u", F.col("m").alias("v"))
        )
        links = written(small.distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
