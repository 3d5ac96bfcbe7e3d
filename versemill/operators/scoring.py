"""Which stored items look like blog posts or unusable pages, learned from the exclusion list.

Labels come from the list (an exact link match). Features use the record's
content only, never its link: title words, which metadata fields are filled,
and the shape of the lyrics markup (line breaks, paragraphs, length, sentence
punctuation). Scores are out-of-fold: rows are split into folds by a hash of
their content, each fold is scored by a logistic regression trained on the
other folds, so no row is scored by a model that saw its label, and rows
with equal content land in one fold and get equal scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT = ("title", "tekst", "muziek", "zang", "album", "plaats", "lyrics")
FOLDS = 3


def _count(col, literal: str):
    c = F.coalesce(F.col(col), F.lit(""))
    return (F.char_length(c) - F.char_length(F.replace(c, F.lit(literal), F.lit("")))) / F.lit(len(literal))


def content_features(df: DataFrame) -> DataFrame:
    lyr = F.coalesce(F.col("lyrics"), F.lit(""))
    length = F.char_length(lyr).cast("double")
    brs = _count("lyrics", "<br")
    paras = _count("lyrics", "<p")
    out = df.select(
        *df.columns,
        F.log1p(length).alias("f_len"),
        F.log1p(brs).alias("f_br"),
        F.log1p(paras).alias("f_p"),
        (brs / (paras + 1)).alias("f_br_per_p"),
        (length / (brs + 1) / 100).alias("f_line_len"),
        (_count("lyrics", ". ") / (brs + 1)).alias("f_sentences"),
        F.coalesce(F.col("title"), F.lit("")).contains(":").cast("double").alias("f_title_colon"),
        (F.col("lyrics").isNull() | F.col("lyrics").eqNullSafe("None")).cast("double").alias("f_no_body"),
        *[
            (F.coalesce(F.col(c), F.lit("")) == "").cast("double").alias(f"f_empty_{c}")
            for c in ("tekst", "muziek", "zang", "album", "plaats")
        ],
        F.lower(F.coalesce(F.col("title"), F.lit(""))).alias("_title_lc"),
    )
    return out


def blog_post_scores(archive: DataFrame, blocklist: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(site, category, link, label, score) per distinct stored (site, category, link)."""
    items = archive.groupBy("site", "category", "link").agg(
        F.min(F.struct("seq", *CONTENT)).alias("_r")
    ).select("site", "category", "link", *[F.col(f"_r.{c}").alias(c) for c in CONTENT])
    blocked = blocklist.select("link").distinct().withColumn("_hit", F.lit(1))
    labelled = items.join(blocked, "link", "left").withColumn(
        "label", F.coalesce(F.col("_hit"), F.lit(0)).cast("int")
    ).drop("_hit")
    fold = F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in CONTENT]), F.lit(folds))
    data = content_features(labelled).withColumn("_fold", fold.cast("int")).checkpoint(eager=True)

    numeric = [c for c in data.columns if c.startswith("f_")]
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="_title_lc", outputCol="_words", pattern=r"[^\p{L}\p{N}]+"),
            HashingTF(inputCol="_words", outputCol="_title_tf", numFeatures=1 << 12),
            VectorAssembler(inputCols=numeric + ["_title_tf"], outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
        ]
    )
    scored = None
    for f in range(folds):
        model = pipeline.fit(data.filter(F.col("_fold") != f))
        part = model.transform(data.filter(F.col("_fold") == f)).select(
            "site", "category", "link", "label", vector_to_array("probability")[1].alias("score")
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored
