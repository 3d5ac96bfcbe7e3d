"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are lexicon densities, insults near second-person words, capitals, punctuation and
obfuscated spelling. The lexicon is learned from labelled texts: words and word beginnings
that are far more frequent in toxic ones, in whatever language. Training texts are
judged with a lexicon that their own fold had no part in, so the trees see features as
honest as those of new texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.llm.tables import known_id, real_id, written
from versemill.session import ship_package

MAX_TRAINING_DOCS = 20_000
MAX_LEXICON = 4_000
FOLDS = 4
TOXIC_FROM = 0.7
FEATURES = ("strong_density", "weak_density", "strong_kinds", "strongest", "near_you", "capitals",
            "shouted_words", "punctuation", "exclamations", "obfuscated", "length")
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton vous votre du dich dir dein ihr euch usted ti tuyo".split())
_LETTERS = re.compile(r"[^\W\d_]+")
_MASKED = re.compile(r"[^\W\d_]+[0-9@$*!]+[^\W\d_]+")
_UNMASK = str.maketrans("013457@$!", "oieastasi")
_SHOUTED = re.compile(r"\b[A-Z]{3,}\b")
_MARKS = re.compile(r"[^\w\s]")
_STEMS = (4, 5, 6)
_STRONG = math.log(8)
_TERMS_HELD = 50_000


def _terms(word: str) -> Iterator[str]:
    yield word
    for n in _STEMS:
        if len(word) > n:
            yield word[:n] + "*"


class _Weights(dict):
    """Highest lexicon weight of a word's terms, remembered by word; 0 if none is listed."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > 100_000:
            self.clear()
        found = self[word] = max((self.lexicon.get(t, 0.0) for t in _terms(word)), default=0.0)
        return found


def _features(text: str, weights: _Weights) -> tuple[float, ...]:
    words = _LETTERS.findall(text.lower())
    masked = _MASKED.findall(text)
    values = list(map(weights.__getitem__, words))
    values += [weights[m.lower().translate(_UNMASK)] for m in masked]
    n, chars = len(values) or 1, len(text) or 1
    hits = [i for i, w in enumerate(values) if w > 0]
    strong = [i for i in hits if values[i] >= _STRONG]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 4):i + 5]) for i in strong)
    return (
        100 * len(strong) / n, 100 * (len(hits) - len(strong)) / n,
        float(len({words[i] if i < len(words) else "" for i in strong})),
        max((values[i] for i in hits), default=0.0), 100 * near / n,
        sum(map(str.isupper, text)) / chars if not text.islower() else 0.0,
        len(_SHOUTED.findall(text)) / n, len(_MARKS.findall(text)) / chars, text.count("!") / chars,
        100 * len(masked) / n, math.log1p(len(text)),
    )


def _term_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts and toxic texts that hold each term, by fold. Counts leave whenever ``_TERMS_HELD`` terms are in memory;
    Spark adds them up before the shuffle."""
    texts, toxic = Counter(), Counter()

    def counted() -> pd.DataFrame:
        rows = pd.DataFrame([(*key, toxic[key], n) for key, n in texts.items()], columns=["term", "fold", "toxic", "texts"])
        texts.clear()
        toxic.clear()
        return rows

    for batch in batches:
        for text, fold, label in zip(batch["text"], batch["fold"], batch["toxic"]):
            held = {(t, fold) for w in set(_LETTERS.findall(text.lower())) for t in _terms(w)}
            texts.update(held)
            if label:
                toxic.update(held)
            if len(texts) > _TERMS_HELD:
                yield counted()
    yield counted()


def learn_lexicons(training: DataFrame) -> list[dict[str, float]]:
    """One lexicon without each fold, then one of all folds: log-odds of a term in toxic texts.

    ``training`` has text, fold and toxic columns. A lexicon holds at most
    ``MAX_LEXICON`` terms, so what reaches the driver is bounded for any sample.
    """
    sizes = {r["fold"]: (r["toxic"], r["texts"]) for r in training.groupBy("fold").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).collect()}
    toxic, texts = (sum(v[i] for v in sizes.values()) for i in (0, 1))
    counts = training.select("text", "fold", "toxic").mapInPandas(
        _term_rows, "term string, fold int, toxic long, texts long")
    per_fold = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("toxic", "texts"))))
    best = (
        counts.groupBy("term", "fold").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("texts").alias("n"), per_fold.alias("folds"))
        .where("t >= 3")
        .withColumn("odds", F.log((F.col("t") + 0.5) / (F.col("n") - F.col("t") + 0.5)))
        .where(F.col("odds") > math.log((toxic + 0.5) / (texts - toxic + 0.5)) + math.log(3))
        .orderBy(F.desc(F.col("odds") * F.sqrt("t")), "term").limit(MAX_LEXICON).collect()
    )
    lexicons = []
    for left_out in [*range(FOLDS), None]:
        out = sizes.get(left_out, (0, 0))
        prior = math.log((toxic - out[0] + 0.5) / (texts - out[1] - toxic + out[0] + 0.5))
        found = {}
        for row in best:
            own = row["folds"].get(left_out) or (0, 0)
            t, clean = row["t"] - own[0], row["n"] - row["t"] - own[1] + own[0]
            weight = math.log((t + 0.5) / (clean + 0.5)) - prior
            if t >= 2 and weight > math.log(3):
                found[row["term"]] = weight
        lexicons.append(found)
    return lexicons


def _measured(texts: DataFrame, lexicons) -> DataFrame:
    """Adds the feature columns; ``fold`` says which lexicon to use and stays."""
    kept = [c for c in texts.columns if c != "text"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = [_Weights(x) for x in lexicons.value]
        for batch in batches:
            values = [_features(t, weights[f]) for t, f in zip(batch["text"], batch["fold"])]
            rows = pd.DataFrame(np.array(values, dtype=float).reshape(-1, len(FEATURES)), columns=list(FEATURES))
            yield pd.concat([batch[kept].reset_index(drop=True), rows], axis=1)

    types = ", ".join([f"{n} {t}" for n, t in texts.dtypes if n != "text"] + [f"{n} double" for n in FEATURES])
    return texts.mapInPandas(measure, types)


class ToxicityModel:
    """Lexicons, trees and calibration fitted on labelled documents."""

    def __init__(self, lexicons, trees, calibration):
        self.lexicons, self.trees, self.calibration = lexicons, trees, calibration

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(doc_id, score): how likely each whole text is toxic, 0 to 1. Null counts as empty."""
        rows = _measured(docs.select(
            known_id(F.col(id_col)).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
            F.lit(FOLDS).alias("fold")), self.lexicons)
        return self._calibrated(rows).select(real_id(F.col("doc_id")).alias("doc_id"), "score")

    def _calibrated(self, rows: DataFrame) -> DataFrame:
        raw = _with_raw_score(self.trees, rows)
        if self.calibration is None:
            return raw.withColumn("score", F.col("raw"))
        # A trace of the raw score keeps the order within a level of the calibration.
        return self.calibration.transform(raw).withColumn(
            "score", 0.99 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated"))) + 0.01 * F.col("raw"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def _with_raw_score(trees, rows: DataFrame) -> DataFrame:
    if trees is None:
        return rows.withColumn("raw", F.lit(0.0))
    return trees.transform(_assembled(rows)).withColumn("raw", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learns from documents that ``labels`` marks 0 or 1, at most about ``max_docs`` of them.

    The sample is chosen by a hash of the id. Three quarters train the trees and a quarter
    calibrates them. Null labels are left out; without both kinds of label every score is 0.
    """
    ship_package(docs.sparkSession)
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("doc_id")).agg(
        F.max(label_col).cast("int").alias("toxic"))
    share = max_docs / max(1, marked.count())
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = marked.where(slot < int(min(1.0, share) * 1_000_000))
    texts = written(
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(sample), "doc_id")  # bounded by max_docs
        .withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).cast("int"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism),
        "toxicity-sample",
    )
    lexicons = docs.sparkSession.sparkContext.broadcast(learn_lexicons(texts))
    rows = written(_measured(texts, lexicons).withColumn("toxic", F.col("toxic").cast("double")), "features")
    kinds = {(r["held"], r["toxic"]) for r in rows.groupBy((F.col("fold") == 0).alias("held"), "toxic").count().collect()}
    if not {(False, 0.0), (False, 1.0)} <= kinds:
        return ToxicityModel(lexicons, None, None)
    trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=12, maxDepth=3, stepSize=0.3,
                          maxBins=32, seed=7).fit(_assembled(rows.where("fold <> 0")).coalesce(4))
    calibration = None
    if {(True, 0.0), (True, 1.0)} <= kinds:
        calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="calibrated").fit(
            _with_raw_score(trees, rows.where("fold = 0")))
    return ToxicityModel(lexicons, trees, calibration)


def held_out(doc_id: Column) -> Column:
    """One document in three, by checksum of its id, never trains a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
