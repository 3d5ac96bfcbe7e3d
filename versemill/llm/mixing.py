"""Mixes documents so that domains get target shares of the training tokens, with soft membership.

A classifier fitted on a labelled table gives every document a probability for each
domain. The mixture then gives each document a rate (its expected number of copies) so that the expected
tokens of each domain match the targets: nonnegative least squares, solved by
projected gradient steps. A step needs only one number for each domain, so the rates
are never gathered: every task works its documents' rates out from the steps so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.llm.tables import known_id, real_id, text_bytes, written
from versemill.session import ship_package

MAX_TRAINING_DOCS = 20_000
STEPS_REPLAYED = 20
TOLERANCE = 1e-3
# Byte classes whose shares describe a text: capitals, small letters, digits, each group of marks.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?",
            b"|<>{}[]=_/\\", b"#$%&*@^~+", b"\n")
_CLASS_OF = np.full(256, len(_CLASSES))
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars)] = _i


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Token count and style features of whole texts."""
    for batch in batches:
        tokens, features = [], []
        for text in batch["text"]:
            words = text.split()
            n, size = len(words), len(text) or 1
            shares = np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1) / size
            different = len(set(words)) / n ** 0.9 if n else 0.0
            repeats = sum(a == b for a, b in zip(words, words[1:])) / (n or 1)
            tokens.append(n)
            features.append([*np.sqrt(shares), different, np.sqrt(repeats), np.log1p(size) / 10])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": tokens, "features": features})


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id",
                      text_col: str = "text", max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """(doc_id, tokens, posterior): white-space words and domain probabilities of every document.

    ``labelled`` has (doc_id, domain) rows; rows of other or null domains don't count. At most about
    ``max_docs`` of them, chosen by a hash of the id, train the classifier. A domain without
    labelled documents gets probability 0; with none at all, domains are equally likely.
    """
    ship_package(docs.sparkSession)
    rows = written(
        docs.select(known_id(F.col(id_col)).alias("doc_id"), text_bytes(text_col).alias("text"))
        .mapInPandas(_described, "doc_id long, tokens long, features array<double>"), "text-style")
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labelled.where(F.col("domain").isin(domains)).groupBy(F.col(id_col).alias("doc_id")).agg(
        F.min(number).cast("double").alias("label"))
    share = min(1.0, max_docs / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = rows.join(F.broadcast(sample), "doc_id").select(  # bounded by max_docs
        "label", array_to_vector("features").alias("features"))
    seen = sorted(int(r[0]) for r in training.select("label").distinct().collect())
    if len(seen) < 2:
        even = [1.0 * (i in seen) if seen else 1 / len(domains) for i in range(len(domains))]
        return rows.select("doc_id", "tokens", F.array(*map(F.lit, even)).alias("posterior"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(training.coalesce(4))
    missing = F.array_repeat(F.lit(0.0), len(domains) - model.numClasses)
    scored = model.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.select("doc_id", "tokens", F.concat(vector_to_array("probability"), missing).alias("posterior"))


def _rates(rate: np.ndarray, posterior: np.ndarray, steps: np.ndarray, max_rate: float) -> np.ndarray:
    """Rates after some more projected gradient steps."""
    for step in steps:
        rate = np.clip(rate - posterior @ step, 0.0, max_rate)
    return rate


def _stepped(members: DataFrame, steps: list[np.ndarray], max_rate: float) -> DataFrame:
    """The members with their rates after ``steps``."""
    history = np.array(steps)

    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(rate=_rates(batch["rate"].to_numpy(), np.stack(batch["posterior"]), history, max_rate))

    return members.mapInPandas(rated, members.schema) if steps else members


def fit_rates(members: DataFrame, targets: list[float], max_rate: float = 1.0, at_least: int | None = None) -> DataFrame:
    """Adds ``rate`` and ``off_target`` to rows with tokens and a posterior.

    ``targets`` are the domains' shares. Their total is as large as ``max_rate``
    copies of the scarcest domain allow. The target of domain ``at_least`` is a lower bound:
    where the documents meet it as they are, all keep rate 1. Residuals are weighted by domain size, which
    makes a step of length one safe. Steps go on until no domain is further than ``TOLERANCE`` of the
    total from its target, or the rates stop moving, however many that takes; every
    ``STEPS_REPLAYED`` steps the rates so far are written. ``off_target`` is the distance that remains, as a share of the total.
    """
    wanted = np.array(targets, dtype=float) / sum(targets)
    members = members.withColumn("rate", F.lit(1.0))

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(wanted))
            for batch in batches:
                if len(batch):
                    posterior = np.stack(batch["posterior"])
                    rate = _rates(batch["rate"].to_numpy(), posterior, np.array(steps), max_rate)
                    total += (rate * batch["tokens"].to_numpy()) @ posterior
            yield pd.DataFrame({"domain": range(len(wanted)), "tokens": total})

        rows = members.select("tokens", "posterior", "rate").mapInPandas(summed, "domain int, tokens double")
        found = dict(rows.groupBy("domain").agg(F.sum("tokens")).collect())
        return np.array([found.get(i, 0.0) for i in range(len(wanted))])

    natural = now = totals([])
    reachable = (wanted > 0) & (natural > 0)
    budget = (natural[reachable] * max_rate / wanted[reachable]).min() if reachable.any() else 0.0
    if at_least is not None and natural[at_least] >= wanted[at_least] * natural.sum():
        budget = 0.0  # nothing to thin out
    steps: list[np.ndarray] = []
    away = now - wanted * budget
    while budget and np.abs(away).max() > TOLERANCE * budget:
        if len(steps) == STEPS_REPLAYED:
            members, steps = written(_stepped(members, steps, max_rate), "rates"), []
        steps.append(away / np.maximum(natural, 1e-9))
        before, now = now, totals(steps)
        away = now - wanted * budget
        if np.abs(now - before).max() <= 1e-3 * TOLERANCE * budget:
            break
    off = float(np.abs(away).max() / budget) if budget else 0.0
    return _stepped(members, steps, max_rate).withColumn("off_target", F.lit(off))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
        text_col: str = "text", max_rate: float = 1.0, seed: int = 0, at_least: str | None = None) -> DataFrame:
    """One row per document: doc_id, tokens, posterior (in the order of ``targets``), rate, off_target and copies.

    ``copies`` is the rate rounded up or down by a hash of the id, so its mean is the
    rate and reruns agree. With ``max_rate`` 1 documents are kept or dropped, never
    repeated. The target of the domain ``at_least`` is a lower bound: documents that meet it as they are
    all keep rate 1. Null and empty texts have no tokens and follow their posterior; repeated
    rows get equal results; an empty table gives no rows; other columns are ignored.
    """
    members = written(domain_posteriors(docs, labelled, list(targets), id_col, text_col), "posteriors")
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    whole = F.floor("rate")
    bound = None if at_least is None else list(targets).index(at_least)
    return fit_rates(members, list(targets.values()), max_rate, bound).withColumn(
        "copies", (whole + (chance < F.col("rate") - whole).cast("long")).cast("int")).withColumn("doc_id", real_id(F.col("doc_id")))
