"""Finds personal data in texts, in Spark expressions and Spark's own boosted trees only.

Strict patterns with checks (digit counts, octets, check digits) find the base spans. Generators with loose
patterns propose more, overlapping ones. Boosted trees learn what personal data looks like from
the base spans and from candidates that the text names ("call", "mail"). All other candidates are unlabelled,
not wrong, so the trees see only traits that don't tell a strict match from a loose one. A candidate that scores
like the known ones of its kind is redacted as well. All candidates of all texts count: few sets of traits are
possible, so the trees learn from a short table of these sets and how often each occurs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versemill.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
KNOWN_REACHED = 0.9
CONTEXT_CHARS = 24
# Matches of one text that are gathered at a time: Spark copies what an aggregate has gathered at each step.
_BLOCK = 256

# Possessive repeats and look-behinds keep each search linear in long runs of one kind of character.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?=(?:[0-9][\x20-]?){12})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What the strict patterns run together or reject as a whole, such as two numbers side by side, is proposed apart.
LOOSE_PATTERNS = {
    "email": r"(?<![^\s<(\[:;,])[^\s@<(\[:;,]{1,64}+\x20?(?:@|\[at\]|\(at\))\x20?[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,5}+(?:\.[0-9]{1,5}+){3}+",
    "card": r"(?<![0-9])(?:[0-9]{12,19}+|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"\+?(?<![0-9])[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_NAMES = {"email": "e-?mail|contact", "ip": "ip|host|server", "card": "card|visa", "phone": "phone|call|tel|fax|mobile"}
_CODE = r"[A-Za-z0-9_=\x22'/]$"


def _check_digit_valid(number: Column) -> Column:
    """Luhn check: from the right, every second digit is doubled and its digits added."""
    digits = F.reverse(number)
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda sum_, i: sum_ + F.substr(
        F.when(i % 2 == 0, doubled).otherwise(digits), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _check_digit_valid(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _spans(text: Column, kind: str, pattern: str, valid, more=lambda match, before: []) -> Column:
    """(kind, start, end, ...) of the valid matches of one pattern, in code points.

    The text between matches gives their places: lengths are added up by block of matches, then within each block.
    """
    number = F.lit(KINDS.index(kind))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def span(start: Column, piece: Column) -> Column:
        match = piece["match"]
        return F.struct(number.alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                        *more(match, piece["before"]))

    types = "kind: int, start: int, end: int" + "".join(f", {n}: string" for n in ("match", "before") if more(text, text))
    none = F.array().cast(f"array<struct<{types}>>")

    def length(piece: Column) -> Column:
        return F.length(piece["before"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def step(done: Column, piece: Column) -> Column:
        start, match = done["at"] + F.length(piece["before"]), piece["match"]
        return F.struct(
            (done["at"] + length(piece)).alias("at"),
            F.when(match.isNotNull() & valid(match), F.concat(done["found"], F.array(span(start, piece))))
            .otherwise(done["found"]).alias("found"))

    def in_block(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("found")), step, lambda done: done["found"])

    def placed(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda sum_, piece: sum_ + length(piece)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda ends, size: F.concat(ends, F.array(F.element_at(ends, -1) + size)))
        return F.flatten(F.array_compact(F.zip_with(blocks, starts, in_block)))  # the last start has no block

    def in_blocks(all_: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_), F.lit(_BLOCK))
        return F.transform(firsts, lambda first: F.slice(all_, first, _BLOCK))

    return F.when(text.rlike(pattern), _let(_let(pieces, in_blocks), placed)).otherwise(none)


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, base, candidates): checked spans and loose proposals of every whole text, null being empty.

    ``row`` tells rows apart that share an id; it holds once the result is written.
    """
    text = F.col("text")

    def told(match: Column, before: Column) -> list[Column]:
        return [match.alias("match"), F.right(before, F.lit(CONTEXT_CHARS)).alias("before")]

    def spans(kinds: tuple[str, ...]) -> tuple[Column, Column]:
        return (F.concat(*[_spans(text, k, BASE_PATTERNS[k], lambda m, k=k: _valid(k, m)) for k in kinds]),
                F.concat(*[_spans(text, k, LOOSE_PATTERNS[k], lambda m: F.lit(True), told) for k in kinds]))

    mail, numbers = spans(("email",)), spans(("ip", "card", "phone"))
    has_mail, has_numbers = text.contains("@") | text.contains("at]") | text.contains("at)"), text.rlike("[0-9]")
    none = F.array()
    found = [F.concat(F.when(has_mail, m).otherwise(none), F.when(has_numbers, n).otherwise(none))
             for m, n in zip(mail, numbers)]
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", found[0].alias("base"), found[1].alias("candidates"))


def _described(found: DataFrame) -> DataFrame:
    """A row per possible candidate with its features; ``label`` 1 if it is a base span or named, 0 if unlabelled.

    A number with a wrong check digit is no card and one with an octet over 255 no address: these aren't possible.
    """
    # Base spans and candidates of a row meet in order of place, so the work grows with their number and not its square.
    # A base span overlaps a candidate if it starts before the candidate's end, and ends after the candidate's start.
    some = found.where("size(candidates) > 0")
    spans = some.select("row", "doc_id", F.inline("candidates")).withColumn("base_end", F.lit(None).cast("int")).unionByName(
        some.select("row", "doc_id", F.inline("base")).withColumn("base_end", F.col("end")), allowMissingColumns=True)
    place = F.coalesce(F.when(F.col("base_end").isNotNull(), F.col("start")), F.col("end"))
    so_far = Window.partitionBy("row").orderBy(place, F.col("base_end").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("row", "kind", "start", "end")
    rows = spans.withColumn("reached", F.max("base_end").over(so_far)).withColumn(
        "is_base", F.count("base_end").over(same) > 0).where("base_end is null")
    match, before = F.col("match"), F.col("before")
    possible, named = F.lit(True), F.lit(False)
    for number, kind in enumerate(KINDS):
        this = F.col("kind") == number
        named = named | (this & before.rlike(rf"(?i)\b(?:{_NAMES[kind]})\W{{0,3}}$"))
        if kind in ("ip", "card"):
            possible = F.when(this, _valid(kind, match)).otherwise(possible)
    mail = F.col("kind") == KINDS.index("email")
    groups = F.transform(F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0)), F.length)
    features = {
        **{f"is_{kind}": (F.col("kind") == number).cast("double") for number, kind in enumerate(KINDS)},
        "longest": F.when(mail, 0.0).otherwise(F.array_max(groups).cast("double")),
        "last": F.when(mail, 0.0).otherwise(F.element_at(groups, -1).cast("double")),
        "ends_in_letters": match.rlike(r"\.[A-Za-z]{2,}$").cast("double"), "handle": match.rlike(r"\x20@").cast("double"),
        "in_code": before.rlike(_CODE).cast("double"),
    }
    return rows.where(possible).select(
        "row", "kind", "start", "end", (F.col("is_base") | named).cast("double").alias("label"),
        F.coalesce(F.col("reached") > F.col("start"), F.lit(False)).alias("covered"),
        F.array(*features.values()).alias("traits"))


def _reached(scored: DataFrame) -> DataFrame:
    """(kind, threshold): the score that ``KNOWN_REACHED`` of a kind's known candidates reach; a kind without any has no row."""
    kind = Window.partitionBy("kind")
    up_to = F.sum("n").over(kind.orderBy("score")) / F.sum("n").over(kind)
    known = scored.where("label = 1").select("kind", "score", up_to.alias("up_to"))
    return known.where(F.col("up_to") >= 1 - KNOWN_REACHED).groupBy("kind").agg(F.min("score").alias("threshold"))


def select_candidates(found: DataFrame) -> DataFrame:
    """(row, kind, start, end) of the candidates beyond the base spans that the trees select.

    The trees and their thresholds come from every candidate, each set of traits weighing as often as it occurs.
    Candidates that overlap a base span are covered already. A kind that has neither base spans nor named
    candidates offers nothing to learn from, so none of its candidates are selected.
    """
    rows = written(_described(found), "candidates")
    counted = written(rows.groupBy("kind", "traits", "label").agg(F.count(F.lit(1)).alias("n")), "traits").withColumn(
        "features", array_to_vector("traits"))
    if counted.select("label").distinct().count() < 2:  # nothing to tell apart
        return rows.where("false").select("row", "kind", "start", "end")
    trees = GBTClassifier(labelCol="label", weightCol="n", maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(counted)
    scored = trees.transform(counted).withColumn("score", vector_to_array("probability")[1])
    chosen = scored.join(_reached(scored), "kind").where("score >= threshold").select("kind", "traits").distinct()
    return rows.where("not covered").join(F.broadcast(chosen), ["kind", "traits"], "left_semi").select("row", "kind", "start", "end")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans) of every document: arrays of (start, kind, end), in that order.

    ``base`` are the spans of the strict patterns, ``spans`` those and the selected candidates. ``kind`` is a
    position in ``KINDS``; places are code points, the end exclusive. Null and empty texts have none. Every
    row is judged by its own text, also where ids repeat or are missing. An empty table gives no rows; other columns are ignored.
    """
    found = written(find_spans(docs, id_col, text_col), "spans")
    more = select_candidates(found).groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    base = F.sort_array(F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["end"].alias("end"))))
    return found.join(more, "row", "left").select(
        "doc_id", base.alias("base"),
        F.when(F.col("more").isNull(), base).otherwise(F.sort_array(F.concat(base, "more"))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans, the first counts."""
    kinds = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.aggregate(spans, start, lambda out, s: F.when(s["start"] < out["at"], out).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(out["done"], F.substr(text, out["at"] + 1, s["start"] - out["at"]), F.lit("["),
                 F.get(kinds, s["kind"]), F.lit("]")).alias("done"))),
        lambda out: F.concat(out["done"], F.substr(text, out["at"] + 1)))
