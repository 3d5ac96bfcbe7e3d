"""Document operators against brute force on small texts, odd rows included."""

import hashlib
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from versemill.llm import exact_dedup, jobs, mixing, packing, personal_data, simhash, toxicity, training_order
from versemill.llm.tokens import WordTokens, vocabulary_path, word_tokens

BASE = "the quick brown fox jumps over the lazy dog while many other animals look on and wonder about it all day "
TEXTS = [
    (1, BASE * 4), (2, BASE.replace(" ", "\n\t") * 4), (3, BASE * 4 + "indeed"), (4, None), (5, ""), (6, " "),
    (7, "Été à la plage, 中文 text. " * 3), (8, "word"), (9, "WORD"), (10, BASE * 900), (11, "mail a.b+c@d-e.co.uk now"),
]
SCHEMA = "doc_id long, text string, score string, kind string, length int, digest string, fp string, tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None, 1, "", "", None) for i, t in TEXTS] + [(8, "word", "again", None, 2, "", "", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs):
    groups = {}
    rows = docs.select("doc_id", "text").collect()
    for doc_id, text in rows:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest(), []).append(doc_id)
    want = sorted((i, min(g), len(g), i == min(g), k) for k, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_digest_groups_follow_insertions_and_deletions(spark):
    def rows(ids):
        return exact_dedup.digests(spark.createDataFrame([(i, f"text {i % 7}") for i in ids], "doc_id long, text string"))

    stored = exact_dedup.digest_groups(rows(range(70)))
    gone, left = [i for i in range(70) if i % 7 == 3 or i < 7], [i for i in range(7, 70) if i % 7 != 3]
    found = exact_dedup.digest_groups(rows(range(100, 107)), stored, rows(gone), rows(left))
    want = {i: [j for j in [*left, *range(100, 107)] if j % 7 == i] for i in range(7)}
    assert sorted((r.keep_id, r.group_size) for r in found.collect()) == sorted((min(v), len(v)) for v in want.values())


def test_cuckoo_filter_reports_every_live_digest_through_resizes():
    bucket = exact_dedup.DigestBucket()
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, key in enumerate(keys):
        bucket.insert(key, i, 1)
    for key in keys[::2]:
        bucket.delete(key, 0, 1)
    assert all(k in bucket.filter for k in keys[1::2])
    assert sum(k in bucket.filter for k in keys[::2]) < 50
    assert set(bucket.stored) == set(keys[1::2])


def _simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def test_near_duplicates_fingerprints(docs):
    found = simhash.near_duplicates(docs).collect()
    texts = dict(TEXTS)
    assert len(found) == docs.count()
    assert all(r.fingerprint == f"{_simhash(texts[r.doc_id]):016x}" for r in found)
    assert {r.component_id for r in found if r.doc_id in (4, 5, 6)} == {4}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_close_fingerprints_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = set(map(int, centres))
    for centre in centres:
        for _ in range(40):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            prints.add(int(centre) ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints)

    def classes(pairs):
        parent = {p: p for p in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[root(a)] = root(b)
        groups = {}
        for p in prints:
            groups.setdefault(root(p), set()).add(p)
        return set(map(frozenset, groups.values()))

    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "fp long")).collect()
    pairs = [(a % (1 << 64), b % (1 << 64)) for a, b in links]
    assert classes(pairs) == classes((a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 3)


def test_word_tokens_match_the_tokenizer():
    words = word_tokens(vocabulary_path())
    odd = ["ΑΣ ΌΣΟΣ Σ", "İstanbul, DON'T. 's .,.", "<|endoftext|>. <|ENDOFTEXT|>, a<|endoftext|>b.", "a\x1cb.\x85c\xa0d", "한글 각, ﬁ"]
    for text in [t or "" for _, t in TEXTS[:9]] + odd:
        ids = words._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == ids


def test_case_and_closing_punctuation_make_no_new_word():
    words = WordTokens(vocabulary_path())
    text = "Was was, WAS. was!! Été J\u030c"  # a small j, unlike a capital one, joins its accent
    bare, accented = text.rsplit(" ", 1)
    found = words.encode(bare.encode())
    assert set(words) == {b"was", b",", b".", b"!!", "Été".encode()}
    found += words.encode(accented.encode())
    assert np.frombuffer(found, "<u4").tolist() == words._tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs):
    rows = packing.packed_sequences(docs, capacity=256).toPandas()
    words, texts = word_tokens(vocabulary_path()), dict(TEXTS)
    once = rows[rows.doc_id != 8]
    for doc_id, group in once.groupby("doc_id"):
        ids = words.encode((texts[doc_id] or "").encode()) + bytes(4)
        group = group.sort_values("piece")
        assert group.length.sum() * 4 == len(ids) and (group.length[:-1] == 256).all()
        for row in group.itertuples():
            assert zlib.crc32(ids[row.start * 4:(row.start + row.length) * 4]) == row.ids_crc32
    for _, group in rows.groupby("sequence_id"):
        group = group.sort_values("offset")
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 256
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def test_packing_plan_is_close_to_the_least_possible():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.minimum(2048, rng.lognormal(6, 1, 20_000).astype(int) + 1), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    plan = packing.plan_sequences(histogram)
    placed = {}
    for items, n in plan:
        assert sum(length * copies for length, copies in items) <= 2048
        for length, copies in items:
            placed[length] = placed.get(length, 0) + copies * n
    assert placed == histogram
    assert sum(n for _, n in plan) <= 1.005 * sum(k * v for k, v in histogram.items()) / 2048 + 1


def test_training_order_round_trip(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    options = {"sequence_tokens": 512, "shard_sequences": 50, "key": 9}
    rows = training_order.write_training_order(docs, str(tmp_path / "shards"), **options).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    for shard in range(rows[-1].shard + 1):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("part-*")
        read = training_order.records(file.read_bytes(), 512)
        assert file.stat().st_size == len(read) * training_order.stride(512)
        for ids, row in zip(read, rows[shard * 50:], strict=False):
            assert zlib.crc32(ids[:row.tokens].tobytes()) == row.ids_crc32 and not ids[row.tokens:].any()
    assert {i for r in rows for i in r.doc_ids} == {r.doc_id for r in docs.select("doc_id").collect()}
    empty = training_order.write_training_order(docs.limit(0), str(tmp_path / "none"))
    assert empty.count() == 0


def test_training_order_refuses_ids_beyond_16_bits(monkeypatch):
    words = SimpleNamespace(encode=lambda text: np.array([int(text)], "<u4").tobytes())
    monkeypatch.setattr(training_order, "word_tokens", lambda path: words)
    batch = lambda text: iter([pd.DataFrame({"doc_id": [1], "text": [text]})])
    assert [ids.tolist() for ids, _ in training_order._sequences(batch(b"65535"), "", 4)] == [[65535, 0]]
    with pytest.raises(ValueError, match="65536"):
        list(training_order._sequences(batch(b"65536"), "", 4))


@pytest.mark.parametrize("total", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(total):
    assert sorted(training_order.slots(np.arange(total), total, 11).tolist()) == list(range(total))


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    rows = model.score(docs).join(labels, "doc_id").where(held).toPandas()
    assert ((rows.score >= 0.7) == (rows.toxic == 1)).mean() > 0.93
    odd = model.score(spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")).collect()
    assert len(odd) == 3 and all(0 <= r.score < 0.7 for r in odd)
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0)).score(docs)
    assert unlabelled.agg(F.max("score")).first()[0] == 0


def test_mixture_meets_its_targets(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    domains = labels.select("doc_id", F.col("quality").cast("string").alias("domain"))
    rows = mixing.mix(docs, domains, {"1": 0.97, "0": 0.03}).toPandas()
    expected = (rows.rate * rows.tokens).to_numpy() @ np.stack(rows.posterior)
    assert abs(expected[0] / expected.sum() - 0.97) < 0.005
    assert set(rows.copies) == {0, 1} and len(rows) == docs.count()
    assert mixing.mix(docs.limit(0), domains, {"1": 1, "0": 1}).count() == 0


def test_mixture_goes_on_until_targets_are_met(spark):
    # Two of the domains are hardly told apart, which takes more steps than are replayed at once.
    posteriors = [[1.0, 0.0, 0.0]] * 100 + [[0.0, 0.6, 0.4], [0.0, 0.4, 0.6]] * 150
    members = spark.createDataFrame([(i, 100, p) for i, p in enumerate(posteriors)], "doc_id long, tokens long, posterior array<double>")
    found = mixing.fit_rates(members.coalesce(1), [0.5, 0.26, 0.24]).toPandas()
    expected = (found.rate * found.tokens).to_numpy() @ np.stack(found.posterior)
    assert np.allclose(expected / expected.sum(), [0.5, 0.26, 0.24], atol=0.001) and found.off_target.max() <= mixing.TOLERANCE
    # A target beyond reach: the steps end where the rates no longer move, and the distance is told.
    assert mixing.fit_rates(members.where("doc_id >= 100").coalesce(1), [0, 0.9, 0.1]).first().off_target > 0.1


def test_scarce_poor_text_costs_no_good_text(spark, data_dir, tmp_path):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    poor = labels.where("quality = 0").select("doc_id").orderBy("doc_id")
    few = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").unionByName(docs.join(poor.limit(8), "doc_id", "left_semi"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    few.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.quality_mixture(spark, str(tmp_path)).toPandas()
    assert 0 < rows.tokens.to_numpy() @ np.stack(rows.posterior)[:, 1] < 0.05 * rows.tokens.sum()
    assert (rows.rate == 1).all()
    assert corpus_pipeline.mix_quality(spark, few, str(tmp_path)).count() == few.count() == len(rows)


def _strict_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) < 256 for x in m[0].split("."))]
    for kind, pattern, fewest, most in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if fewest <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_strict_personal_data(spark):
    # All addresses and numbers are made up for the test.
    texts = ["a@b.c_d@e.f x@y@z.com é a.b@c..d", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4 1.2.3", "4111 1111-1111 1111 4111111111111111",
             "4111111111111111 5", "+1 (269) 555-3296 +49 30 1234567) +1 2 3", "1 " * 30_000, "a" * 50_000 + "@b.c", "9" * 50_000, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.personal_data(docs).collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in rows} == {i: _strict_spans(t or "") for i, t in enumerate(texts)}
    assert all(set(r.base) <= set(r.spans) for r in rows)
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_personal_data_counts_by_kind(spark, tmp_path):
    # All addresses and numbers are made up for the test.
    texts = ["a@b.cc 4111111111111111 d@e.ff g@h.ii", "+1 (269) 555-3296, +49 30 1234567", "10.0.0.1 a@b.cc", "nothing", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.personal_data_spans(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {
        0: (3, 0, 1, 0), 1: (0, 0, 0, 2), 2: (1, 1, 0, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}
    spans = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in _strict_spans(texts[0]))
    assert next(r.base_sha256 for r in found if r.doc_id == 0) == hashlib.sha256(spans.encode()).hexdigest()


def test_personal_data_outside_the_strict_patterns(spark):
    # All addresses and numbers are made up for the test.
    texts = []
    for i in range(300):
        texts += [f"so +1 (269) 555-{1000 + i} or ann.{i}@mail.example.com", f"""token = "{135299847 + i}ac0e" """]
    planted = [f"then 269-555-{1000 + i} or bob{i} [at] example.com it is" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts + planted)), "doc_id long, text string")
    rows = personal_data.personal_data(docs).withColumn("n", F.size("spans")).join(docs, "doc_id").select(
        "doc_id", "n", personal_data.redact(F.col("text"), F.col("spans")).alias("text")).collect()
    assert {r.text for r in rows if r.doc_id >= len(texts)} == {"then [phone] or [email] it is"}
    assert all(r.n == (0 if r.doc_id % 2 else 2) for r in rows if r.doc_id < len(texts))


def test_personal_data_known_from_a_single_text_among_many(spark):
    # All addresses and numbers are made up for the test.
    code = F.concat(F.lit('token = "135299847ac0e" '), F.col("id").cast("string"))
    docs = spark.range(100, 1_100).select(F.col("id").alias("doc_id"), F.repeat(code, F.lit(60)).alias("text"))
    few = [(i, f"{word} ann [at] example.com") for i, word in enumerate(("email", "so", "then"))]
    found = personal_data.personal_data(docs.unionByName(spark.createDataFrame(few, docs.schema)))
    assert {r.doc_id: len(r.spans) for r in found.where("size(spans) > 0").collect()} == {0: 1, 1: 1, 2: 1}


def test_personal_data_of_rows_that_share_an_id(spark):
    # All numbers are made up for the test.
    texts = [(i, f"call 269-555-{1000 + i} or +1 (269) 555-{1000 + i}") for i in range(200)]
    texts += [(1000 + i, f"""token = "{135299847 + i}ac0e" """) for i in range(200)]
    rows = [*texts, (7, "nothing here"), (None, "phone 269-555-2000"), (None, "")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r.spans) for r in found if r.doc_id == 7) == [0, 2]
    assert sorted(len(r.spans) for r in found if r.doc_id is None) == [0, 1]


def test_personal_data_in_a_text_of_many_matches(spark):
    # All addresses are made up for the test. Their number isn't a multiple of a block's.
    text = " ".join(f"é{i} ann.{i}@mail.example.com, 10.0.{i % 300}.1" for i in range(5_003))
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in row.base] == _strict_spans(text)


def test_redaction(spark):
    row = spark.createDataFrame([("mail a@b.cc now", [(5, 0, 11), (7, 0, 11)])], "t string, s array<struct<start:int,kind:int,end:int>>")
    assert row.select(personal_data.redact(F.col("t"), F.col("s"))).first()[0] == "mail [email] now"


def test_missing_ids_leave_the_others_exact(spark):
    large = 2 ** 60 + 1  # not a whole number in double precision
    rows = [(None, "a  b"), (large, "a b"), (large + 2, "a b"), (None, "c")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {
        (None, large, 3, False), (large, large, 3, True), (large + 2, large, 3, False), (None, None, 1, True)}


def test_no_operator_rounds_ids_beside_a_missing_one(spark, data_dir, tmp_path):
    ids = [None, 2 ** 60 + 1, 2 ** 60 + 2]
    docs = spark.createDataFrame([(i, f"text of {i}") for i in ids], "doc_id long, text string").coalesce(1)
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet")
    found = [
        packing.packed_sequences(docs), mixing.mix(docs, labels.select("doc_id", F.lit("a").alias("domain")), {"a": 1, "b": 1}),
        toxicity.fit_toxicity(docs, labels).score(docs),
        training_order.write_training_order(docs, str(tmp_path / "shards")).select(F.explode("doc_ids").alias("doc_id")),
    ]
    for rows in found:
        assert sorted((r.doc_id for r in rows.select("doc_id").distinct().collect()), key=str) == sorted(ids, key=str)


def test_near_duplicates_reach_over_links_and_not_over_ids(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in rng.integers(0, 10_000, 900)]
    chain = [" ".join(words)]
    for step in range(6):  # each differs a little from the one before
        words[100 * step] = f"new{step}"
        chain.append(" ".join(words))
    rows = [(10 + i, t) for i, t in enumerate(chain)] + [(3, BASE), (12, BASE), (40, chain[0])]  # id 12 stands for two texts
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {(i, _simhash(t)) for i, t in rows}
    classes = {p: {q for _, q in prints if (p ^ q).bit_count() <= 3} for _, p in prints}
    for _ in prints:
        classes = {p: set().union(*(classes[q] for q in near)) for p, near in classes.items()}
    want = sorted((i, f"{p:016x}", min(j for j, q in prints if q in classes[p])) for i, p in ((i, _simhash(t)) for i, t in rows))
    assert sorted(map(tuple, found)) == want


def test_pipeline_stages_judge_every_row_by_itself(spark, data_dir, tmp_path):
    long_text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, "same  text"), (5, "same text"), (9, "same text"), (5, long_text), (None, long_text + " end"), (None, "alone"),
            (None, None), (3, ""), ((1 << 60) + 1, "another text")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row_key int")

    def kept(stage, docs):
        found = stage(spark, docs, f"{data_dir}/sf0.001")
        assert found.columns == docs.columns
        return sorted(r.row_key for r in found.collect())

    assert kept(corpus_pipeline.drop_exact_copies, docs) == [2, 3, 4, 5, 7, 8]
    assert len(kept(corpus_pipeline.drop_near_copies, docs)) == 5  # both long texts are one group
    twice = kept(corpus_pipeline.drop_exact_copies, docs.unionByName(docs))
    assert len(twice) == 6
    assert kept(corpus_pipeline.drop_toxic, docs) == kept(corpus_pipeline.mix_quality, docs) == list(range(9))
    assert kept(corpus_pipeline.drop_exact_copies, docs.limit(0)) == []


def test_pipeline_drops_toxic_documents_only(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    left = corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id", F.lit(1).alias("stays"))
    unseen = labels.where(toxicity.held_out(F.col("doc_id"))).join(docs, "doc_id", "left_semi").join(left, "doc_id", "left")
    share = dict(unseen.groupBy("toxic").agg(F.count("stays") / F.count(F.lit(1))).where("toxic is not null").collect())
    assert share[0] > 0.97 and share[1] < 0.3
