"""Chat formatting, URL lists and nearest neighbours on small tables, odd rows included."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from versemill.llm.chat_format import chat_digests, format_chats, read_turns, trained_text
from versemill.llm.neighbours import nearest_neighbours
from versemill.llm.url_lists import judge_captures


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that imitate the template's marks and escapes.
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi"),
        (1, 2, "assistant", "\\<|<\\||\\"), (2, 1, "a\nb\\", ""), (2, 0, None, None), (2, 1, "a\nb\\", ""), (3, None, "assistant", "\n"),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, formatted string")
    chats = format_chats(rows)
    read = {r[0]: r for r in chats.select("conv_id", read_turns(F.col("formatted")), trained_text(F.col("segments"))).collect()}
    for conv in (1, 2, 3):
        want = [(r or "", t or "") for _, _, r, t in sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] or 0, t[2] or ""))]
        assert [tuple(t) for t in read[conv][1]] == want
        assert read[conv][2] == "".join(t for r, t in want if r == "assistant")
    assert chat_digests(format_chats(rows.limit(0))).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    captures = [
        (1, "https://www.bad.example/a", day(1)), (2, "https://www.bad.example/a", day(5)), (3, "https://www.bad.example/a", day(9)),
        (4, "http://good.example:80/x/y?q", day(5)), (5, "http://good.example/xy", day(5)), (6, None, day(5)),
        (7, "not a url", day(5)), (8, "https://bad.example", None), (9, "https://notbad.example/", day(5)),
    ]
    entries = [
        ("domain", "bad.example", day(2), True), ("domain", "bad.example", day(2), True), ("domain", "bad.example", day(9), False),
        ("path", "good.example/x", day(5), True), (None, "x", day(1), True), ("url", "not a url", day(1), True),
    ]
    found = judge_captures(
        spark.createDataFrame([(*c, "x") for c in captures], "page_id long, url string, fetched_at timestamp, value string"),
        spark.createDataFrame(entries, "kind string, value string, at timestamp, listed boolean"))
    assert {r.page_id: r.allowed for r in found.collect()} == {1: True, 2: False, 3: True, 4: False, 5: True, 6: True, 7: False, 8: True, 9: True}


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[100:400] = vectors[0]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] * 24]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + 50 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = unit @ unit[query]
        assert np.allclose(group.score, scores[group.vec_id]) and query not in set(group.vec_id)
        scores[query] = -2
        hits += (group.score >= np.sort(scores)[-5] - 1e-9).sum()
    assert hits >= 0.9 * 5 * 60
    copies = found[found.query_id == 100].sort_values("rank")
    assert copies.vec_id.tolist() == [0, 101, 102, 103, 104]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_in_long_files_and_beside_a_dense_group(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40_000, 24))  # about 300 in each inverted file
    vectors[:5000] = vectors[0] + 0.05 * vectors[:5000]
    pq.write_table(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}), tmp_path / "embeddings.parquet")
    table = spark.read.parquet(str(tmp_path / "embeddings.parquet"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for shares, least in (({"files_read": 1, "compared": 1}, 1.0), ({}, 0.9)):
        found = nearest_neighbours(table, F.col("vec_id") % 500 == 0, **shares).toPandas()
        hits = 0
        for query, group in found.groupby("query_id"):
            scores = unit @ unit[query]
            scores[query] = -2
            hits += (group.score >= np.sort(scores)[-5] - 1e-9).sum()
        assert hits >= least * 5 * 80


def test_every_capture_is_judged_by_its_own_time(spark):
    rng = np.random.default_rng(6)
    day = lambda n: datetime(2024, 1, 1 + int(n))
    urls = [f"https://{sub}site{n}.example/{path}" for sub in ("", "www.") for n in range(4) for path in ("", "a", "a/b?x=1")]
    keys = [("domain", "site1.example"), ("domain", "www.site2.example"), ("domain", "example"), ("path", "site3.example/a"), ("url", urls[2])]
    captures = [(int(rng.integers(5)), str(rng.choice(urls)), day(rng.integers(25))) for _ in range(300)]
    entries = [(*keys[rng.integers(len(keys))], day(rng.integers(25)), bool(rng.random() < 0.5)) for _ in range(40)]

    def applies(kind, value, url, at):
        dated = sorted((t, listed) for k, v, t, listed in entries if (k, v) == (kind, value) and t <= at)
        host, _, path = url.removeprefix("https://").partition("?")[0].partition("/")
        covered = {"domain": f".{host}".endswith(f".{value}"), "path": f"{host}/{path}/".startswith(f"{value}/"), "url": url == value}
        return bool(dated) and dated[-1][1] and covered[kind]

    found = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                           spark.createDataFrame(entries, "kind string, value string, at timestamp, listed boolean"))
    want = sorted((i, url, at, sum(applies(*key, url, at) for key in keys)) for i, url, at in captures)
    assert sorted((r.page_id, r.url, r.fetched_at, r.entries) for r in found.collect()) == want
    assert all(r.allowed == (r.entries == 0) for r in found.collect())
