"""Main text of pages, whitening and lexical search against plain versions. All pages and texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from versemill.llm.lexical_search import search
from versemill.llm.page_text import extract_main_text
from versemill.llm.whitening import refined_eigen, whiten

SHOP = "https://shop.example/{}"


def _page(number, article, ad="Buy shoes now"):
    return (f"<title>t</title><div><div>Welcome to the shop<ul><li>Home<li>News</ul></div><div id=x>{article}</div>"
            f"<div>{ad}</div></div><p>Page {number}<script>x('<p>')</script>")


@pytest.mark.parametrize("broadcast_parts", [1000, 0])
def test_what_a_site_repeats_is_no_text(spark, broadcast_parts):
    story = "<p>The {} sailed &amp; came back to the old harbour\n at dawn.<p>Nobody had seen it <b>leave</b>.<br>Not one."
    pages = [(i, SHOP.format(i), _page(i, story.format(f"ship number {i}"))) for i in range(6)]
    pages += [(10 + i, SHOP.format(i), _page(10 + i, story.format("copied boat"))) for i in range(8)]  # copies are no template
    pages += [
        (20, "https://one.example/", "<nav>Menu</nav><div class='site-ad'>Ad</div><article><header><h1>Title</h1></header><p>Text"
                                     "<div class=comments>No</div></article><footer>End"),
        (21, None, "<header>Top</header>only<![ foo> this"), (22, SHOP.format(1), None), (23, "", ""), (24, "x", "&lt;b&gt; 1 < 2"),
        (20, "https://one.example/", "<main>again<form>no</form></main>out"),
    ]
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, host string, part int")
    found = extract_main_text(table, broadcast_parts=broadcast_parts)
    assert found.columns == [*table.columns, "text"]
    texts = sorted((r.page_id, r.text) for r in found.collect())
    tail = "sailed & came back to the old harbour at dawn.\n\nNobody had seen it leave. Not one.\n\nPage"
    assert texts[:6] == [(i, f"The ship number {i} {tail} {i}") for i in range(6)]
    assert texts[6:14] == [(10 + i, f"The copied boat {tail} {10 + i}") for i in range(8)]
    assert texts[14:] == [(20, "Title\n\nText"), (20, "again"), (21, "only this"), (22, ""), (23, ""), (24, "<b> 1 < 2")]
    assert extract_main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("values", [
    np.arange(1, 33.0) ** 2, [5, 5, 5, 4, 4, 1, 1e-3, 0, 0], [3, 3 + 1e-9, 3 + 2e-9, 1], [1] * 6, [0] * 4, [2]])
def test_eigenvectors_are_right_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = turn * np.array(values, dtype=np.longdouble) @ turn.T
    found = refined_eigen((matrix + matrix.T) / 2)
    vectors = found.vectors.astype(np.longdouble)
    size = max(1, max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found.values).max() < 1e-15 * size
    assert np.allclose(found.values, sorted(values, reverse=True), rtol=0, atol=1e-14 * size)


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) / 8
    vectors[200:300] = vectors[7]
    odd = [None, [], [1.0] * 3, [float("nan")] * 20, [1.0, None] * 10, [float("inf")] * 20]
    rows = [(2**60 + i, v.tolist(), 1.5) for i, v in enumerate(vectors)] + [(None, v, 2.0) for v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double")
    found = whiten(table).toPandas()
    assert len(found) == 400 * 16 and set(found.vec_id) == {2**60 + i for i in range(400)}
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, turns = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert (found.n == len(fit)).all() and found.identity_error.max() < 1e-10
    for component, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ turns[:, -component] / np.sqrt(values[-component])
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0]), want * np.sign(want[0]), atol=1e-8)
        assert np.allclose(part.explained, values[-component] / values.sum())
        assert part.deviation.tolist() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whiten(table.where("vec_id is null")).count() == 0  # one usable vector has no variance
    assert whiten(table.limit(0)).count() == 0


def _plain_search(documents, items, k):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(pattern, text or "")]
    held = [(doc, Counter(words(text))) for doc, text in documents]
    held = [(doc, count) for doc, count in held if count]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    for item in sorted({i for i, _ in items}):
        asked, scored = {w for i, text in items if i == item for w in words(text)}, []
        for doc, count in held:
            m, score = 50 + 50 * sum(count.values()) * total // length, 0
            for term in asked & set(count):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for _, c in held) + 1)))
                score += weight * (1000000000 * count[term] // (1000 * count[term] + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1))


def test_search_equals_scoring_every_document(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["The", "ÉTÉ", "été", "x9", "a-b", "naïve", "日本", "K", *(f"w{i}" for i in range(300))]
    chance = 1 / np.arange(1, len(vocabulary) + 1)

    def text(n):
        return " ".join(rng.choice(vocabulary, n, p=chance / chance.sum()))

    documents = [(2**60 + i, text(rng.integers(1, 60))) for i in range(600)]
    documents += [(i, documents[0][1]) for i in range(30)] + [(100, None), (101, ""), (102, "-- !"), (103, "été " * 3000)]
    items = [(i, text(12)) for i in range(20)] + [(3, text(5)), (50, None), (51, "?"), (52, "unseen"), (53, documents[0][1])]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, item_id int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)  # several blocks in a task
    try:
        for query_bytes in (1 << 20, 500):
            found = [tuple(r) for r in search(docs, asked, k=10, query_bytes=query_bytes).orderBy("item_id", "rank").collect()]
            assert found == list(_plain_search(documents, items, 10))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert search(docs.limit(0), asked).count() == search(docs, asked.limit(0)).count() == 0
