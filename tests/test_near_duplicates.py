"""Near-duplicate lyrics against a comparison of all pairs, on songs invented for the test."""

import hashlib
import random
from itertools import combinations

from versemill.operators.near_duplicates import near_duplicate_lyrics
from versemill.sources.tables import ARCHIVE_SCHEMA


def _shingles(text):
    words = text.split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))}


def test_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(5)
    chorus = " ".join(f"la{i}" for i in range(8))
    texts = ["la", "la la", "la la la la", "", "  "]
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 90))]
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(f"{' '.join(copy)} {chorus}")
    rows = [("s", "A", f"/{i:03} ", (1, 0, 0, i), "t", None, None, None, None, None, t) for i, t in enumerate([*texts, None])]
    listed = spark.createDataFrame([("/007 ",)], "link string")
    links = {}
    for i, text in enumerate(texts):
        if text.strip() and i != 7:
            links.setdefault(text, f"/{i:03}")
    want = set()
    for pair in combinations(links, 2):
        a, b = sorted(pair, key=lambda t: hashlib.md5(t.encode()).hexdigest())
        one, two = _shingles(a), _shingles(b)
        if 5 * len(one & two) >= 4 * len(one | two):
            want.add((*[hashlib.md5(t.encode()).hexdigest() for t in (a, b)], links[a], links[b],
                      len(one & two) / len(one | two)))
    found = [tuple(r) for r in near_duplicate_lyrics(spark.createDataFrame(rows, ARCHIVE_SCHEMA), listed).collect()]
    assert len(want) > 20 and len(found) == len(want) and set(found) == want
