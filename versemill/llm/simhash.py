"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Links are found with an inverted index over positional bytes. Two 64-bit
fingerprints that differ in at most three bits share at least five of their
eight bytes in place. The index posts each distinct fingerprint under sets of
four byte positions chosen so that any five shared positions contain one of the
sets; fingerprints that meet under a posting have their shared positional bytes
tallied, pairs below the guaranteed five are dropped, and the rest are verified
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versemill.llm.components import connected_components
from versemill.llm.tables import text_bytes, written
from versemill.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_BYTES = 8
# The 14 sets of four positions whose numbers cancel under exclusive or: every set of
# three positions lies in one of them, so at most three changed bytes leave a set whole.
POSTED_POSITIONS = tuple(c for c in combinations(range(_BYTES), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0)
# A posting list above this length is refined by one more shared byte before comparing.
_DENSE_LIST = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text: the majority bits of its shingles' hashes.

    Words are runs of non-space characters with A-Z lower-cased; repeated
    shingles count repeatedly. A text with fewer words than a shingle has one
    shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    count = len(words) - n + 1
    hashes = np.fromiter(
        (digest(view[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), ends[n - 1:].tolist())),
        np.uint64, count,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 8192):  # bounds the unpacked bits of a very long text
        part = hashes[at:at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of each whole text, as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhash(text_bytes(text_col)).alias("fp"))


def _close(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints share enough positional bytes with ``one`` and differ in few bits."""
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
    hit = shared >= _BYTES - max_bits
    hit[hit] = np.bitwise_count(differing[hit]) <= max_bits
    return hit


def _forest(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within one posting list: fewer than its members.

    Each found fingerprint leaves the list, so a dense list of near copies costs
    a few passes and never yields all its pairs.
    """
    if len(members) > _DENSE_LIST:
        spread = members.view(np.uint8).reshape(-1, _BYTES)
        free = [i for i in range(_BYTES) if spread[:, i].min() != spread[:, i].max()]
        if len(free) > max_bits:  # a close pair shares one of these bytes too
            for i in free:
                order = np.argsort(spread[:, i], kind="stable")
                cuts = np.flatnonzero(np.diff(spread[order, i])) + 1
                for part in np.split(members[order], cuts):
                    yield from _forest(part, max_bits)
            return
    left = members
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        root = queue[0]
        while queue and len(left):
            hit = _close(queue.pop(), left, max_bits)
            if hit.any():
                found, left = left[hit], left[~hit]
                queue.extend(found)
                yield from ((int(root), int(x)) for x in found)


def _links_in_lists(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each posting list of a partition sorted by list."""

    def links(keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
        shared = ends - starts > 1
        found = [x for a, b in zip(starts[shared], ends[shared]) for x in _forest(fps[a:b], max_bits)]
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    keys, fps = [], []  # the list at the end of the last batch, which may go on in the next
    for batch in batches:
        if not len(batch):
            continue
        key, fp = batch["posting"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
        cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
        last = cuts[-1] if len(cuts) else 0
        if last or keys and keys[0][0] != key[0]:
            yield links(np.concatenate([*keys, key[:last]]), np.concatenate([*fps, fp[:last]]))
            keys, fps = [], []
        keys.append(key[last:])
        fps.append(fp[last:])
    if keys:
        yield links(np.concatenate(keys), np.concatenate(fps))


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` with the same components as all close pairs.

    Two fingerprints are close when they differ in at most ``max_bits`` bits. Within a posting
    list, all that close pairs connect is linked to one member, so links stay fewer than postings.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the posted position sets guarantee matches for 0 to 3 differing bits")
    ship_package(distinct.sparkSession)
    postings = F.array(*[F.col("fp").bitwiseAND(F.lit(_mask(p))) for p in POSTED_POSITIONS])
    posted = distinct.select("fp", F.posexplode(postings).alias("positions", "value")).select(
        "fp", F.xxhash64("positions", "value").alias("posting")
    )
    return (
        posted.repartition("posting").sortWithinPartitions("posting")
        .mapInPandas(lambda batches: _links_in_lists(batches, max_bits), "a long, b long")
        .distinct()
    )


def _mask(positions: tuple[int, ...]) -> int:
    bits = sum(0xFF << (8 * p) for p in positions)
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links. ``fingerprint`` is
    16 lowercase hex digits. Null and empty texts have fingerprint zero and link
    like any other; repeated rows get equal results; an empty table gives none.
    Other columns of ``docs`` are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(first.select("fp"), max_bits)
    # Fingerprints are linked, not ids: an id that stands for two texts doesn't join what is like either.
    joined = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    placed = first.join(joined, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("class"))
    smallest = placed.groupBy("class").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "class").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
