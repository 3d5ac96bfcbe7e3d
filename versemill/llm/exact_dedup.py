"""Exact duplicates through an index of live text digests gated by cuckoo filters.

Digests are dealt to buckets by hash. Each bucket keeps the stored keys of its live
digests and, before them, a small cuckoo filter. An arriving digest that misses the
filter is certainly new; one that hits is verified against the bucket's stored
keys. Deleted digests leave both. A filter that overflows is replaced by one of twice
the size, refilled from the stored keys, so no digest is ever refused or lost.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.llm.tables import written
from versemill.session import ship_package

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text whose white-space runs are single spaces; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


class CuckooFilter:
    """A set summary with deletion: 16-bit marks, each in one of two four-slot cells."""

    SLOTS = 4
    MOVES = 200

    def __init__(self, cells: int = 64):
        self.cells = cells  # a power of two
        self.marks = array("H", bytes(2 * cells * self.SLOTS))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "big") or 1
        cell = int.from_bytes(digest[:8], "big") & (self.cells - 1)
        return mark, cell, self._other(cell, mark)

    def _other(self, cell: int, mark: int) -> int:
        return cell ^ (mark * 0x5BD1E995 & (self.cells - 1))

    def _find(self, cell: int, mark: int) -> int:
        for slot in range(cell * self.SLOTS, (cell + 1) * self.SLOTS):
            if self.marks[slot] == mark:
                return slot
        return -1

    def __contains__(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        return self._find(one, mark) >= 0 or self._find(two, mark) >= 0

    def insert(self, digest: bytes) -> bool:
        """False if no slot was found; the filter must then be rebuilt larger."""
        mark, cell, other = self._places(digest)
        for place in (cell, other):
            if (slot := self._find(place, 0)) >= 0:
                self.marks[slot] = mark
                return True
        for move in range(self.MOVES):
            slot = other * self.SLOTS + (mark + move) % self.SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            other = self._other(other, mark)
            if (slot := self._find(other, 0)) >= 0:
                self.marks[slot] = mark
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Removes one mark of a digest that was inserted."""
        mark, one, two = self._places(digest)
        slot = max(self._find(one, mark), self._find(two, mark))
        if slot >= 0:
            self.marks[slot] = 0


class DigestBucket:
    """Live digests of one bucket: [smallest document id, documents] by digest."""

    def __init__(self) -> None:
        self.stored: dict[bytes, list[int]] = {}
        self.filter = CuckooFilter()

    def insert(self, digest: bytes, doc_id: int, count: int) -> None:
        entry = self.stored.get(digest) if digest in self.filter else None
        if entry:
            entry[0], entry[1] = min(entry[0], doc_id), entry[1] + count
            return
        self.stored[digest] = [doc_id, count]
        if not self.filter.insert(digest):
            self._resize()

    def delete(self, digest: bytes, next_id: int, count: int) -> None:
        """``next_id``: smallest id among the documents left with this digest, if any are."""
        entry = self.stored.get(digest) if digest in self.filter else None
        if not entry:
            return
        if entry[1] > count:
            entry[0], entry[1] = next_id, entry[1] - count
        else:
            del self.stored[digest]
            self.filter.delete(digest)

    def _resize(self) -> None:
        cells = self.filter.cells
        while True:
            cells *= 2
            self.filter = CuckooFilter(cells)
            if all(map(self.filter.insert, self.stored)):
                return


_STORED, _DELETED, _INSERTED = 0, 1, 2
_CHANGE = "digest binary, step int, doc_id long, n long"
_NO_ID = (1 << 63) - 1  # stands for a missing id within the index: larger than any other, and still a whole number


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for the copies within a batch, so that a frequent text is small before the shuffle."""
    for batch in batches:
        found = batch.groupby(["digest", "step"], as_index=False).agg(
            doc_id=("doc_id", "min"), n=("n", "sum"))
        yield found[["digest", "step", "doc_id", "n"]]


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One bucket's changes: stored keys first, then deletions, then insertions."""
    bucket = DigestBucket()
    for batch in batches:
        columns = (batch["digest"], batch["step"].tolist(), batch["doc_id"].tolist(), batch["n"].tolist())
        for digest, step, doc_id, count in zip(*columns):
            (bucket.delete if step == _DELETED else bucket.insert)(digest, doc_id, count)
    rows = list(bucket.stored.items())
    for at in range(0, len(rows), 50_000):
        part = rows[at:at + 50_000]
        yield pd.DataFrame({
            "digest": [k for k, _ in part], "keep_id": [v[0] for _, v in part],
            "group_size": [v[1] for _, v in part],
        })


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, digest) of every document; ``digest`` is 32 bytes."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.unhex(text_digest(F.col(text_col))).alias("digest"))


def _known(id_col: str) -> Column:
    return F.coalesce(id_col, F.lit(_NO_ID)).alias("doc_id")


def digest_groups(inserted: DataFrame, stored: DataFrame | None = None,
                  deleted: DataFrame | None = None, left: DataFrame | None = None) -> DataFrame:
    """(digest, keep_id, group_size) of every live digest after a set of changes.

    ``inserted`` and ``deleted`` hold (doc_id, digest) rows. ``stored`` is an
    earlier result of this function, and ``left`` the (doc_id, digest) rows that
    remain of it once ``deleted`` is gone; both are needed for deletions. Without
    ``stored`` the index starts empty.
    """
    ship_package(inserted.sparkSession)
    one = F.lit(1).cast("long").alias("n")
    changes = inserted.select("digest", F.lit(_INSERTED).alias("step"), _known("doc_id"), one).mapInPandas(
        _combined, _CHANGE)
    if stored is not None:
        changes = changes.unionByName(stored.select(
            "digest", F.lit(_STORED).alias("step"), _known("keep_id"),
            F.col("group_size").alias("n")))
    if deleted is not None:
        if left is None:
            raise ValueError("deletions need the documents that are left")
        gone = deleted.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
        heirs = left.join(gone, "digest", "left_semi").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        changes = changes.unionByName(gone.join(heirs, "digest", "left").select(
            "digest", F.lit(_DELETED).alias("step"), _known("doc_id"), "n"))
    return (
        changes.repartition("digest").sortWithinPartitions("step")
        .mapInPandas(_apply, "digest binary, keep_id long, group_size long")
        .withColumn("keep_id", F.nullif("keep_id", F.lit(_NO_ID)))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after each white-space run becomes one space;
    the smallest id of equal texts stays. Null and empty texts are equal to each
    other. Rows that repeat an id and text count each in ``group_size`` and share
    the verdict. A row without an id counts too, and stays only if no equal text has one. An empty table gives no rows; other columns are ignored.
    """
    rows = written(digests(docs, id_col, text_col), "digests")
    return rows.join(digest_groups(rows), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
