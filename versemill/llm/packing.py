"""Packs documents into fixed-length training sequences with little room left over.

Which lengths share a sequence is a cutting-stock problem. Its configuration
linear program has one unknown for each way of filling a sequence. It is solved over the
length histogram, in length classes, by multiplicative weights: a knapsack over the room
finds the filling worth most at the current prices of the classes, then the classes it
covers get cheaper. The fractional solution is rounded down, and what is left is placed
where it fits best. The histogram has at most one entry per length, so this part
stays small for any corpus; documents are tokenised, numbered and placed on Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versemill.llm.tables import known_id, real_id, text_bytes, written
from versemill.llm.tokens import ID_BYTES, vocabulary_path, word_tokens
from versemill.session import ship_package

SEQUENCE_TOKENS = 2048
END_ID = 0
LENGTH_CLASSES = 128
PRICE_ROUNDS = 1000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Token pieces of every document, each followed by the end id, cut only beyond ``capacity``.

    ``task`` and ``nth`` number the pieces of equal length within the task that
    made them; they are stable only once the result is written. ``doc_id`` is a ``known_id``.
    """
    ship_package(docs.sparkSession)
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen, task = word_tokens(path), Counter(), TaskContext.get().partitionId()
        end = END_ID.to_bytes(ID_BYTES, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    part = ids[at:at + capacity * ID_BYTES]
                    length = len(part) // ID_BYTES
                    rows.append((doc_id, piece, at // ID_BYTES, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select(known_id(F.col(id_col)).alias("doc_id"), text_bytes(text_col).alias("text")).mapInPandas(
        cut, _PIECE)


def _dearest_filling(prices: np.ndarray) -> np.ndarray:
    """Copies of each class in the filling of one sequence worth most (unbounded knapsack).

    ``prices[i]`` is for class ``i + 1``, which takes that many units of a room of
    ``len(prices)`` units.
    """
    units = len(prices)
    worth, last = np.zeros(units + 1), np.zeros(units + 1, np.int64)
    for room in range(1, units + 1):
        values = worth[room - 1::-1] + prices[:room]
        last[room] = values.argmax()
        worth[room] = values[last[room]]
    copies, room = np.zeros(units, np.int64), units
    while room > 0:
        copies[last[room]] += 1
        room -= last[room] + 1
    return copies


def configuration_program(counts: np.ndarray, rounds: int = PRICE_ROUNDS) -> list[tuple[np.ndarray, float]]:
    """(copies by class, sequences) pairs whose copies add up to about ``counts``.

    Prices start in proportion to length, as a full sequence costs the same
    whatever fills it, and fall with the share of its class that a filling covers.
    Classes without pieces cost nothing and are left out of fillings.
    """
    units = len(counts)
    present = counts > 0
    prices = np.where(present, np.arange(1, units + 1) / units, 0.0)
    covered = np.zeros(units)
    chosen: dict[bytes, list] = {}
    for _ in range(rounds):
        copies = _dearest_filling(prices) * present
        if not copies.any():
            break
        used = copies > 0
        step = 0.2 * (counts[used] / copies[used]).min()
        chosen.setdefault(copies.tobytes(), [copies, 0.0])[1] += step
        share = np.where(present, copies * step / np.maximum(counts, 1), 0.0)
        covered += share
        prices = prices * np.exp(-share)
    scale = 1 / max(1.0, np.median(covered[present])) if present.any() else 1.0
    return [(copies, amount * scale) for copies, amount in chosen.values()]


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   classes: int = LENGTH_CLASSES) -> list[tuple[list[tuple[int, int]], int]]:
    """([(length, copies)], sequences) fillings that place every piece of ``histogram`` once."""
    classes = min(classes, capacity)
    grid = capacity / classes
    stock = [[] for _ in range(classes)]  # (length, pieces) by class, longest last
    for length in sorted(histogram):
        stock[int(np.ceil(length / grid)) - 1].append([length, histogram[length]])
    counts = np.array([sum(n for _, n in s) for s in stock], dtype=float)
    left = counts.astype(np.int64)
    open_by_room: dict[int, list] = defaultdict(list)
    for copies, amount in sorted(configuration_program(counts), key=lambda x: -x[1]):
        used = np.flatnonzero(copies)
        sequences = int(min(amount, (left[used] // copies[used]).min()))
        if not sequences:
            continue
        left -= copies * sequences
        fillings = [([], capacity, sequences)]
        # Classes are a little longer than their pieces. The two shortest pieces of a filling
        # are left for the exact fit at the end, which uses up what the others leave.
        longest_first = np.repeat(used, copies[used])[::-1]
        for at in longest_first[:max(1, len(longest_first) - 2)]:
            fillings = [x for filling in fillings for x in _take(stock[at], *filling)]
        for items, room, n in fillings:
            open_by_room[room].append((items, n))
    _place_best_fit({length: n for s in stock for length, n in s if n}, capacity, open_by_room)
    return [(items, n) for found in open_by_room.values() for items, n in found]


def _take(stock: list, items: list, room: int, sequences: int) -> Iterator[tuple[list, int, int]]:
    """Adds one piece of a class to each of some equal sequences, splitting them by its exact length."""
    while sequences:
        length, n = stock[-1]
        n = min(n, sequences)
        stock[-1][1] -= n
        if not stock[-1][1]:
            stock.pop()
        sequences -= n
        yield [*items, (length, 1)], room - length, n


def _place_best_fit(counts: dict[int, int], capacity: int, open_by_room: dict[int, list]) -> None:
    """Places pieces, longest first, where least room is left over; opens sequences when none fits."""
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = next((r for r in range(length, capacity) if open_by_room.get(r)), capacity)
            if room < capacity:
                items, sequences = open_by_room[room].pop()
            else:
                items, sequences = [], -(-n // (capacity // length))
            each = min(room // length, max(1, n // sequences))
            filled = min(sequences, n // each)
            open_by_room[room - each * length].append(([*items, (length, each)], filled))
            if filled < sequences and room < capacity:
                open_by_room[room].append((items, sequences - filled))
            n -= each * filled


def _places(plan: list[tuple[list[tuple[int, int]], int]]) -> np.ndarray:
    """(length, first piece, first sequence, copies, offset) rows: where the pieces of a length go, in turn."""
    used: Counter = Counter()
    rows, first = [], 0
    for items, sequences in plan:
        offset = 0
        for length, copies in items:
            rows.append((length, used[length], first, copies, offset))
            used[length] += copies * sequences
            offset += copies * length
        first += sequences
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to written ``pieces``.

    Pieces of one length are interchangeable, so a piece only needs its number
    among them: its number within the task that made it, after those of earlier tasks.
    """
    ship_package(cut.sparkSession)
    by_task = written(cut.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = dict(by_task.groupBy("length").agg(F.sum("n")).collect())  # a row per length at most
    places = cut.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = places.value
        keys = rows[:, 0] << 48 | rows[:, 1]
        for batch in batches:
            length, nth = batch["length"].to_numpy(), (batch["before"] + batch["nth"]).to_numpy()
            found = rows[np.searchsorted(keys, length << 48 | nth, side="right") - 1]
            turn, copy = np.divmod(nth - found[:, 1], found[:, 3])
            yield batch.drop(columns=["task", "nth", "before"]).assign(
                sequence_id=found[:, 2] + turn, offset=found[:, 4] + copy * length)

    return cut.join(by_task.select("task", "length", before.alias("before")), ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "before"
    ).mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                         "sequence_id long, offset long")


def packed_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Where each document's token pieces go: one row per piece.

    doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32 (of its little-endian 32-bit ids), sequence_id, offset (its place in
    the sequence, without gaps from 0). A null or empty text is its end id alone.
    Repeated rows are packed each on their own; an empty table gives no rows; other columns
    are ignored.
    """
    packed = pack(written(pieces(docs, id_col, text_col, capacity, vocabulary), "pieces"), capacity)
    return packed.withColumn("doc_id", real_id(F.col("doc_id")))
