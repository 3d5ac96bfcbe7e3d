"""Writes token sequences to binary shards in a shuffled training order that can be resumed anywhere.

The corpus is cut into sequences of equal length. A keyed Feistel network permutes
their numbers, walking the cycle until a number is in range, so every sequence has one
slot in the global order and no order is ever stored or sorted. A shard holds a range of
slots, one record after another with a fixed stride, so a reader seeks any slot directly:

    shard=SLOT // shard_sequences, byte offset (SLOT % shard_sequences) * stride

Each record is ``sequence_tokens`` ids and a closing id 0, as little-endian unsigned 16-bit numbers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from versemill.llm.tables import known_id, real_id, text_bytes, written
from versemill.llm.tokens import ID_TYPE, vocabulary_path, word_tokens
from versemill.session import new_run_dir, ship_package

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
STORED_TYPE = "<u2"
END = np.zeros(1, STORED_TYPE)
_FEISTEL_ROUNDS = 4
_SEQUENCE = "task int, nth long, doc_ids array<long>, tokens int, ids_crc32 long, ids binary"


def _mixed(half: np.ndarray, key: int, round_: int) -> np.ndarray:
    """A 64-bit hash of one half of the number, the key and the round."""
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + round_ * 0xD1B54A32D192ED03) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The permuted place of each number below ``total``; different numbers get different places."""
    bits = np.uint64(max(1, -(-max(1, total - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(bits)) - 1)
    place = numbers.astype(np.uint64)
    outside = np.ones(len(place), bool)
    while outside.any():
        left, right = place[outside] >> bits, place[outside] & mask
        for round_ in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (_mixed(right, key, round_) & mask)
        place[outside] = left << bits | right
        outside = place >= total
    return place.astype(np.int64)


def _sequences(batches: Iterator[pd.DataFrame], path: str, length: int) -> Iterator[tuple[np.ndarray, list[int]]]:
    """A task's token stream cut into sequences, with the documents in each. Only the last may be shorter."""
    words, kept, size, docs = word_tokens(path), [], 0, []
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
            ids = np.frombuffer(words.encode(text), ID_TYPE)
            if len(ids) and ids.max() > np.iinfo(STORED_TYPE).max:
                raise ValueError(f"token id {ids.max()} of document {doc_id} doesn't fit the records' 16 bits")
            ids = np.concatenate((ids.astype(STORED_TYPE), END))
            while len(ids):
                part, ids = ids[:length - size], ids[length - size:]
                kept.append(part)
                docs.append(doc_id)
                size += len(part)
                if size == length:
                    yield np.concatenate(kept), docs
                    kept, size, docs = [], 0, []
    if size:
        yield np.concatenate(kept), docs


def _batched(rows: Iterator[tuple], columns: list[str], size: int = 256) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def write_training_order(docs: DataFrame, path: str, key: int = 0, id_col: str = "doc_id", text_col: str = "text",
                         sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
                         vocabulary: str | None = None) -> DataFrame:
    """Writes the shards under ``path`` and returns one row per sequence.

    slot, shard, tokens (without padding), ids_crc32 (of the unpadded 16-bit ids) and doc_ids (in order).
    Every document is followed by id 0, a null or empty text being that id alone; a sequence that ends a task's
    documents is padded with 0. Texts are tokenised once: the sequences are stored compressed, which also
    fixes their numbers, and travel so to their shards. An empty table writes no shard and gives no rows.
    A token id over 65,535 fails the job.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = vocabulary_path(vocabulary)
    texts = docs.select(known_id(F.col(id_col)).alias("doc_id"), text_bytes(text_col).alias("text"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, packer = TaskContext.get().partitionId(), ZstdCompressor()
        rows = ((task, nth, list(dict.fromkeys(ids)), len(tokens), zlib.crc32(tokens.tobytes()),
                 packer.compress(tokens.tobytes().ljust(sequence_tokens * END.itemsize, b"\0")))
                for nth, (tokens, ids) in enumerate(_sequences(batches, vocabulary, sequence_tokens)))
        yield from _batched(rows, ["task", "nth", "doc_ids", "tokens", "ids_crc32", "ids"])

    numbered = written(texts.mapInPandas(number, _SEQUENCE), "sequences")
    first, total = {}, 0
    for task, count in numbered.groupBy("task").count().orderBy("task").collect():  # one small row a task
        first[task], total = total, total + count

    @F.pandas_udf("long")
    def slot(task: pd.Series, nth: pd.Series) -> pd.Series:
        return pd.Series(slots(task.map(first).to_numpy(np.int64) + nth.to_numpy(np.int64), total, key))

    @F.pandas_udf("binary")
    def unpacked(ids: pd.Series) -> pd.Series:
        return ids.map(ZstdDecompressor().decompress)

    shard = F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard")
    placed = numbered.withColumn("slot", slot("task", "nth"))
    if total:
        shards = -(-total // shard_sequences)
        (
            placed.select("slot", shard, "ids").repartitionById(shards, F.col("shard"))  # one shard a task
            .select("slot", "shard", unpacked("ids").cast("string").alias("ids"))  # the same bytes, as text files take them
            .sortWithinPartitions("shard", "slot").select("shard", "ids")
            .write.partitionBy("shard").option("lineSep", END.tobytes().decode()).text(path)
        )
    return placed.select("slot", shard, "tokens", "ids_crc32", F.transform("doc_ids", real_id).alias("doc_ids"))


def stride(sequence_tokens: int = SEQUENCE_TOKENS) -> int:
    """Bytes from one record to the next."""
    return (sequence_tokens + 1) * END.itemsize


def records(shard: bytes, sequence_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequences in the bytes of a shard, or of any whole records of one, a row each."""
    return np.frombuffer(shard, STORED_TYPE).reshape(-1, sequence_tokens + 1)[:, :-1]


def shuffled_shards(docs: DataFrame, **options) -> DataFrame:
    """``write_training_order`` into a new folder of the cluster's shared folder, with the folder in ``path``."""
    path = new_run_dir(docs.sparkSession, "training-order")
    return write_training_order(docs, path, **options).withColumn("path", F.lit(path))
