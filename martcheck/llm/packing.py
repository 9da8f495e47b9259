"""Packing documents into training sequences by best-fit decreasing.

Documents are encoded and cut into pieces only where they are longer than a sequence. Pieces are dealt
into groups of bounded size, so that groups pack side by side. Within a group, pieces are placed from
long to short, each into the open sequence with the least room that still holds it. A segment tree over
the possible remaining capacities finds that sequence in a number of steps logarithmic in the capacity.
Only lengths are packed; the token ids stay in storage and are joined to their places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.llm.encoding import text_encoder, tokenizer_file
from martcheck.tables import new_work_dir, read_table

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 100_000


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._open = np.zeros(2 * self._leaves, np.int64).tolist()  # open sequences below each node
        self._at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        """Open ``sequence`` with ``room`` tokens left."""
        self._at[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``length``."""
        node = length + self._leaves
        if not self._open[node]:
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return room, self._at[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each length; no sequence holds more than ``capacity``."""
    sequences, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    tree = OpenSequences(capacity)
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        found = tree.take(length)
        if found is None:
            found, used = (capacity, used), used + 1
        room, sequence = found
        sequences[at], offsets[at] = sequence, capacity - room
        if room > length:
            tree.add(room - length, sequence)
    return sequences, offsets


def _pieces(tokenizer: str, capacity: int, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, part = [], batch.iloc[at : at + 256]
                for doc_id, ids in zip(part["doc_id"], text_encoder(tokenizer).encode(part["text"])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), width)):
                        own = ids[start : start + width]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, own))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
        text_encoder(tokenizer).forget()

    return run


def _pack_group(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "row"], kind="stable")
        sequences, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"row": rows["row"].to_numpy(), "offset": offsets,
                             "sequence_id": (rows["pack"].to_numpy(np.int64) << 32) + sequences})

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """The pieces of ``docs(doc_id, text)`` and their places in sequences of at most ``capacity`` tokens.

    Every text ends with ``end_id``; NULL and empty texts are that id alone. Returns ``doc_id, piece,
    start, length, ids, sequence_id, offset``; ``ids`` holds the token ids of the piece as little-endian
    unsigned 32-bit integers, and those of a sequence in the order of ``offset`` are its content. Rows
    that repeat a ``doc_id`` are packed as documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, piece int, start long, length long, ids binary"
    found = docs.select("doc_id", "text").mapInPandas(_pieces(tokenizer, capacity, end_id), schema)
    drawn = F.xxhash64("doc_id", "piece", F.crc32("ids"))
    found.select("*", F.monotonically_increasing_id().alias("row"), drawn.alias("drawn")).write.parquet(path := new_work_dir(spark, "pieces"))
    pieces = spark.read.parquet(path)
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.select("row", "doc_id", "piece", "length", F.pmod("drawn", F.lit(groups)).alias("pack"))
    places = dealt.groupBy("pack").applyInPandas(_pack_group(capacity), "row long, offset long, sequence_id long")
    return pieces.join(places, "row").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all ``documents`` lies in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
