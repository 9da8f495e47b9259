"""Token ids of a corpus as grammar-compressed shards with random access.

Documents are put in ascending order of their ids, encoded, and written in shards of about
``SHARD_IDS`` token ids. A shard is compressed by Re-Pair: pairs of neighbouring symbols that occur
often are replaced by new symbols, round after round, until no pair is frequent. Replacing one pair
at a time would take thousands of passes, so each round replaces all frequent pairs at once, where
two overlap the left one.

A shard is one row of a Parquet table, written by Spark's committer, so that a lost executor leaves no
half-written file:

* ``part, shard``: its place in the order of documents
* ``first``: ids before it in its part
* ``doc_ids``, ``n_tokens``: its documents and their numbers of ids
* ``symbols``: the compressed sequence (unsigned 32-bit little-endian integers)
* ``rules``: the two symbols of each new symbol, which are numbered from ``first_rule`` on
* ``lengths``: the number of ids each new symbol stands for, to find a place without expanding
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcheck.llm.encoding import text_encoder, tokenizer_file
from martcheck.tables import new_work_dir, read_table

SHARD_IDS = 1 << 20
_LEAST_COUNT = 16
_HASHED = 1 << 20

_SHARDS = ("part int, shard int, first long, doc_ids array<long>, n_tokens array<long>, symbols binary, "
           "rules binary, lengths binary, first_rule long")


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """``(symbols, rules)`` for ``ids`` below ``first_rule``; row i of ``rules`` is the pair that
    symbol ``first_rule + i`` stands for."""
    symbols, rules, n_rules = ids.astype(np.uint32), [], 0
    while True:
        left, right = symbols[:-1], symbols[1:]
        slots = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA6B)) >> np.uint32(12)
        often = np.bincount(slots, minlength=_HASHED) >= _LEAST_COUNT
        places = np.flatnonzero(often[slots])
        pairs = left[places].astype(np.uint64) << np.uint64(32) | right[places]
        found, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        frequent = counts >= _LEAST_COUNT
        if not frequent.any():
            break
        chosen = frequent[which]
        places, which = places[chosen], which[chosen]
        # Of overlapping places, keep every second one from the start of their run.
        starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        within = np.arange(len(places)) - np.repeat(starts, np.diff(starts, append=len(places)))
        places, which = places[within % 2 == 0], which[within % 2 == 0]
        numbers = np.cumsum(frequent) - 1 + n_rules + first_rule
        rules.append(np.stack([found[frequent] >> np.uint64(32), found[frequent] & np.uint64(0xFFFFFFFF)], axis=1))
        n_rules += len(rules[-1])
        symbols = symbols.copy()
        symbols[places] = numbers[which]
        symbols = np.delete(symbols, places + 1)
    return symbols, np.concatenate(rules).astype(np.uint32) if rules else np.zeros((0, 2), np.uint32)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The number of ids that each rule's symbol stands for."""
    lengths = np.zeros(len(rules), np.uint32)
    while (open_ := lengths == 0).any():
        sides = np.where(rules[open_] < first_rule, 1, lengths[np.maximum(rules[open_], first_rule) - first_rule])
        lengths[open_] = np.where((sides > 0).all(axis=1), sides.sum(axis=1), 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (new := symbols >= first_rule).any():
        ends = np.cumsum(new + np.int64(1))
        wider = np.empty(ends[-1], np.uint32)
        wider[ends[~new] - 1] = symbols[~new]
        pairs = rules[symbols[new] - np.uint32(first_rule)]
        wider[ends[new] - 2], wider[ends[new] - 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def read_ids(shard: dict, start: int, count: int) -> np.ndarray:
    """``count`` ids of a shard row from the id at ``start`` on, expanding only the symbols there."""
    symbols, first_rule = np.frombuffer(shard["symbols"], "<u4"), shard["first_rule"]
    rules, lengths = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), np.frombuffer(shard["lengths"], "<u4")
    new = symbols >= first_rule
    sizes = np.ones(len(symbols), np.int64)
    sizes[new] = lengths[symbols[new] - np.uint32(first_rule)]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + count, "left") + 1
    skipped = start - (ends[low - 1] if low else 0)
    return expand(symbols[low:high], rules, first_rule)[skipped : skipped + count]


def _write_shards(tokenizer: str, end_id: int, first_rule: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, texts, held, shard, first = [], [], 0, 0, 0

        def full() -> pd.DataFrame:
            nonlocal doc_ids, texts, held, shard, first
            symbols, rules = compress(np.frombuffer(b"".join(texts), "<u4"), first_rule)
            row = (part, shard, first, doc_ids, [len(t) // 4 for t in texts], symbols.astype("<u4").tobytes(),
                   rules.astype("<u4").tobytes(), rule_lengths(rules, first_rule).astype("<u4").tobytes(), first_rule)
            first, shard, doc_ids, texts, held = first + held, shard + 1, [], [], 0
            return pd.DataFrame([row], columns=[c.split()[0] for c in _SHARDS.split(", ")])

        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else 0
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                for doc_id, ids in zip(rows["doc_id"], text_encoder(tokenizer).encode(rows["text"])):
                    doc_ids.append(int(doc_id))
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SHARD_IDS:
                        yield full()
        text_encoder(tokenizer).forget()
        if doc_ids:
            yield full()

    return run


def _read_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for shard in batch.to_dict("records"):
            sizes = np.asarray(shard["n_tokens"], np.int64)
            ends = np.cumsum(sizes)
            ids = memoryview(read_ids(shard, 0, int(ends[-1])).astype("<u4").tobytes())
            yield pd.DataFrame({
                "part": shard["part"], "doc_id": shard["doc_ids"], "within": shard["first"] + ends - sizes,
                "n_tokens": sizes,
                "ids_crc32": [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends, sizes)]})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, first_rule: int = 1 << 20) -> None:
    """Write the ids of every text of ``docs(doc_id, text)``, each followed by ``end_id``, at ``path``.

    Documents are ordered by ``doc_id``; rows without one are left out, as they have no place in that
    order, and rows that repeat one are written one after the other. NULL and empty texts have the end
    id alone. ``first_rule`` must lie above all ids of the tokenizer. Other columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange(partitions, "doc_id")
    ordered = ordered.sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ordered.mapInPandas(_write_shards(tokenizer, end_id, first_rule), _SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32``, all from the decoded ids."""
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    # One row per part, so their number is that of the writer's tasks.
    before = Window.partitionBy(F.lit(1)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    docs = shards.mapInPandas(_read_documents, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all ``documents`` by byte-level BPE, write them as compressed shards and read them back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
