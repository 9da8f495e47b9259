"""Near-duplicate documents by MinHash signatures joined coordinate by coordinate.

Every document gets a signature: for each of ``COORDINATES`` hash functions the least value over its
distinct word shingles. Two documents agree in a coordinate with a probability equal to the
resemblance (Jaccard similarity) of their shingle sets. Documents are posted under each
(coordinate, value) pair of a signature prefix, an inverted index over coordinates. Pairs that meet
in the index and agree in at least ``MATCHES`` coordinates are confirmed on their full shingle sets.
The prefix is as long as it takes for such a pair to meet at least twice. Signatures are compared first, and
only the texts of documents that agree with another one of their group are read again.

With 20 coordinates and 6 matches, a pair of resemblance 0.8 is overlooked once in five million
times. Documents with equal shingle sets are one item from the start, and groups of near copies are
compared through hubs (see :mod:`martcheck.llm.posting_groups`), so neither lists all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.llm.components import connected_components
from martcheck.llm.posting_groups import linked_pairs
from martcheck.llm.words import forget_words, min_hashes, mix, shingles, signature_constants
from martcheck.tables import new_work_dir, read_table

COORDINATES = 20
MATCHES = 6
_MULTIPLIERS = signature_constants(COORDINATES)
_PREFIX = COORDINATES - MATCHES + 2

_SKETCH = "doc_id long, n_shingles long, set_high long, set_low long, signature binary, keys array<long>"


def _sketches(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    places = np.arange(_PREFIX, dtype=np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, size)
                digest = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
                signature = min_hashes(found, _MULTIPLIERS)
                keys = mix(signature[:_PREFIX] + places).view(np.int64) if len(found) else None
                out.append((doc_id, len(found), digest[0], digest[1], signature.tobytes(), keys))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_high", "set_low", "signature", "keys"])
        forget_words()

    return run


def _alike(size: int, percent: int) -> Callable[[pd.Series], Callable[[int], np.ndarray]]:
    def load(texts: pd.Series) -> Callable[[int], np.ndarray]:
        sets = [shingles(text, size) for text in texts]
        signatures = np.stack([min_hashes(s, _MULTIPLIERS) for s in sets])
        sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]

        def linked(at: int) -> np.ndarray:
            matched = (signatures == signatures[at]).sum(axis=1) >= MATCHES
            if matched.sum() <= 8:
                shared = np.zeros(len(sets), np.int64)
                for i in np.flatnonzero(matched):
                    shared[i] = len(np.intersect1d(sets[i], sets[at], assume_unique=True))
            else:
                low = np.searchsorted(values, sets[at], "left")
                counts = np.searchsorted(values, sets[at], "right") - low
                # A million places at a time, as a shingle can be in every set.
                cuts = np.searchsorted(np.cumsum(counts), np.arange(1_000_000, counts.sum(), 1_000_000))
                shared = np.zeros(len(sets), np.int64)
                for first, n in zip(np.split(low, cuts), np.split(counts, cuts)):
                    places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                    shared += np.bincount(owners[places], minlength=len(sets))
            return matched & (100 * shared >= percent * (sizes + sizes[at] - shared))

        return linked

    return load


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct shingles of ``shingle_words`` words share at
    least ``percent`` per cent of their union. ``component_id`` is the smallest ``doc_id`` that links
    reach, and ``kept`` marks that document. Words are runs of characters other than ASCII white
    space, compared without regard to the case of A-Z. A document with fewer words has its whole word
    sequence as its one shingle. NULL, empty and blank texts have no shingles and link with nothing.
    Rows that repeat a ``doc_id`` with one text share their result. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    texts.mapInPandas(_sketches(shingle_words), _SKETCH).write.parquet(path := new_work_dir(spark, "signatures"))
    sketches = spark.read.parquet(path)
    same = ["set_high", "set_low"]
    items = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys"),
        F.min_by("signature", "doc_id").alias("sketch"))
    postings = items.select("id", F.explode("keys").alias("key"))
    payloads = texts.select(F.col("doc_id").alias("id"), F.col("text").alias("payload"))
    links = linked_pairs(postings, payloads, _alike(shingle_words, percent), sketches=items.select("id", "sketch"),
                         alike=lambda a, b: (a == b).sum(axis=1) >= MATCHES)
    components = connected_components(links)
    classes = items.select(*same, "id").join(components, "id", "left").select(
        *same, F.coalesce("component", "id").alias("class_id"))
    joined = sketches.drop("keys", "signature").join(classes, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among ``documents``, by shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
