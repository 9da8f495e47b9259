"""Removing passages that occur more than once in a corpus, by joining sampled anchors.

A byte goes if some string of ``length`` bytes that covers it also starts elsewhere. A suffix array would
rank all positions by growing prefixes, dropping those whose prefix is unique and stopping at
``length``. Corpora have too many positions to sort each of them, so only a sample is joined: of the
strings of half the length inside every window of ``length`` bytes, the one with the least hash is the
window's anchor. Equal windows have equal anchors at equal places, and neighbouring windows mostly share
theirs, so a run of windows is one row. Anchors are compared by hashes of their bytes.

1. Half the length: anchors whose string occurs once are dropped.
2. The whole stretch of a run: where all stretches around an anchor agree, or several do, all their
   windows repeat, and they are past the threshold.
3. The full length, window by window, for the few runs left, which lie at the edges of repeats.

Texts are sequences of bytes or of words; the same steps find repeated strings of either.

An anchor found in very many different surroundings (a common passage) is counted through grouped sums
of its windows; others are compared in groups of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.llm.words import forget_words, mix, word_hashes
from martcheck.tables import new_work_dir, read_table

REPEAT_BYTES = 400
GROUP_ROWS = 2000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, (2, 256)).astype(np.uint64)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_PLACE = np.uint64((1 << 31) - 1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < count:
        steps = np.full(2 * count, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def _units(text: str | None, words: bool) -> np.ndarray:
    """The bytes of ``text``, or one 64-bit hash per word."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return word_hashes(_WORD.findall(data)) if words else np.frombuffer(data, np.uint8)


class _Hashes:
    """Hashes of any stretch of ``units`` that do not depend on where it lies; ``kind`` 0 and 1 are independent."""

    def __init__(self, units: np.ndarray, kind: int) -> None:
        codes = _BYTE_CODES[kind][units] if units.dtype == np.uint8 else mix(units + _BYTE_CODES[kind][0])
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(units)), out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _power(_INVERSE, len(self._sums))[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    found, done = values, 1
    while 2 * done <= width:
        found, done = np.minimum(found[:-done], found[done:]), 2 * done
    return np.minimum(found[: len(values) - width + 1], found[width - done :]) if width > done else found


def _runs(length: int, words: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    half = length // 2

    def of(doc_id: int, text: str | None) -> pd.DataFrame | None:
        data = _units(text, words)
        if len(data) < length:
            return None
        starts = np.arange(len(data) - half + 1)
        names = _Hashes(data, 0).of(starts, starts + half)
        anchors = (_least((names & ~_PLACE) | starts.astype(np.uint64), length - half + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last, anchors = np.append(first[1:], len(anchors)) - 1, anchors[first]
        around = _Hashes(data, 1).of(first, last + length) ^ mix((anchors - first).astype(np.uint64))
        return pd.DataFrame({"doc_id": doc_id, "anchor": names[anchors].view(np.int64), "around": around.view(np.int64),
                             "first": first, "last": last, "at": anchors})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                found = [x for x in map(of, rows["doc_id"], rows["text"]) if x is not None]
                if found:
                    yield pd.concat(found)
        forget_words()

    return run


def _cut(words: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The bytes or words that the windows of each run cover."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, stretches in zip(batch["text"], batch["runs"]):
                data = _units(text, words)
                found.append([data[r["first"] : r["end"]].tobytes() for r in stretches])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": batch["runs"], "data": found})

    return run


def _windows(rows: pd.DataFrame, length: int, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """For all windows of ``rows(anchor, data, first, at)``: the row each is of, and a hash of its content, of its
    anchor and of its place before the anchor."""
    owners, names = [], []
    anchors = mix(rows["anchor"].to_numpy().view(np.uint64))
    for i, (anchor, data, first, at) in enumerate(zip(anchors, rows["data"], rows["first"], rows["at"])):
        units = np.frombuffer(data, np.uint64 if words else np.uint8)
        starts = np.arange(len(units) - length + 1)
        own = _Hashes(units, 1).of(starts, starts + length)
        names.append(own ^ mix((at - first - starts).astype(np.uint64) + anchor))
        owners.append(np.full(len(starts), i))
    return np.concatenate(owners), np.concatenate(names).view(np.int64)


def _compare_windows(length: int, words: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        owners, names = _windows(rows, length, words)
        _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        within = np.arange(len(owners)) - np.searchsorted(owners, owners)
        repeated = np.flatnonzero(counts[which] > 1)
        starts = rows["first"].to_numpy()[owners[repeated]] + within[repeated]
        new = (np.diff(starts, prepend=-2) != 1) | (np.diff(owners[repeated], prepend=-1) != 0)
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(starts)) - 1 if len(starts) else begins
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owners[repeated][begins]],
                             "first": starts[begins], "last": starts[ends]})

    return run


def _name_windows(length: int, words: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                owners, names = _windows(rows, length, words)
                within = np.arange(len(owners)) - np.searchsorted(owners, owners)
                yield pd.DataFrame({"anchor": rows["anchor"].to_numpy()[owners], "name": names,
                                    "doc_id": rows["doc_id"].to_numpy()[owners],
                                    "first": rows["first"].to_numpy()[owners] + within})

    return run


def repeated_windows(docs: DataFrame, length: int = REPEAT_BYTES, words: bool = False) -> DataFrame:
    """``(doc_id, first, last)``: every string of ``length`` bytes that starts from ``first`` to ``last`` in the
    text of a row of ``docs(doc_id, text)`` also starts elsewhere. Together they are all such strings. With
    ``words``, strings and places are counted in words instead of bytes, and white space may differ."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    runs = texts.mapInPandas(_runs(length, words), "doc_id long, anchor long, around long, first int, last int, at int")
    anchors = runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("around") == F.max("around")).alias("agree")).where("n > 1").drop("n")
    runs.join(anchors, "anchor").write.parquet(path := new_work_dir(spark, "repeated-anchors"))
    found = spark.read.parquet(path)
    whole = found.where("agree").select("doc_id", "first", "last")

    mixed = found.where("not agree")
    kinds = mixed.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "last", "at")).alias("one"))
    several = mixed.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "doc_id", "first", "last")
    sizes = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    ones = kinds.join(sizes, "anchor").select("anchor", "kinds", "one.*").withColumn("end", F.col("last") + length)
    wanted = ones.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "kinds", "first", "end", "at")).alias("runs"))
    run_type = "array<struct<anchor:long,kinds:long,first:int,end:int,at:int>>"
    cut = texts.join(wanted, "doc_id").mapInPandas(_cut(words), f"doc_id long, runs {run_type}, data array<binary>")
    cut.select("doc_id", F.explode(F.arrays_zip("runs", "data")).alias("x")).select(
        "doc_id", "x.runs.*", "x.data").write.parquet(path := new_work_dir(spark, "edges"))
    edges = spark.read.parquet(path)
    rare = edges.where(F.col("kinds") <= GROUP_ROWS)
    # Groups hold about GROUP_ROWS runs of whole anchors.
    group = F.pmod(F.xxhash64("anchor"), F.lit(rare.count() // GROUP_ROWS + 1)).alias("group")
    few = rare.groupBy(group).applyInPandas(
        _compare_windows(length, words), "doc_id long, first int, last int")
    named = edges.where(F.col("kinds") > GROUP_ROWS).mapInPandas(
        _name_windows(length, words), "anchor long, name long, doc_id long, first int")
    common = named.groupBy("anchor", "name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    many = named.join(common, ["anchor", "name"]).select("doc_id", "first", F.col("first").alias("last"))
    return whole.unionByName(several).unionByName(few).unionByName(many)


def _remove(length: int, words: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def one(text: str | None, found: list | None) -> tuple[int, int, int, bytes]:
        data = (text or "").encode("utf-8", "surrogatepass")
        if found is None or not len(found):
            return len(data), 0, 0, data
        bounds = [m.span() for m in _WORD.finditer(data)] if any(r["words"] for r in found) else []
        stretches = [(bounds[r["first"]][0], bounds[r["last"] + words - 1][1]) if r["words"] else
                     (r["first"], r["last"] + length) for r in found]
        kept, at, spans, end = [], 0, 0, -1
        for first, after in sorted(stretches):
            if first > end or not spans:
                kept.append(data[at:first])
                spans += 1
            end = max(end, after)
            at = end
        rest = b"".join([*kept, data[at:]])
        return len(data), len(data) - len(rest), spans, rest

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [one(t, r) for t, r in zip(batch["text"], batch["found"])]
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index)
            yield pd.concat([batch.drop(columns=["text", "found"]), out], axis=1)

    return run


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES, words: int | None = None) -> DataFrame:
    """``docs`` without its text, with ``n_bytes, n_removed, n_spans`` and ``kept``, the bytes left.

    All bytes covered by a string of ``length`` bytes that also starts elsewhere, in the same text or
    another, are removed; strings are judged on the input. If ``words`` is given, so are all passages of that
    many words that occur twice, however short in bytes; words are runs of characters other than ASCII white
    space, and the white space between them may differ. ``n_spans`` counts the stretches removed. NULL
    texts are empty. Removal may cut a character in two. Rows that repeat a ``doc_id`` repeat each other's
    text and are judged together; rows without one are left as they are. ``docs`` has the columns
    ``doc_id, text`` and any others whose names differ from those added.
    """
    windows = repeated_windows(docs, length).withColumn("words", F.lit(False))
    if words:
        windows = windows.unionByName(repeated_windows(docs, words, words=True).withColumn("words", F.lit(True)))
    found = windows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "words")).alias("found"))
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others])
    joined = docs.join(found, "doc_id", "left").select(*[f"`{f.name}`" for f in others], "text", "found")
    return joined.mapInPandas(_remove(length, words), schema + ", n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without strings of 400 bytes that occur twice.

    ``kept_sha256`` is of the bytes left, and ``text`` shows them with U+FFFD for a character cut in two."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
