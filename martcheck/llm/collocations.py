"""Phrases whose words belong together, from a weighted de Bruijn graph of word sequences.

A text is cut into pieces at punctuation and line ends. The graph's nodes are sequences of three words, and an
edge leads from one to the next that overlaps it in two words, so an edge is a sequence of four words; its
weight is how often that occurs. Only edges are counted in the texts. How often a node occurs follows from the
graph: as often as its edges lead on, and once more for each piece that ends there. The same flow gives the
counts of two words from those of three.

A phrase can only be frequent when all of its words are, so words are counted first, and a rare word ends a
piece. The frequent words reach the tasks as a bitmap of ``_SLOTS`` bits whatever their number: a rare word that
shares its bit with a frequent one is taken along and costs time, not correctness.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcheck.tables import new_work_dir, read_table

LEAST_COUNT = 30
_SLOTS = 1 << 26
_HELD = 400_000
_PATH_WORDS = 2_000_000
_SHARE = 200
# Pieces end at punctuation and line ends, words also at spaces and tabs.
_TO_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\x0d\t", b"\n" * 9 + b" ")


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows() -> pd.DataFrame:
        found = [(lang, word.decode(), n) for lang, words in counts.items() for word, n in words.items()]
        counts.clear()
        return pd.DataFrame(found, columns=["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = counts[lang]
            words.update((text or "").encode().lower().translate(_TO_PIECES).split())
            if len(words) > _HELD:
                yield rows()
    if any(counts.values()):
        yield rows()


def _slot(lang: str, word: bytes) -> int:
    return zlib.crc32(word, zlib.crc32(f"{lang} ".encode())) % _SLOTS


def _word_bitmap(words: DataFrame) -> np.ndarray:
    """One bit for every word of ``words(lang, word)``, gathered as at most ``_SLOTS / 64`` integers."""
    slot = F.crc32(F.concat_ws(" ", "lang", "word").cast("binary")) % _SLOTS
    bits = words.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(_SLOTS // 64, np.int64)
    bitmap[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return bitmap


def _very_frequent(words: DataFrame) -> dict[str, set[bytes]]:
    """Per language the words that are one in ``_SHARE`` or more, so at most ``_SHARE`` of them."""
    totals = words.groupBy("lang").agg((F.sum("n") / _SHARE).alias("bound"))
    found: dict[str, set[bytes]] = defaultdict(set)
    for row in words.join(totals, "lang").where("n >= bound").select("lang", "word").toLocalIterator():
        found[row["lang"]].add(row["word"].encode())
    return dict(found)


class _WordIds(dict):
    """Numbers the frequent words of a language from 1; rare words and piece ends are 0, no word is -1."""

    def __init__(self, lang: str, bitmap: np.ndarray, very_frequent: set[bytes]) -> None:
        self.lang, self.bitmap, self.very_frequent = lang, bitmap, very_frequent
        self.names, self.slots = [None], [0]
        self.update({b"\n": 0, b"": -1})

    def __missing__(self, word: bytes) -> int:
        slot = _slot(self.lang, word)
        found = 0
        if int(self.bitmap[slot // 64]) >> slot % 64 & 1:
            found = len(self.names)
            self.names.append(word)
            self.slots.append(slot)
        self[word] = found
        return found


def _edges_of(ids: list[np.ndarray], words: _WordIds) -> pa.Table:
    """Every place where two frequent words follow each other, with the next two words as far as the piece goes."""
    path = np.concatenate([*ids, np.zeros(4, np.int32)])
    a, b, c, d = (path[i : len(path) - 3 + i] for i in range(4))
    at = np.flatnonzero((a > 0) & (b > 0))
    places = pa.table({"a": a[at], "b": b[at], "c": c[at], "d": np.where(c[at] > 0, d[at], 0)})
    edges = places.group_by(["a", "b", "c", "d"], use_threads=False).aggregate([([], "count_all")])
    edges = edges.sort_by([("a", "ascending"), ("b", "ascending")]).combine_chunks()
    names = pa.array(words.names, pa.binary()).cast(pa.string())
    first, second, third, last = (names.take(edges[x]) for x in "abcd")
    is_hot = np.array([name in words.very_frequent for name in words.names])
    shares = np.array(words.slots)[edges["c"].to_numpy()] % 64
    share = pa.array(shares, mask=~(is_hot[edges["a"].to_numpy()] & is_hot[edges["b"].to_numpy()])).cast(pa.string())
    join = lambda *parts: pc.binary_join_element_wise(*parts, " ", null_handling="skip")
    return pa.table({"lang": pa.repeat(words.lang, len(edges)), "start": join(first, second, share),
                     "next": join(third.fill_null(""), last), "n": edges["count_all"]})


def _count_edges(bitmap: np.ndarray, very_frequent: dict[str, set[bytes]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges ``(lang, start, next, n)``: two words and the next two, of which fewer are left where a piece ends.

    If both words of ``start`` are very frequent, it ends in a number that the third word gives, so that the edges of
    two such words are dealt over many tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _WordIds] = {}
        paths: dict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def edges() -> Iterator[pa.RecordBatch]:
            nonlocal held
            for lang, ids in paths.items():
                yield from _edges_of(ids, known[lang]).to_batches(max_chunksize=100_000)
            if sum(map(len, known.values())) > _HELD:
                known.clear()
            paths.clear()
            held = 0

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                if lang not in known:
                    known[lang] = _WordIds(lang, bitmap, very_frequent.get(lang, set()))
                parts = (text or b"").lower().translate(_TO_PIECES).replace(b"\n", b" \n ").split(b" ")
                ids = np.fromiter(map(known[lang].__getitem__, parts), np.int32, len(parts))
                paths[lang] += [ids[ids >= 0], np.zeros(1, np.int32)]
                held += len(parts)
                if held > _PATH_WORDS:
                    yield from edges()
        yield from edges()

    return run


def _phrase_counts(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of 1 to 4 words that occur ``least`` times or more."""
    count = _count_edges(_word_bitmap(words.where(F.col("n") >= least)), _very_frequent(words))
    edges = texts.mapInArrow(count, "lang string, start string, next string, n long")
    # Dealt by their first two words once: edges, nodes and pairs are all summed where they then are.
    edges = edges.repartition("lang", "start").groupBy("lang", "start", "next").agg(F.sum("n").alias("n"))
    pair = F.substring_index("start", " ", 2)
    third = F.substring_index("next", " ", 1)
    # Written as one condition on the sum, so that both uses of the edges read the same shuffled rows.
    four = edges.where(F.when(F.col("next") != third, F.col("n")) >= least).select(
        "lang", F.concat_ws(" ", pair, "next").alias("phrase"), F.lit(4).alias("size"), "n")
    nodes = edges.groupBy("lang", "start", third.alias("third")).agg(F.sum("n").alias("n"))
    three = F.when((F.col("third") != "") & (F.col("n") >= least), F.struct("third", "n"))
    flow = F.array_compact(F.array(F.struct(F.lit("").alias("third"), "n"), three))
    shorter = nodes.select("lang", "start", F.inline(flow)).groupBy("lang", "start", "third").agg(F.sum("n").alias("n"))
    # Only pairs of very frequent words are still in several parts.
    shorter = shorter.where((F.col("n") >= least) | (F.col("start") != pair)).groupBy(
        "lang", F.rtrim(F.concat_ws(" ", pair, "third")).alias("phrase"),
        F.when(F.col("third") == "", 2).otherwise(3).alias("size")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    one = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    return four.unionByName(shorter).unionByName(one)


def _part(first: int, count: int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def _cuts() -> Column:
    """Every way to cut ``words`` in two: ``k``, the first ``k`` words and the rest."""
    cut = [F.struct(F.lit(k).alias("k"), _part(1, k).alias("head"), _part(k + 1, 4).alias("tail")) for k in (1, 2, 3)]
    return F.slice(F.array(*cut), F.lit(1), F.col("size") - 1)


def _inner_phrases() -> Column:
    """The shorter phrases of two words or more that lie inside ``words``."""
    of_three = F.array(_part(1, 2), _part(2, 2))
    of_four = F.array(_part(1, 3), _part(2, 3), _part(1, 2), _part(2, 2), _part(3, 2))
    return F.when(F.col("size") == 4, of_four).when(F.col("size") == 3, of_three)


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT, inside_percent: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language of ``docs(text, lang)``: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts a phrase of 2 to 4 words, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language, and ``score`` is ``a`` against the mean of ``l`` and ``r`` in millionths, rounded down. Phrases
    that occur less than ``least`` times are left out, and so are those of which ``inside_percent`` per cent or more
    stand in one longer phrase. Equal scores are ordered by count, then by phrase.

    Repeated rows count as often as they are there. NULL texts are empty, a NULL language is ``und``, and
    languages without such phrases have no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInPandas(_count_words, "lang string, word string, n long")
    counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(path := new_work_dir(spark, "words"))
    words = spark.read.parquet(path)
    _phrase_counts(texts, words, least).write.parquet(path := new_work_dir(spark, "phrases"))
    phrases = spark.read.parquet(path)

    split = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = split.select("lang", "phrase", F.col("n").alias("a"), F.inline(_cuts()))
    cuts = cuts.join(parts.withColumnsRenamed({"part": "head", "part_n": "l"}), ["lang", "head"]).join(
        parts.withColumnsRenamed({"part": "tail", "part_n": "r"}), ["lang", "tail"])
    exact = "cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"
    weakest = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    longer = split.where("size > 2").select("lang", "n", F.explode(_inner_phrases()).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("n").alias("longest_n"))
    apart = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"longest_n is null or cast(longest_n as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside_percent}"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First among a share of a language's phrases each, so that no task ranks all of them.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = apart.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
