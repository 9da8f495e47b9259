"""Grouping words that are one edit apart, such as misspellings with their right form.

Words lie as padded matrices of code points, once aligned at their beginnings and once at their ends. For a tile,
a block of words against a block of words, two comparisons of matrices give the length of the common prefix and
suffix of every pair. Two words are one insertion, deletion or replacement apart exactly when those lengths
together reach the length of the longer word less one.

Only words that can be that close share a tile. An edit touches one place of the longer word, so the pair agrees
before or after its middle. Words are grouped by their first or last half, for both lengths that a partner may have.
A group of more than ``GROUP_WORDS`` words is split again: the half in which the edit lies is halved, and what is
outside must agree. This goes on until groups are small or only one place is left open, where a group can't have
more words than there are letters. So no pair is lost, and no group grows with the vocabulary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcheck.tables import new_work_dir

GROUP_WORDS = 1024
_TILE_CELLS = 1 << 21
_HELD = 300_000
_RUNS = re.compile("[a-zÀ-ÿ]+")


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()

    def rows() -> pd.DataFrame:
        found = pd.DataFrame({"word": [*counts], "n": np.array([*counts.values()], np.int64)})
        counts.clear()
        return found

    for batch in batches:
        for text in batch["text"]:
            counts.update(_RUNS.findall((text or "").encode().lower().decode()))
            if len(counts) > _HELD:
                yield rows()
    if counts:
        yield rows()


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each maximal run of Latin letters occurs in ``docs(text)``, with A-Z in lower case.

    NULL texts have none, and repeated rows count as often as they are there. Other columns are ignored.
    """
    return docs.select("text").mapInPandas(_count_runs, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of ``words`` aligned left and right, padded with zeros, and the lengths."""
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max())
    points = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
    left = points.reshape(len(words), width)
    shift = (np.arange(width) - (width - sizes)[:, None]) % width
    return left, np.take_along_axis(left, shift, axis=1), sizes


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and of ``b``, how many columns agree before the first that differs."""
    differ = a[:, None, :] != b[None, :, :]
    return np.where(differ.any(axis=2), differ.argmax(axis=2), a.shape[1])


def near_pairs(words: list[str], tile_cells: int = _TILE_CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of the distinct ``words`` that are one edit apart, the first before the second.

    A tile compares ``tile_cells`` letters at a time, so long words have smaller tiles."""
    left, right, sizes = _matrices(words)
    tile_rows = max(1, math.isqrt(tile_cells // left.shape[1]))
    a, b = [], []
    for i in range(0, len(words), tile_rows):
        for j in range(i, len(words), tile_rows):
            one, two = slice(i, i + tile_rows), slice(j, j + tile_rows)
            longest = np.maximum(sizes[one][:, None], sizes[two][None, :])
            both = _common(left[one], left[two]) + _common(right[one][:, ::-1], right[two][:, ::-1])
            near = (both >= longest - 1) & (np.abs(sizes[one][:, None] - sizes[two][None, :]) <= 1)
            x, y = np.nonzero(near)
            later = x + i < y + j
            a.append(x[later] + i)
            b.append(y[later] + j)
    return np.concatenate(a), np.concatenate(b)


def _group_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs within the groups of rows sorted by ``key``, however the rows are cut into batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        starts = np.flatnonzero(batch["key"].ne(batch["key"].shift()).to_numpy())
        rest = batch.iloc[starts[-1] :]
        yield from _pairs_between(batch["word"].to_list(), batch["n"].to_numpy(), starts)
    if rest is not None:
        yield from _pairs_between(rest["word"].to_list(), rest["n"].to_numpy(), np.array([0, len(rest)]))


def _pairs_between(words: list[str], counts: np.ndarray, starts: np.ndarray) -> Iterator[pd.DataFrame]:
    firsts, seconds = [], []
    for start, end in zip(starts, starts[1:]):
        if end - start > 1:
            a, b = near_pairs(words[start:end])
            firsts.append(a + start)
            seconds.append(b + start)
    a = np.concatenate(firsts) if firsts else np.array([], np.int64)
    b = np.concatenate(seconds) if seconds else np.array([], np.int64)
    names = np.array(words, object)
    if len(a):
        yield pd.DataFrame({"a": names[a], "a_n": counts[a], "b": names[b], "b_n": counts[b]})


def _halves(low: str, high: str) -> Column:
    """The places from ``low`` up to ``high`` in two halves, as columns of these names."""
    middle = f"({low} + {high}) div 2"
    return F.expr(f"inline(array(struct(int({low}) as low, int({middle}) as high), struct(int({middle}) as low, int({high}) as high)))")


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """All pairs of ``words(word, n)`` that are one edit apart, once each: ``a, a_n, b, b_n``.

    ``word`` must not repeat and not be NULL. Words may have any characters but NUL.
    """
    spark = words.sparkSession
    # The longer word of a pair has ``longer`` letters, and the edit lies in those from ``low`` up to ``high``.
    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    open_ = sized.select("word", "n", "longer", _halves("0", "longer")).where("low < high")
    outside = F.expr("concat_ws(' ', longer, low, substr(word, 1, low), right(word, longer - high))")
    pairs = None
    while open_ is not None:
        open_.withColumn("key", outside).write.parquet(path := new_work_dir(spark, "word-groups"))
        keyed = spark.read.parquet(path)
        sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.first(F.expr("high - low")).alias("places"))
        sizes.where("size > 1").write.parquet(path := new_work_dir(spark, "group-sizes"))
        sizes = spark.read.parquet(path)
        is_wide = (F.col("size") > group_words) & (F.col("places") > 1)
        small = keyed.join(sizes.where(~is_wide), "key").select("key", "word", "n")
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        found = small.repartition(partitions, "key").sortWithinPartitions("key").mapInPandas(
            _group_pairs, "a string, a_n long, b string, b_n long")
        pairs = found if pairs is None else pairs.unionByName(found)
        wide = sizes.where(is_wide)
        open_ = None if wide.isEmpty() else keyed.join(wide.select("key"), "key").select(
            "word", "n", "longer", _halves("low", "high"))
    # A pair can meet in several groups, in either order.
    swap = F.col("a") > F.col("b")
    return pairs.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"),
                        F.when(swap, F.col("b_n")).otherwise(F.col("a_n")).alias("a_n"),
                        F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"),
                        F.when(swap, F.col("a_n")).otherwise(F.col("b_n")).alias("b_n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``forms(word, form)`` leads when forms are followed to the last.

    Each round doubles the steps taken, so chains of any length take few rounds.
    """
    spark = forms.sparkSession
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                  F.col("next").isNotNull().alias("moved")).write.parquet(
            path := new_work_dir(spark, "word-roots"))
        found = spark.read.parquet(path)
        steps = found.select("word", "root")
        if found.where("moved").isEmpty():
            return steps


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words(word, n)``.

    A word's ``form`` is the most frequent word one edit apart, if that is at least ``times`` as frequent; ties go to
    the first in code-point order. ``root`` is the last word that forms lead to, or the word itself. Words have
    to be distinct; a NULL word is left out. An empty table gives an empty one.
    """
    words = words.select("word", "n").where("word is not null")
    words.write.parquet(path := new_work_dir(words.sparkSession, "vocabulary"))
    words = words.sparkSession.read.parquet(path)
    pairs = near_words(words)
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    sides.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best).write.parquet(
        path := new_work_dir(words.sparkSession, "near-words"))
    near = words.sparkSession.read.parquet(path)
    judged = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    has_form = F.col("form_n") >= times * F.col("n")
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n"))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("long").alias("n_near"), "form_n")


def frequent_spellings(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """:func:`group_spellings` of the words of ``docs(text)`` that are long and frequent enough to judge."""
    return group_spellings(count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
