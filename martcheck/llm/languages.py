"""Language identification by error-correcting output codes.

Every language has a codeword, and for each bit a binary classifier over hashed byte trigrams tells the
languages with a 1 there from those with a 0. A text goes to the language whose codeword loses least,
each bit weighted by how well its classifier parts the training texts; texts whose two nearest
codewords are about as close are flagged. A classifier that errs is outvoted by the other bits.

The classifiers are fitted on a sample of at most about ``TRAINING_ROWS`` labelled texts: word forms
repeat so much that more of them do not change the trigram frequencies of a language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.llm.sampling import drawn
from martcheck.tables import read_table

TRAINING_ROWS = 20_000
UNDETERMINED = "und"
_SLOTS = 1 << 14
_CLOSE = 0.8


@dataclass(frozen=True)
class LanguageModel:
    """``codes[language, bit]`` is 1 or -1; ``weights[bit, slot]`` are log odds, ``trust[bit]`` sums to 1."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    """How often each slot of hashed byte trigrams occurs in ``text``, in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)
    return np.bincount(codes >> np.uint32(18), minlength=_SLOTS)


def codewords(count: int) -> np.ndarray:
    """A row of 1 and -1 for each of ``count`` languages: every way to part them for up to 6, seeded
    random balanced ways beyond."""
    if count <= 6:
        columns = [(1, *rest) for rest in product((1, -1), repeat=count - 1) if -1 in rest]
        return np.array(columns or [(1,) * count]).T
    drawn = np.random.default_rng(7).permuted(np.tile(np.arange(count) % 2 * 2 - 1, (64, 1)), axis=1)
    return np.unique(drawn, axis=0).T


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            # Long texts count as much as others: only the shares of their trigrams are added.
            found = _trigrams(text)
            counts[lang] = counts.get(lang, 0) + found / found.sum()
    if counts:
        yield pd.DataFrame({"lang": list(counts), "counts": list(counts.values())})


def fit_languages(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on a sample of about ``rows`` rows of ``labelled(doc_id, text, lang)``, as many of each language as there
    are, so a rare language is learnt at any size of the table. The model has one vector per language, so only those
    reach the driver. Rows that repeat a text count once each."""
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null and text <> ''")
    counts = labelled.groupBy("lang").count().collect()
    shares = [(r["lang"], min(1.0, rows / len(counts) / r["count"])) for r in counts]
    # One row per language, of which the model holds far more.
    sample = labelled.join(F.broadcast(labelled.sparkSession.createDataFrame(shares, "lang string, share double")), "lang").where(
        drawn("doc_id", F.col("share"), 3))
    merged: dict[str, np.ndarray] = {}
    for row in sample.coalesce(16).mapInPandas(_count_trigrams, "lang string, counts array<double>").toLocalIterator():
        merged[row["lang"]] = merged.get(row["lang"], 0) + np.array(row["counts"])
    languages = sorted(merged)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, _SLOTS)), np.zeros(0))
    shares = np.stack([merged[x] / merged[x].sum() for x in languages])
    codes = codewords(len(languages))
    weights = np.stack([
        np.log((shares[bit > 0].mean(axis=0) + 1e-6) / ((shares[bit < 0].mean(axis=0) if (bit < 0).any() else 0) + 1e-6))
        for bit in codes.T])
    margins = (shares @ weights.T) * codes
    trust = np.maximum(margins.min(axis=0), 1e-3)
    return LanguageModel(languages, codes, weights, trust / trust.sum())


def _predict(model: LanguageModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def one(text: str | None) -> tuple[str, float, bool]:
        if not text or not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        found = _trigrams(text)
        margins = model.weights @ found / found.sum() * min(60, found.sum())
        losses = np.logaddexp(0, -model.codes * margins) @ model.trust
        odds = np.exp(4 * (losses.min() - losses))
        score = 1 / odds.sum()
        return model.languages[int(losses.argmin())], float(score), bool(score < _CLOSE)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return run


def predict_language(model: LanguageModel, text: Column) -> Column:
    """``lang, score, ambiguous`` of each whole text. A NULL text and one without letters is
    ``und`` with score 0; so is every text if the model was fitted on no rows. Of equally near languages the first
    in code-point order is taken."""
    return F.pandas_udf(_predict(model), "lang string, score double, ambiguous boolean")(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
