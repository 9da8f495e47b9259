"""Document quality by hierarchical empirical Bayes.

A classifier gives each document evidence of being unwanted (poor or toxic) from its text alone. Pages of
one host, and of one path on it, tend to be alike, so the evidence is combined with how unwanted the
documents of the same path are on the whole. Rates of hosts are shrunk towards the rate of all
documents and rates of paths towards that of their host: the fewer documents a site has, the more its
rate is that of the level above.

The classifier is fitted on at most about ``TRAINING_ROWS`` labelled documents; rates are taken over all
documents by grouped sums. Half of the sample finds the words and word beginnings that mark unwanted
texts, the other half weighs them against marks of style.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.llm.sampling import drawn
from martcheck.tables import new_work_dir, read_table

TRAINING_ROWS = 20_000
MOST_TERMS = 2000
_STEM = 5
_STRETCH = 32
_LEAST_DOCS = 6
_LEAST_ODDS = 12.0


@dataclass(frozen=True)
class QualityModel:
    """``terms`` has the log odds of words and, ending in ``*``, of word beginnings."""

    terms: dict[str, float]
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray


def _terms(text: str) -> set[str]:
    words = {w.strip(".,;:!?\"'()|") for w in set(text.lower().split())}
    return words | {w[:_STEM] + "*" for w in words if len(w) > _STEM}


def _features(text: str, terms: dict[str, float]) -> list[float]:
    """Marks of style and the evidence of known terms in a whole text."""
    words, size = text.split(), max(1, len(text))
    upper = sum(map(len, filter(str.isupper, words)))
    letters_and_spaces = len(text.translate(_PLAIN))
    # Counted within short stretches, so that a long text isn't taken for a repetitive one.
    distinct = sum(len(set(words[at : at + _STRETCH])) for at in range(0, len(words), _STRETCH))
    again = 1 - distinct / max(1, len(words))
    found = sorted((terms[t] for t in _terms(text) & terms.keys()), reverse=True)
    return [upper / size, letters_and_spaces / size, again, again * again, sum(found[:3]),
            float(bool(found)), bool(found) * np.log1p(len(words)), 1 / (1 + len(words)), text.count("|") / max(1, len(words))]


_PLAIN = {i: None for i in range(128) if chr(i).isalpha() or chr(i) in " .,\n"}


def _explode_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"bad": batch["bad"], "terms": [list(_terms(t)) for t in batch["text"]]})


def fit_quality(labelled: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on a sample of about ``rows`` rows of ``labelled(doc_id, text, bad)``."""
    labelled = labelled.select("doc_id", "text", F.col("bad").cast("int").alias("bad")).where(
        "text is not null and bad is not null")
    share = min(1.0, rows / max(1, labelled.count()))
    sample = labelled.where(drawn("doc_id", share, 5)).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(2)))
    sample.write.parquet(path := new_work_dir(labelled.sparkSession, "labelled-sample"))
    sample = labelled.sparkSession.read.parquet(path)
    n_bad, n_good = sample.where("half = 0").agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum(1 - F.col("bad")), F.lit(0))).first()
    counted = sample.where("half = 0").select("text", "bad").mapInPandas(_explode_terms, "bad int, terms array<string>").select(
        "bad", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("bad").alias("b"), F.sum(1 - F.col("bad")).alias("g"))
    odds = (F.col("b") / max(1, n_bad)) / ((F.col("g") + 0.5) / max(1, n_good))
    marked = counted.where(F.col("b") >= _LEAST_DOCS).withColumn("odds", odds).where(F.col("odds") >= _LEAST_ODDS)
    terms = {r["term"]: float(np.log(r["odds"])) for r in marked.orderBy(F.desc("b"), "term").limit(MOST_TERMS).collect()}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bad": batch["bad"], "x": [_features(t, terms) for t in batch["text"]]})

    known = sample.where("half = 1").select("text", "bad").mapInPandas(measure, "bad int, x array<double>").toPandas()
    if not 0 < known["bad"].sum() < len(known):
        width = len(_features("", {}))
        return QualityModel({}, np.zeros(width), np.ones(width), np.array([-6.0] + [0.0] * width))
    values, bad = np.stack(known["x"]), known["bad"].to_numpy(float)
    means, scales = values.mean(axis=0), values.std(axis=0) + 1e-6
    return QualityModel(terms, means, scales, _logistic((values - means) / scales, bad))


def _logistic(values: np.ndarray, target: np.ndarray, steps: int = 25, ridge: float = 1.0) -> np.ndarray:
    """Weights (the constant first) of a ridge logistic regression by Newton's method."""
    values = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(values.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (target - p) - ridge * weights
        curve = (values * (p * (1 - p))[:, None]).T @ values + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _judge(model: QualityModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([_features(t or "", model.terms) for t in texts]).reshape(len(texts), -1)
            if len(texts):
                values = (values - model.means) / model.scales @ model.weights[1:] + model.weights[0]
            yield pd.Series(1 / (1 + np.exp(-np.clip(values.ravel(), -30, 30))))

    return run


def unwanted_evidence(model: QualityModel, text: Column) -> Column:
    """The probability that a text is unwanted, from the text alone; NULL is judged as empty."""
    return F.pandas_udf(_judge(model), "double")(text)


def _log_odds(rate: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
    return F.log(bounded / (1 - bounded))


def combine_with_sites(judged: DataFrame, strength: float = 50.0, most: float = 0.5) -> DataFrame:
    """``judged(..., host, path, evidence)`` with ``host_rate``, ``path_rate``, ``unwanted`` and ``kept``.

    ``strength`` is the number of documents at which a site's own rate weighs as much as that of the
    level above. ``unwanted`` shifts the log odds of the evidence by those of the path against all
    documents; documents above ``most`` are not kept. NULL hosts and paths are sites of their own.
    """
    sites = judged.groupBy("host", "path").agg(F.sum("evidence").alias("sum"), F.count(F.lit(1)).alias("n"))
    hosts = sites.groupBy("host").agg(F.sum("sum").alias("host_sum"), F.sum("n").alias("host_n"))
    whole = hosts.agg((F.sum("host_sum") / F.sum("host_n")).alias("all_rate"))
    hosts = hosts.join(F.broadcast(whole)).withColumn(
        "host_rate", (F.col("host_sum") + strength * F.col("all_rate")) / (F.col("host_n") + strength))
    hosts = hosts.select(F.col("host").alias("h"), "host_rate", "all_rate")
    rates = sites.join(hosts, F.col("host").eqNullSafe(F.col("h"))).select(
        "h", F.col("path").alias("p"), "host_rate", "all_rate",
        ((F.col("sum") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate"))
    # The caller's columns stay together, whatever their names are.
    found = judged.select(F.struct("*").alias("judged")).join(
        rates, F.col("judged.host").eqNullSafe(F.col("h")) & F.col("judged.path").eqNullSafe(F.col("p")))
    odds = _log_odds(F.col("judged.evidence")) + _log_odds(F.col("path_rate")) - _log_odds(F.col("all_rate"))
    unwanted = 1 / (1 + F.exp(-odds))
    return found.select("judged.*", "host_rate", "path_rate", unwanted.alias("unwanted"), (unwanted <= most).alias("kept"))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents that ``labels(doc_id, quality, toxic)`` covers: unwanted are those of quality
    0 and toxic ones."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    return fit_quality(docs.select("doc_id", "text").join(labels.select("doc_id", bad.alias("bad")), "doc_id"))


def store_evidence(model: QualityModel, docs: DataFrame) -> DataFrame:
    """``doc_id, host, path, evidence`` of every row of ``docs(doc_id, text, source, lang)``, judged once and stored.

    A source is a host, and its texts of one language are a path."""
    judged = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"),
                         unwanted_evidence(model, F.col("text")).alias("evidence"))
    judged.write.parquet(path := new_work_dir(docs.sparkSession, "evidence"))
    return docs.sparkSession.read.parquet(path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return combine_with_sites(store_evidence(fit_on_labels(docs, read_table(spark, tables_dir, "labels")), docs))
