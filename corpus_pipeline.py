"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it leaves, with the columns it got;
the last one returns the token ids of each piece of text and its place in the sequences. ``run`` stores what a stage
returns before the next one reads it, so an interrupted stage repeats only its own work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martcheck.llm.encoding import tokenizer_file
from martcheck.llm.mixing import count_words, mix_sources
from martcheck.llm.near_duplicates import near_duplicates
from martcheck.llm.packing import pack_documents
from martcheck.llm.quality import combine_with_sites, fit_on_labels, store_evidence
from martcheck.llm.repeats import without_repeats
from martcheck.tables import new_work_dir, read_table


#: Passages of more than 50 words are removed where they repeat.
REPEAT_WORDS = 51


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_wanted(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out poor and toxic documents, by their text and the record of their source. Rows that share a
    ``doc_id`` go together, and rows without one stay."""
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    unwanted = combine_with_sites(store_evidence(model, docs)).where("not kept").select("doc_id")
    return docs.join(unwanted, "doc_id", "left_anti").select(_columns(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    left_out = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(_columns(docs))


@F.pandas_udf(StringType())
def _whole_characters(data: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in data:
        yield batch.map(lambda b: None if b is None else bytes(b).decode("utf-8", "ignore"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of more than 50 words that occur more than once, and such strings of 400 bytes, which
    also covers text without spaces. A character cut in two goes, and NULL texts stay NULL."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.col("text").isNull().alias("no_text"))
    cut = without_repeats(docs.select("doc_id", "text", others.alias("doc")), words=REPEAT_WORDS)
    text = F.when(~F.col("doc.no_text"), _whole_characters("kept"))
    values = {"text": text, "n_chars": F.when(~F.col("doc.no_text"), F.char_length(text)).cast("bigint")}
    return cut.select(*[values.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def _first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count`` and the white space after it."""
    # White space before the first word is a part of its own.
    parts = F.greatest(count, F.lit(1)) + text.rlike(r"\A\s").cast("int")
    return F.array_join(F.slice(F.split(text, r"(?<=\s)(?=\S)"), 1, parts.cast("int")), "")


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until their sources have their shares of words. Copies keep their
    ``doc_id``; the last document that a source gives is cut where its share ends."""
    size = count_words(F.col("text"))
    taken = mix_sources(docs.select("doc_id", "source", size.alias("size"))).groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max("taken").alias("taken"), F.max("size").alias("size")).where("taken > 0")
    joined = docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("taken_id")))
    rest = F.col("taken") % F.col("size")
    text = F.col("doc.text")
    copies = F.concat(F.array_repeat(text, F.floor(F.col("taken") / F.col("size")).cast("int")),
                      F.when(rest > 0, F.array(_first_words(text, rest))).otherwise(F.array().cast("array<string>")))
    spread = joined.select("doc", F.explode(copies).alias("copy"))
    values = {"text": F.col("copy"), "n_chars": F.char_length("copy").cast("bigint")}
    return spread.select(*[values.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_wanted),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_by_weight),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(path := new_work_dir(spark, "corpus"))
        docs = spark.read.parquet(path)
    return docs
