"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint is the ``SKETCH_SIZE`` least of the hashes of a text's distinct shingles of five words. From two
fingerprints alone one can estimate how alike two texts are, how much of one is contained in the other
and how many distinct shingles a text has, and the fingerprint of several parts together is that of the
union of their sketches. Everything is a Spark SQL expression, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcheck.tables import read_table

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASH_BITS = 48
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def sketch(text: Column) -> Column:
    """The sorted sketch of a whole text; empty for NULL, empty and blank texts.

    Words are runs of characters other than ASCII white space. A text with fewer words than a shingle
    has its whole word sequence as its one shingle.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_WHITE_SPACE))

    def of(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS
        places = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))
        # Indexing past the end gives NULL, which the hash passes over.
        hashes = F.transform(places, lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)]), 64 - _HASH_BITS))
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)

    split = F.split(trimmed, r"\s+")
    found = F.element_at(F.transform(F.array(split), of), 1)
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(found)


def merge_sketches(a: Column, b: Column) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)


def distinct_shingles(a: Column) -> Column:
    """The estimated number of distinct shingles; exact below ``SKETCH_SIZE``."""
    spread = (SKETCH_SIZE - 1) * float(1 << _HASH_BITS) / F.greatest(F.element_at(a, -1), F.lit(1))
    return F.when(F.size(a) < SKETCH_SIZE, F.size(a).cast("double")).otherwise(spread)


def resemblance(a: Column, b: Column) -> Column:
    """The estimated share of shingles in both of all in either, 0 to 1. Two empty sketches are alike."""
    both = merge_sketches(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1."""
    shared = resemblance(a, b) * distinct_shingles(merge_sketches(a, b))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def fingerprint_text(a: Column) -> Column:
    """A sketch as text, twelve hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), _HASH_BITS // 4, "0")), "")


def in_blocks(docs: DataFrame, order: str) -> DataFrame:
    """``docs`` with ``block`` and ``extra``: blocks hold neighbouring values of ``order``, and each has a copy
    (``extra``) of the row that follows its last one; after the last row comes the first.

    There are as many blocks as shuffle partitions; only their bounds reach the driver.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)] or [0.5]
    bounds = docs.agg(F.percentile_approx(order, shares, 100 * count)).first()[0] or []
    block = F.size(F.filter(F.array(*map(F.lit, sorted({*bounds}))).cast("array<bigint>"), lambda b: b < F.col(order)))
    firsts = sorted((r["first"], r["block"]) for r in docs.select(order, block.alias("block")).groupBy("block").agg(
        F.min(order).alias("first")).collect())
    # Where the first row of each block is copied to: the end of the block before.
    copies = [F.lit(x) for i, (first, _) in enumerate(firsts) for x in (first, firsts[i - 1][1])]
    before = F.create_map(*copies)[F.col(order)] if copies else F.lit(None).cast("int")
    places = F.array(F.struct(block.alias("block"), F.lit(False).alias("extra")),
                     F.struct(before.cast("int").alias("block"), F.lit(True).alias("extra")))
    return docs.select("*", F.inline(places)).where("block is not null")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs(doc_id, text)``, of an edited copy of each text, and how alike they are.

    In the edited copy, the last half of the characters (rounded down) gives way to as many from the
    start of the next text in the order of ``doc_id``, or to all of it. After the last text comes the first.
    NULL texts are empty. Rows without a ``doc_id`` have no place in the order and are left out; rows that
    repeat one follow each other in the order of their texts. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("block").orderBy("extra", "doc_id", "text")
    rows = in_blocks(texts, "doc_id").withColumn("next_text", F.lead("text").over(order))
    rows = rows.withColumn("sketch", sketch(F.col("text"))).withColumn("next_sketch", F.lead("sketch").over(order))
    n_chars = F.char_length("text").cast("bigint")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars.cast("int") - half), F.left("next_text", half))
    rows = rows.where("not extra").select("doc_id", n_chars.alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    rows = rows.withColumn("edited_sketch", sketch(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("sketch")).alias("fingerprint"),
        fingerprint_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
        containment(F.col("edited_sketch"), F.col("sketch")).alias("edited_contained"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of half-replaced copies of them."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
