"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Vectors are brought to length one and projected on groups of ``LINES`` random lines. A random vector
lies near the middle of most lines, where windows are crowded, so a vector is posted only on the
lines of each group where it lies farthest out, together with the side it lies on. Vectors at a small
angle lie far out on the same lines. The more vectors there are, the more lines make a key, so that unrelated vectors
rarely share one, and the more groups there are, so that of a pair at cosine 0.95 all groups fail once in a million times
(see ``KEY_LINES``).

Pairs that meet are compared by the sides they lie on, on ``SIGN_LINES`` lines. Of those, a pair at cosine 0.95 differs on
26 on average and on more than 52 once in several million times. The vectors of pairs that pass are read and compared on all
lines: a collision is a
line where the other vector lies within a window centred on the vector that asks, and pairs with at
least ``COLLISIONS`` collisions are verified by their cosine in double precision.

The window is 2.5 standard deviations of the distance that the projections of two vectors at cosine
0.95 have, so each line collides with a probability of 0.988. Fewer than ``COLLISIONS`` of 96 lines
collide for less than one such pair in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.llm.components import connected_components
from martcheck.llm.posting_groups import BLOCK_ROWS, linked_pairs
from martcheck.tables import new_work_dir, read_table

LINES = 128
#: Up to how many vectors how many lines make a key, and in how many groups.
KEY_LINES = [(1_000_000, 3, 18), (100_000_000, 4, 26), (float("inf"), 5, 38)]
SIGN_LINES = 256
COMPARED_LINES = 96
COLLISIONS = 84


def _lines(size: int, count: int) -> np.ndarray:
    """``count`` random directions of length one in ``size`` dimensions, the same everywhere."""
    drawn = np.random.default_rng(20_240_501).standard_normal((count, size))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def _unit(vector: np.ndarray | None) -> np.ndarray | None:
    """``vector`` at length one; None if it is NULL, zero or holds NULL or non-finite components."""
    if vector is None:
        return None
    values = np.array(vector, np.float64)
    if not len(values) or not np.isfinite(values).all() or not values.any():
        return None
    values = values / np.abs(values).max()
    return values / np.linalg.norm(values)


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        units = [_unit(v) for v in batch["embedding"]]
        yield pd.DataFrame({"vec_id": batch["vec_id"], "unit": [None if u is None else u.tobytes() for u in units]})


def _projected(batches: Iterator[pd.DataFrame], count: int) -> Iterator[tuple[pd.Series, int, np.ndarray]]:
    """Ids, size and places on ``count`` lines of the vectors of each size."""
    for batch in batches:
        units = batch["unit"].map(np.frombuffer)
        for size, same in units.groupby(units.map(len)):
            yield batch["id"][same.index], size, np.stack(same) @ _lines(size, count).T


def _keys(lines: int, groups: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``lines + 1`` lines on which each vector lies farthest out, all but one at a time, as posting keys."""
    side = 2 * LINES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, size, places in _projected(batches, groups * LINES):
            values = places.reshape(len(places), groups, LINES)
            far = np.sort(np.argpartition(-np.abs(values), lines + 1, axis=2)[:, :, : lines + 1], axis=2)
            ends = far * 2 + (np.take_along_axis(values, far, axis=2) > 0)
            keys = []
            for chosen in combinations(range(lines + 1), lines):
                key = np.arange(groups) + size * groups
                for i in chosen:
                    key = key * side + ends[:, :, i]
                keys.append(key)
            yield pd.DataFrame({"id": ids, "keys": list(np.concatenate(keys, axis=1))})

    return run


def _signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One bit per line: the side on which each vector lies."""
    for ids, _, places in _projected(batches, SIGN_LINES):
        yield pd.DataFrame({"id": ids, "sketch": [row.tobytes() for row in np.packbits(places > 0, axis=1)]})


def _same_sides(cosine: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether vectors lie on the same side of so many lines that their cosine may be ``cosine``."""
    differ = np.arccos(cosine) / np.pi
    most = SIGN_LINES * differ + 5.5 * np.sqrt(SIGN_LINES * differ * (1 - differ))
    return lambda a, b: np.bitwise_count(a ^ b).sum(axis=1) <= most


def _collide(cosine: float) -> Callable[[pd.Series], Callable[[int], np.ndarray]]:
    def load(payloads: pd.Series) -> Callable[[int], np.ndarray]:
        units = np.stack([np.frombuffer(p) for p in payloads])
        size = units.shape[1]
        window = 2.5 * np.sqrt(2 * (1 - cosine) / size)
        places = units @ _lines(size, COMPARED_LINES).T

        def linked(at: int) -> np.ndarray:
            found = (np.abs(places - places[at]) <= window).sum(axis=1) >= COLLISIONS
            found[found] = units[found] @ units[at] >= cosine
            return found

        return linked

    return load


def _count_links(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own, others = rows[rows["asks"]], rows[rows["asked"]]
        units = np.stack([np.frombuffer(p) for p in others["unit"]])
        ids, copies, counts = others["id"].to_numpy(), others["copies"].to_numpy(), []
        for at in range(0, len(own), 256):
            part = own.iloc[at : at + 256]
            near = np.stack([np.frombuffer(p) for p in part["unit"]]) @ units.T >= cosine
            near &= part["id"].to_numpy()[:, None] != ids
            counts.append(near @ copies)
        return pd.DataFrame({"id": own["id"], "n": np.concatenate(counts)})

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding)``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors at a cosine of at least ``cosine``, ``component_id`` is the
    smallest ``vec_id`` that links reach and ``kept`` marks that vector. Equal vectors are one item
    with a number of copies. Links are found by collision counting (see the module); within each
    group they connect, all links are then counted exactly. A NULL, empty or zero vector and one with
    NULL or non-finite components link with nothing, and neither do vectors of different lengths.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    read = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    read.mapInPandas(_units, "vec_id long, unit binary").write.parquet(path := new_work_dir(spark, "units"))
    units = spark.read.parquet(path)
    items = units.where("unit is not null and vec_id is not null").groupBy("unit").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    items.write.parquet(path := new_work_dir(spark, "distinct-units"))
    items = spark.read.parquet(path)
    count = items.count()
    lines, groups = next((lines, groups) for most, lines, groups in KEY_LINES if count <= most)
    postings = items.select("id", "unit").mapInPandas(_keys(lines, groups), "id long, keys array<long>").select(
        "id", F.explode("keys").alias("key"))
    links = linked_pairs(postings, items.select("id", F.col("unit").alias("payload")), _collide(cosine),
                         sketches=items.select("id", "unit").mapInPandas(_signs, "id long, sketch binary"), alike=_same_sides(cosine),
                         shared_keys=1)
    components = connected_components(links)
    placed = items.join(components, "id")
    blocks = components.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("own")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    spread = placed.join(blocks, "component").select("*", own)
    # Block (i, j) compares the vectors of block i with those of block j.
    asking = spread.select("component", "id", "unit", "copies", F.col("own").alias("i"), F.explode(every).alias("j"),
                           F.lit(True).alias("asks"), (F.col("own") == F.col("j")).alias("asked"))
    asked = spread.select("component", "id", "unit", "copies", F.explode(every).alias("i"), F.col("own").alias("j"),
                          F.lit(False).alias("asks"), F.lit(True).alias("asked")).where("i <> j")
    counts = asking.unionByName(asked).groupBy("component", "i", "j").applyInPandas(
        _count_links(cosine), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    known = items.join(components, "id", "left").join(counts, "id", "left").select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return units.join(known, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among ``embeddings``, at a cosine of at least 0.95."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
