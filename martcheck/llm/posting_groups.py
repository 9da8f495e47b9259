"""Finding links between items that share posting keys, without listing all pairs of a key.

Items are posted under keys such that two items that may be linked share a key, or several. For
every key the item that shares most with others becomes the key's hub, and the members of all keys
with the same hub are compared together, in blocks of bounded size. In a block, the hub is compared
with every member first. A member linked to the hub needs no comparison of its own: whatever else it
is linked to is compared with it. So a group of near copies costs one comparison per member, and
what is returned is a set of links with the same connected components as all links of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcheck.tables import new_work_dir

BLOCK_ROWS = 4096

#: Gets the payloads of a block; returns a function from a position to a mask of the linked positions.
Comparer = Callable[[pd.Series], Callable[[int], np.ndarray]]

#: Tells for rows of sketches, and as many others, which may belong to linked items.
SketchComparer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _hubs(postings: DataFrame, block_rows: int, shared_keys: int) -> DataFrame:
    """``(hub, id)``: the distinct members of the keys of each hub, the hub included.

    If linked items share two keys at least, keys held by more than ``block_rows`` items are replaced by pairs
    of keys: linked items meet again under the pair, while items that have only a common key (a phrase found in
    many texts) part. Items that may share a single key would not meet again, so such keys stay whole.
    """
    sizes = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = postings.join(sizes, "key")
    weights = sized.groupBy("id").agg(F.sum("n").alias("weight"))
    keyed = sized.select("id", "key")
    if shared_keys > 1:
        wide = sized.where(F.col("n") > block_rows).select("id", "key")
        others = postings.select("id", F.col("key").alias("other"))
        narrow = wide.join(others, "id").where("other <> key").select(
            "id", F.xxhash64(F.least("key", "other"), F.greatest("key", "other")).alias("key")).distinct()
        keyed = sized.where(F.col("n") <= block_rows).select("id", "key").unionByName(narrow)
    keyed = keyed.join(weights, "id")
    hubs = keyed.groupBy("key").agg(
        F.max_by("id", F.struct("weight", (-F.col("id")).alias("low"))).alias("hub"),
        F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "hub")
    return keyed.select("id", "key").join(hubs, "key").select("hub", "id").distinct()


def _block_links(compare: Comparer) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["guest", "id"], kind="stable").reset_index(drop=True)
        ids, hub, n = rows["id"].to_numpy(), rows["hub"].iloc[0], len(rows)
        linked, asks = compare(rows["payload"]), ~rows["settled"].to_numpy(bool)
        parent = np.arange(n)
        first = next(iter(np.flatnonzero(ids == hub)), -1)
        a, b = [], []
        for at in [*([first] if first >= 0 else []), *np.flatnonzero(asks)]:
            if at != first and first >= 0 and parent[at] == parent[first]:
                continue
            met = np.flatnonzero(linked(at))
            for root in np.unique(parent[met]):
                if root != parent[at]:
                    other = met[parent[met] == root][0]
                    a.append(ids[at])
                    b.append(ids[other])
                    parent[parent == root] = parent[at]
        alone = (parent != (parent[first] if first >= 0 else -1)) & ~rows["guest"].to_numpy(bool)
        return pd.DataFrame({
            "a": np.array([*a, *ids[alone]], np.int64), "b": np.array([*b, *ids[alone]], np.int64),
            "hub": hub, "block": rows["block"].iloc[0], "open": [False] * len(a) + [True] * int(alone.sum())})

    return find


def _likely(alike: SketchComparer) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The rows, sorted by hub, whose sketch is ``alike`` that of another row of the hub."""

    def kept(rows: pd.DataFrame) -> pd.DataFrame:
        hubs, keep = rows["hub"].to_numpy(), np.zeros(len(rows), bool)
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1) if len(rows) else None
        near = np.arange(len(rows))
        for distance in range(1, len(rows)):
            near = near[near < len(rows) - distance]
            near = near[hubs[near] == hubs[near + distance]]
            if not len(near):
                break
            found = near[alike(sketches[near], sketches[near + distance])]
            keep[found] = keep[found + distance] = True
        return rows.loc[keep, ["hub", "id"]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = batch["hub"] == batch["hub"].iloc[-1] if len(batch) else np.zeros(0, bool)
            rest = batch[last].reset_index(drop=True)
            yield kept(batch[~last].reset_index(drop=True))
        if rest is not None:
            yield kept(rest)

    return run


def linked_pairs(postings: DataFrame, payloads: DataFrame, compare: Comparer, block_rows: int = BLOCK_ROWS, *,
                 sketches: DataFrame | None = None, alike: SketchComparer | None = None, shared_keys: int = 2) -> DataFrame:
    """``(a, b)``: links that connect the same items as all links between items sharing keys do.

    ``postings(id, key)`` holds distinct rows, ``payloads(id, payload)`` one row per id. ``shared_keys`` is the least
    number of keys that linked items are sure to share. Groups of
    more than ``block_rows`` members are compared in several blocks, the hub in each; members not
    linked to the hub there are then compared with all other blocks of their group, those of one block
    with one other block at a time, so no task holds more than two blocks.

    With ``sketches(id, sketch)`` of 64-bit numbers, two items can only be linked if their sketches are ``alike``. Then
    members of a group of one block that are alike no other are left out before payloads are read.
    """
    spark = postings.sparkSession
    members = _hubs(postings, block_rows, shared_keys)
    members.write.parquet(path := new_work_dir(spark, "members"))
    members = spark.read.parquet(path)
    if alike:
        sizes = members.groupBy("hub").agg(F.count(F.lit(1)).alias("n"))
        sizes.where(F.col("n") > block_rows).select("hub").write.parquet(path := new_work_dir(spark, "wide-hubs"))
        wide = spark.read.parquet(path)
        sketched = members.join(wide, "hub", "left_anti").join(sketches, "id").select("hub", "id", "sketch")
        likely = sketched.repartition("hub").sortWithinPartitions("hub").mapInPandas(_likely(alike), "hub long, id long")
        likely.unionByName(members.join(wide, "hub", "left_semi").select("hub", "id")).write.parquet(path := new_work_dir(spark, "members"))
        members = spark.read.parquet(path)
        # Both passes below read these payloads only, not those of all items. The ids are stored first: with their size
        # known, Spark need not shuffle all payloads to pick out a few.
        members.select("id").distinct().write.parquet(path := new_work_dir(spark, "likely-ids"))
        payloads.join(spark.read.parquet(path), "id", "left_semi").write.parquet(path := new_work_dir(spark, "payloads"))
        payloads = spark.read.parquet(path)
    blocks = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    members = members.join(blocks, "hub")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.select(
        "hub", "id", "blocks", F.lit(False).alias("settled"),
        F.explode(F.when(F.col("id") == F.col("hub"), every).otherwise(F.array(own))).alias("block"))
    placed = placed.withColumn("guest", (F.col("id") == F.col("hub")) & (F.col("block") != own)).withColumn(
        "home", F.col("block"))

    def compared(rows: DataFrame) -> DataFrame:
        return rows.join(payloads, "id").groupBy("hub", "block", "home").applyInPandas(
            _block_links(compare), "a long, b long, hub long, block int, open boolean")

    compared(placed).write.parquet(path := new_work_dir(spark, "links"))
    found = spark.read.parquet(path)
    links = found.where("not open").select("a", "b")
    left = found.where("open").select("hub", F.col("a").alias("id"), F.col("block").alias("home")).join(
        blocks.where("blocks > 1"), "hub")
    if left.isEmpty():
        return links
    guests = left.select("hub", "id", "home", F.explode(every).alias("block")).where("block <> home").select(
        "hub", "id", "block", "home", F.lit(False).alias("settled"), F.lit(True).alias("guest"))
    hosts = members.where("blocks > 1").select(
        "hub", "id", own.alias("block"), F.lit(True).alias("settled"), F.lit(False).alias("guest"))
    asked = hosts.join(guests.select("hub", "block", "home").distinct(), ["hub", "block"])
    return links.unionByName(compared(asked.unionByName(guests)).where("not open").select("a", "b"))
