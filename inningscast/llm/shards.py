"""Documents dealt out to shards of nearly equal size, copies kept together.

Equal texts form a group that is not divided. Groups are packed by best fit
in descending order: the largest left goes into the fullest shard that still
has room for it, found in a balanced tree of what the shards have left. For a
given number of shards, the smallest capacity is searched with which that
many suffice, so all of them end up nearly full.

The driver packs a bounded number of items, however many documents there are:
groups far smaller than a shard are first bundled by a hash of their text. A
group larger than a shard is cut into as few pieces as it needs.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.llm.common import stored

# Bundles for each shard.
FINENESS = 1 << 11


class Room:
    """What the open shards have left, as a B-tree of two levels.

    Leaves are sorted and split in half when they grow beyond ``width``; the
    root has the largest entry of each leaf.
    """

    def __init__(self, width: int = 256):
        self.width, self.leaves, self.largest = width, [], []

    def add(self, left: int, shard: int) -> None:
        at = min(bisect_left(self.largest, (left, shard)), len(self.leaves) - 1)
        if at < 0:
            self.leaves, self.largest = [[(left, shard)]], [(left, shard)]
            return
        leaf = self.leaves[at]
        insort(leaf, (left, shard))
        self.largest[at] = leaf[-1]
        if len(leaf) > self.width:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.largest[at:at + 1] = [leaf[half - 1], leaf[-1]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest entry with room for ``size``, or None."""
        at = bisect_left(self.largest, (size, -1))
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[at] = leaf[-1]
        else:
            del self.leaves[at], self.largest[at]
        return found


def pack(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The shard of each item, given sizes in descending order.

    A new shard is opened when no open one has room. None if that takes more
    than ``most`` shards. An item above ``capacity`` gets a shard of its own.
    """
    room, shards, opened = Room(), [], 0
    for size in sizes:
        left, shard = room.take(size) or (max(capacity, size), opened)
        if shard == opened:
            opened += 1
            if most is not None and opened > most:
                return None
        room.add(left - size, shard)
        shards.append(shard)
    return shards


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item with the smallest capacity for which ``shards`` suffice."""
    low = max(-(-sum(sizes) // shards), sizes[0] if sizes else 1)
    found, step = pack(sizes, low, shards), 1 + low // 10_000
    while found is None:  # the capacity lies above ``low`` and at most at ``high``
        high = low + step
        found, low, step = pack(sizes, high, shards), high, 2 * step
        if found is not None:
            low, gap = high - step // 2, step // 2
            while gap > 1 + low // 100_000:
                gap //= 2
                better = pack(sizes, low + gap, shards)
                found, low = (better, low) if better is not None else (found, low + gap)
    return found


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``, which counts the rows of each ``key`` from 0 without gaps.

    Rows need ``part``, the task that read them, and ``row``, unique in it. A
    key is counted part by part, so a frequent one is not gathered in one task.
    """
    parts = rows.groupBy(key, "part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(key, "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    here = F.row_number().over(Window.partitionBy(key, "part").orderBy("row")) - 1
    return rows.withColumn(name, here).join(parts, [key, "part"]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")


def deal_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None, text_column: str = "text",
                   overhead: int = 8, keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``size``, ``shard`` and ``slot`` of every row.

    Give either the number of ``shards`` or their ``capacity`` in bytes; then
    as few as possible are used. ``size`` is the text's length in UTF-8 plus
    ``overhead``; a null text has none and goes with the empty ones. ``slot``
    counts the rows of a shard from 0. Nothing is asked of ids: repeated and
    null ones are dealt out as they are. Columns to keep may have any name but
    those of the result, ``part``, ``row`` and names that begin with "_".
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(docs.select(*keep, (F.octet_length(text) + F.lit(overhead).cast("long")).alias("size"), F.xxhash64(text).alias("_group"),
                              F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "shards")
    total = rows.agg(F.sum("size")).first()[0] or 0
    fill = capacity or max(1, -(-total // shards))
    bundles = max(1, -(-total // fill)) * FINENESS
    # At most ``bundles`` groups are as large as a bundle. Smaller ones share one, and no bundle holds part of a group.
    large = (rows.groupBy("_group").agg(F.sum("size").alias("_total"), F.max("size").alias("_one"))
             .where(F.col("_total") * F.lit(bundles).cast("decimal(20,0)") >= total)
             .select("_group", F.lit(True).alias("_own"), F.when(F.col("_total") > fill, F.greatest(F.lit(1), F.floor(F.lit(fill) / F.col("_one")))).alias("_each")))
    rows = (rows.join(F.broadcast(large), "_group", "left").withColumn("_own", F.coalesce("_own", F.lit(False)))
            .withColumn("_item", F.when(F.col("_own"), F.col("_group")).otherwise(F.pmod("_group", F.lit(bundles)))).drop("_group"))
    pieces = numbered(rows.where("_each is not null"), "_item", "_nth").withColumn("_piece", F.floor(F.col("_nth") / F.col("_each"))).drop("_nth")
    rows = rows.where("_each is null").withColumn("_piece", F.lit(0).cast("long")).unionByName(pieces).drop("_each")
    items = rows.groupBy("_own", "_item", "_piece").agg(F.sum("size").alias("_size")).toPandas().sort_values(["_size", "_own", "_item", "_piece"], ascending=False)
    sizes = items["_size"].tolist()
    items["shard"] = np.array(pack(sizes, capacity) if capacity else pack_evenly(sizes, shards), np.int32)
    found = docs.sparkSession.createDataFrame(items.drop(columns="_size"), "_own boolean, _item long, _piece long, shard int")
    dealt = rows.join(F.broadcast(found), ["_own", "_item", "_piece"]).drop("_own", "_item", "_piece")
    return numbered(dealt, "shard", "slot").drop("part", "row")
