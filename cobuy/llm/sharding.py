"""Dealing documents into shards of near equal size by best-fit-decreasing packing.

Documents of one group (equal texts) stay in one shard unless the group alone
exceeds a shard. Spark sums sizes; only a bounded list of items is packed on
the driver. A group above a small fraction of all bytes (``1 / grains``) is an
item of its own, so there are fewer than ``grains`` of them; all smaller groups
are gathered into ``grains`` items by a hash of the group.
"""

from bisect import bisect_left, insort
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.sources.workspace import work_root

GRAINS_PER_SHARD = 100


class RoomTree:
    """Bins ordered by remaining room, in a balanced two-level tree."""

    WIDTH = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]

    def _leaf(self, entry: tuple[int, int]) -> int:
        return min(bisect_left(self.leaves, entry, key=lambda leaf: leaf[-1] if leaf else entry), len(self.leaves) - 1)

    def add(self, room: int, bin_no: int) -> None:
        at = self._leaf((room, bin_no))
        leaf = self.leaves[at]
        insort(leaf, (room, bin_no))
        if len(leaf) > self.WIDTH:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that still holds ``size``."""
        at = self._leaf((size, -1))
        leaf = self.leaves[at]
        place = bisect_left(leaf, (size, -1))
        if place == len(leaf):
            return None
        found = leaf.pop(place)
        if not leaf and len(self.leaves) > 1:
            del self.leaves[at]
        return found


def pack(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each item, for sizes in decreasing order; opens a bin only when none has room."""
    rooms, bins, opened = RoomTree(), [], 0
    for size in sizes:
        room, bin_no = rooms.take_tightest(size) or (capacity, opened)
        opened += bin_no == opened
        bins.append(bin_no)
        rooms.add(room - size, bin_no)
    return bins


def balanced(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, with the smallest capacity at which packing needs no more than ``shards``."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    shard, left, alone = [0] * len(sizes), sum(sizes), 0
    # An item as large as an equal share of what is left fills a shard by itself.
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= left:
        shard[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if rest:
        ordered, count = [sizes[i] for i in rest], shards - alone
        low, high = max(ordered[0], -(-left // count)), left
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if max(pack(ordered, middle)) < count else (middle + 1, high)
        for item, bin_no in zip(rest, pack(ordered, low)):
            shard[item] = alone + bin_no
    return shard


def into_shards(docs: DataFrame, size: Column, group: Column, order: Column, shards: int) -> DataFrame:
    """Deal rows into ``shards`` shards of near equal total size.

    Returns (doc, shard, slot) for every row: ``doc`` holds the row's own
    columns, whatever their names; slots count from 0 within a shard without
    gaps. ``size`` is a positive whole number; rows with equal ``group`` stay
    together unless they exceed a shard's equal share, null being a group too.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work_root(spark)
    grains = shards * GRAINS_PER_SHARD
    rows = docs.select(F.struct("*").alias("doc"), size.cast("long").alias("size"), F.xxhash64(group).alias("key"),
                       order.alias("place"))
    slim = rows.select("size", "key", "place").checkpoint()
    total = slim.agg(F.sum("size")).first()[0] or 0
    grain = max(1, total // grains)
    # Fewer than ``grains`` groups can exceed a grain, so this table is small at any input size.
    large = (slim.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > grain)
             .select(F.col("key").alias("large"), "bytes").checkpoint())

    def in_units(table: DataFrame) -> DataFrame:
        joined = table.join(F.broadcast(large), F.col("key") == F.col("large"), "left")
        parts = F.coalesce(F.ceil(F.col("bytes") / grain), F.lit(1))
        return joined.select(*table.columns, F.coalesce("large", F.pmod("key", F.lit(grains))).alias("item"),
                             F.pmod(F.xxhash64("place", F.lit(1)), parts).alias("part"),
                             (F.coalesce("bytes", F.lit(0)) > total / shards).alias("apart"))

    units = (in_units(slim).groupBy("item", "part", "apart")
             .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("item", "part").collect())
    items: dict[tuple, int] = {}
    names = [(u["item"], u["part"] if u["apart"] else -1) for u in units]
    for name, unit in zip(names, units):
        items[name] = items.get(name, 0) + unit["bytes"]
    shard_of = dict(zip(items, balanced(list(items.values()), shards)))
    filled, plan = [0] * shards, []
    for name, unit in zip(names, units):
        shard = shard_of[name]
        plan.append((unit["item"], unit["part"], shard, filled[shard]))
        filled[shard] += unit["rows"]
    places = spark.createDataFrame(plan, "item long, part long, shard int, before long")
    within = F.row_number().over(Window.partitionBy("item", "part").orderBy("place", "key"))
    return (in_units(rows).withColumn("within", within).join(F.broadcast(places), ["item", "part"])
            .select("doc", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))
