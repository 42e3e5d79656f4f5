"""Sums over all item pairs that share a key, such as the customers who bought both.

A segment's items are dealt into blocks of about ``block_items`` and numbered
there, and each pair of blocks is one group. It receives the numbers that its
keys hold of the two blocks and adds up a table of at most block by block
pairs, so a pair leaves its task once, with its final sums. Pairs of single
keys are never shuffled, and a key with very many items is spread over many
groups. Items' names and carried values reach each group once, not with each
key.
"""

from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# So many pairs are looked at in one step, and so many rows leave in one batch.
STEP = 2_000_000
OUT_ROWS = 50_000


def _numbers(lists: pa.ListArray, amounts: pa.ListArray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Lengths of the lists, then all their numbers and amounts."""
    return (np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy().astype(np.int64),
            None if amounts is None else amounts.flatten().to_numpy().astype(float))


def _some(side, keep: np.ndarray):
    """The lists with only the numbers to keep."""
    many, numbers, amounts = side
    return np.bincount(np.repeat(np.arange(len(many)), many)[keep], minlength=len(many)), numbers[keep], amounts[keep]


def _grown(table: np.ndarray, height: int, width: int) -> np.ndarray:
    """The table with room for so many items on each side."""
    more = [max(0, -(-need // 256) * 256 - has) for need, has in zip((height, width), table.shape[1:])]
    return np.pad(table, ((0, 0), (0, more[0]), (0, more[1]))) if any(more) else table


def _add(table: np.ndarray, left, right, weights: list[np.ndarray]) -> None:
    """Add every pair of a left and a right item in the same row to the table."""
    (many, a, m_a), (more, b, m_b) = left, right
    # For each left item, the place and number of right items in its row.
    count = np.repeat(more, many)
    start = np.repeat(np.cumsum(more) - more, many)
    done = np.cumsum(count)
    if weights:
        row = np.repeat(np.arange(len(many)), many)
    first = 0
    while first < len(a):
        last = max(first + 1, int(np.searchsorted(done, (done[first - 1] if first else 0) + STEP, "right")))
        some = count[first:last]
        i = np.repeat(np.arange(first, last), some)
        j = np.arange(some.sum()) + np.repeat(start[first:last] - np.cumsum(some) + some, some)
        cell = a[i] * table.shape[2] + b[j]
        if not weights:
            np.add.at(table[0].reshape(-1), cell, 1)
        for k, w in enumerate(weights):
            weight = w[row[i]]
            np.add.at(table[2 * k].reshape(-1), cell, m_b[j] * weight)
            np.add.at(table[2 * k + 1].reshape(-1), cell, m_a[i] * weight)
        first = last


def _block_sums(weights: Sequence[str], carried: Sequence[str], least: float, schema: list[str], tally: bool = False,
                fresh: bool = False):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, named = None, {}
        table = np.zeros((2 * len(weights) or 1, 0, 0), float if weights else np.int64)
        for batch in batches:
            if segment is None:
                segment, low, high = batch["segment"].slice(0, 1), batch["low"][0].as_py(), batch["high"][0].as_py()
            known = batch["names"].is_valid()
            for block, names in zip(batch["block"].filter(known).to_pylist(), batch["names"].filter(known)):
                names = names.values.take(pc.sort_indices(names.values.field("number")))
                named[block] = names.field("item"), np.array([names.field(c).to_numpy(zero_copy_only=False) for c in carried])
            batch = batch.filter(batch["left"].is_valid())
            if batch.num_rows:
                a = _numbers(batch["left"], batch["left_m"] if weights or fresh else None)
                b = a if low == high else _numbers(batch["right"], batch["right_m"] if weights or fresh else None)
                table = _grown(table, a[1].max() + 1, b[1].max() + 1)
                if fresh:
                    # Fresh items meet all, known ones only the fresh.
                    _add(table, _some(a, a[2] > 0), b, [])
                    a, b = _some(a, a[2] == 0), _some(b, b[2] > 0)
                _add(table, a, b, [batch[w].to_numpy(zero_copy_only=False) for w in weights])
        if not table.size:
            return
        if tally:
            # A block paired with itself holds each pair both ways.
            sums = np.triu(table[0], 1) if low == high else table[0]
            pairs = np.bincount(sums.reshape(-1))
            size = np.flatnonzero(pairs)
            size = size[size > least]
            yield pa.RecordBatch.from_arrays([segment.take(pa.array(np.zeros(len(size), np.int64))), pa.array(size), pa.array(pairs[size])], names=schema)
            return
        (left, values_a), (right, values_b) = named[low], named[high]
        a, b = np.nonzero((table > least).any(axis=0))
        if low == high:
            # A block paired with itself holds each pair both ways; numbers follow the items' order.
            a, b = a[a < b], b[a < b]
        items = pa.concat_arrays([left, right])
        place = np.empty(len(items), np.int64)
        place[pc.sort_indices(items).to_numpy()] = np.arange(len(items))
        for start in range(0, len(a), OUT_ROWS):
            i, j = a[start : start + OUT_ROWS], b[start : start + OUT_ROWS]
            swap = (place[i] > place[j + len(left)]) & (low != high)
            found, values = table[:, i, j], [values_a[:, i], values_b[:, j]] if carried else [np.zeros((0, len(i)))] * 2
            if weights:
                found = np.where(swap, found.reshape(-1, 2, len(i))[:, ::-1].reshape(found.shape), found)
            columns = [segment.take(pa.array(np.zeros(len(i), np.int64))),
                       items.take(pa.array(np.where(swap, j + len(left), i))), items.take(pa.array(np.where(swap, i, j + len(left))))]
            columns += [pa.array(c) for c in (*found, *np.where(swap, values[1], values[0]), *np.where(swap, values[0], values[1]))]
            yield pa.RecordBatch.from_arrays(columns, names=schema)

    return sums


def pair_sums(rows: DataFrame, items: DataFrame, segment: Sequence[str], keys: Sequence[str], block_items: int,
              weights: Sequence[str] = (), carried: Sequence[str] = (), least: float = 0,
              tally: bool = False, fresh: bool = False) -> DataFrame:
    """One row per pair of items that share a key within a segment, item_a < item_b.

    ``rows`` has (segment..., keys..., item), at most one row each; null
    segments and keys equal each other. ``items`` has (segment..., item,
    ``carried``...) and names the items to pair. Output: segment..., item_a,
    item_b, the sums, and each carried value as ``<name>_a`` and ``<name>_b``
    in double.

    Without ``weights`` the one sum is ``i``, the number of shared keys. With
    weights, columns of ``rows`` that depend on the key alone, ``rows`` also
    has the count ``m``, and weight number k gives ``ab<k>``, the sum of the
    second item's m times the weight, and ``ba<k>``, that of the first item's.
    Only pairs with a sum above ``least`` are returned.

    With ``tally``, and without weights, each task counts its pairs instead of
    returning them. Output: segment..., ``i`` and ``pairs``, the number of
    pairs that share exactly i keys. It stays small however many pairs there are.

    With ``fresh``, and without weights, ``rows`` has ``m``, 0 for what was
    known before; a key then counts only for pairs with at least one item whose
    m is above 0.
    """
    seg = F.struct(*segment).alias("segment")
    blocks = items.groupBy(seg).agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    placed = items.select(seg, "item", *[F.col(c).cast("double").alias(c) for c in carried]).join(blocks, "segment")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    placed = placed.withColumn("number", F.row_number().over(Window.partitionBy("segment", "block").orderBy("item")) - 1)
    names = placed.groupBy("segment", "block", "blocks").agg(F.collect_list(F.struct("number", "item", *carried)).alias("names"))
    names = names.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "segment", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "names")

    amount = ["m"] if weights or fresh else []
    held = rows.select(F.struct(seg, "item").alias("place"), F.struct(seg, *keys).alias("key"), *amount, *weights)
    held = held.join(placed.select(F.struct("segment", "item").alias("place"), "block", "number"), "place")
    held = held.repartition("key").groupBy("key", "block").agg(
        F.collect_list(F.struct("number", *amount)).alias("held"), *[F.first(w).alias(w) for w in weights])
    lists = F.struct("block", F.col("held.number").alias("number"), *[F.col("held.m").alias("m") for _ in amount])
    whole = held.groupBy("key").agg(F.sort_array(F.collect_list(lists)).alias("lists"), *[F.first(w).alias(w) for w in weights])
    whole = whole.where((F.size("lists") > 1) | (F.size(F.col("lists")[0]["number"]) > 1))
    met = whole.select("key.segment", "lists", *weights, F.posexplode("lists").alias("place", "a"))
    met = met.select("segment", "a", *weights, F.explode(F.slice("lists", F.col("place") + 1, F.size("lists"))).alias("b"))
    # A block paired with itself reads one side only.
    other = lambda name: F.when(F.col("a.block") < F.col("b.block"), F.col(f"b.{name}"))
    met = met.where((F.col("a.block") < F.col("b.block")) | (F.size("a.number") > 1)).select(
        "segment", F.col("a.block").alias("low"), F.col("b.block").alias("high"), F.col("a.number").alias("left"),
        other("number").alias("right"), *[c for _ in amount for c in (F.col("a.m").alias("left_m"), other("m").alias("right_m"))], *weights)
    met = met.unionByName(names, allowMissingColumns=True)
    sums = [f"{way}{k}" for k in range(len(weights)) for way in ("ab", "ba")] or ["i"]
    item = rows.schema["item"].dataType
    fields = [StructField("segment", StructType([rows.schema[s] for s in segment])), StructField("item_a", item), StructField("item_b", item)]
    fields += [StructField(s, DoubleType() if weights else LongType()) for s in sums]
    fields += [StructField(f"{c}_{side}", DoubleType()) for side in "ab" for c in carried]
    if tally:
        fields = [fields[0], StructField("i", LongType()), StructField("pairs", LongType())]
    # Work follows the pairs, not the bytes, so small partitions stay apart.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    found = met.repartition(parts, "segment", "low", "high").groupBy("segment", "low", "high").applyInArrow(
        _block_sums(tuple(weights), tuple(carried), least, [f.name for f in fields], tally, fresh), StructType(fields))
    if tally:
        found = found.groupBy("segment", "i").agg(F.sum("pairs").alias("pairs"))
    return found.select("segment.*", *[f.name for f in fields[1:]])
