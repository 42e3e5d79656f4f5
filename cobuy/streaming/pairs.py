"""Pair counts and the customer item graph, kept current as interaction rows arrive.

State lies in the stream's output folder (see ``BatchStore``):

* ``vectors``: each (segment, actor, item) once, from the batch that brought it;
* ``pairs``: how many shared actors each batch added to an ordered item pair;
* ``sizes``: how many actors and rows each batch added to an item;
* ``edges``: the edges that each batch changed; an edge's last version counts.

A batch looks up the known items of its own actors only, pairs what is new
with what they have, and never forms a known pair again. Raw rows are never
read twice. Only edges of items that gained customers or rows are scored anew.
"""

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cobuy import SEGMENT
from cobuy.operators.graph import EDGE_COLUMNS, HEAVY_KEY_ITEMS, jaccard_measure, stored
from cobuy.operators.joins import maybe_broadcast
from cobuy.operators.pairing import pair_sums
from cobuy.streaming.batches import BatchStore
from cobuy.streaming.source import file_stream, start

# Vectors are stored by this many hash buckets of their actor, pairs by as many of their first item.
BUCKETS = 1024


def _bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def _touched(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored rows in the buckets of ``rows``; at most ``BUCKETS`` small numbers reach the driver."""
    return stored.where(F.col("bucket").isin([r[0] for r in rows.select("bucket").distinct().collect()]))


def new_pairs(fresh: DataFrame, known: DataFrame, segment: Sequence[str] = SEGMENT,
              heavy_items: int = HEAVY_KEY_ITEMS) -> DataFrame:
    """(segment..., item_a, item_b, shared), item_a < item_b: how many actors complete each pair with their fresh items.

    Both sides have (segment..., actor, item), without common rows. A fresh
    item pairs with each known item and once with each other fresh one; known
    items are never paired with each other. Pairs are added up block by block
    of about ``heavy_items`` items, so each leaves its task once.
    """
    side = lambda rows, new: rows.select(*segment, "actor", "item", F.lit(new).alias("m"))
    rows = stored(side(fresh, 1).unionByName(side(known, 0)))
    items = rows.select(*segment, "item").distinct()
    return pair_sums(rows, items, segment, ["actor"], heavy_items, fresh=True).withColumnRenamed("i", "shared")


class _State:
    """The stores of one stream."""

    def __init__(self, spark: SparkSession, root: str, segment: Sequence[str]):
        self.segment = list(segment)
        texts = ", ".join(f"`{c}` string" for c in segment)
        self.pair_key = [*segment, "item_a", "item_b"]
        sums = lambda keys, *counts: lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
        self.vectors = BatchStore(spark, f"{root}/vectors", f"{texts}, actor string, item string, bucket int", order_by="bucket")
        self.pairs = BatchStore(spark, f"{root}/pairs", f"{texts}, item_a string, item_b string, bucket int, shared long",
                                sums([*self.pair_key, "bucket"], "shared"), order_by="bucket")
        self.sizes = BatchStore(spark, f"{root}/sizes", f"{texts}, item string, actors long, rows long",
                                sums([*segment, "item"], "actors", "rows"))
        self.edges = BatchStore(spark, f"{root}/edges", f"{texts}, item_a string, item_b string, jaccard double, "
                                "intersection_size double, union_size double, batch long", self.last_versions)

    def last_versions(self, edges: DataFrame) -> DataFrame:
        values = F.struct("batch", *EDGE_COLUMNS[2:])
        last = edges.groupBy(*self.pair_key).agg(F.max(values).alias("last"))
        return last.select(*self.pair_key, *[F.col("last")[c].alias(c) for c in (*EDGE_COLUMNS[2:], "batch")])


def _count_batch(state: _State, rows: DataFrame, batch: int, heavy_items: int) -> None:
    """Store the batch's new vectors and the shared actors they add to pairs."""
    # Structs are equal if their fields are, nulls included.
    actor, whole = F.struct(*state.segment, "actor"), F.struct(*state.segment, "actor", "item")
    rows = rows.select(*state.segment, "actor", "item").distinct().withColumn("bucket", _bucket(*state.segment, "actor"))
    known = _touched(rows, state.vectors.before(batch))
    seen = known.select(whole.alias("whole"))
    state.vectors.add(rows.withColumn("whole", whole).join(seen, "whole", "left_anti").drop("whole"), batch)
    fresh = state.vectors.only(batch)
    known = known.withColumn("key", actor).join(fresh.select(actor.alias("key")).distinct(), "key", "left_semi")
    shared = new_pairs(fresh, known, state.segment, heavy_items)
    ways = F.array(F.struct("item_a", "item_b"), F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b")))
    state.pairs.add(shared.select(*state.segment, F.inline(ways), "shared").withColumn(
        "bucket", _bucket(*state.segment, "item_a")), batch)


def _score_batch(state: _State, rows: DataFrame, batch: int, min_intersection: int) -> None:
    """Store the batch's additions to item sizes, and new versions of the edges that they change."""
    item = [*state.segment, "item"]
    added = rows.groupBy(*item).agg(F.count(F.lit(1)).alias("rows")).withColumn("actors", F.lit(0).cast("long"))
    fresh = state.vectors.only(batch).groupBy(*item).agg(F.count(F.lit(1)).alias("actors")).withColumn("rows", F.lit(0).cast("long"))
    both = added.unionByName(fresh).groupBy(*item).agg(F.sum("actors").alias("actors"), F.sum("rows").alias("rows"))
    state.sizes.add(both, batch)

    changed = state.sizes.only(batch)
    sizes = state.sizes.before(batch).withColumn("new", F.lit(0)).unionByName(
        changed.withColumn("new", F.when(F.col("actors") > 0, 2).otherwise(1)))
    sizes = sizes.groupBy(F.struct(*item).alias("key")).agg(
        F.sum("actors").alias("n"), F.sum("rows").alias("rows"), F.max("new").alias("new"))
    grown = changed.where("actors > 0").select(F.struct(*item).alias("key"), _bucket(*item).alias("bucket"))
    pairs = _touched(grown, state.pairs.before(batch + 1)).withColumn("key", F.struct(*state.segment, F.col("item_a").alias("item")))
    pairs = pairs.join(grown.select("key"), "key", "left_semi").groupBy(*state.pair_key).agg(F.sum("shared").alias("i"))
    pairs = pairs.where(F.col("i") > min_intersection)
    side = lambda name: maybe_broadcast(sizes.select(F.col("key").alias(f"key_{name}"), F.col("n").alias(f"n_{name}"),
                                                     F.col("new").alias(f"new_{name}")))
    for name in "ab":
        pairs = pairs.withColumn(f"key_{name}", F.struct(*state.segment, F.col(f"item_{name}").alias("item"))).join(
            side(name), f"key_{name}")
    union = F.col("n_a") + F.col("n_b") - F.col("i")
    scored = pairs.select(*state.pair_key, jaccard_measure(F.col("i"), F.col("n_a"), F.col("n_b")).alias("jaccard"),
                          F.col("i").cast("double").alias("intersection_size"), union.cast("double").alias("union_size"), "new_b")
    # If both items grew, the pair is here both ways already.
    mirrored = scored.where("new_b < 2").withColumns({"item_a": F.col("item_b"), "item_b": F.col("item_a")})
    size = F.col("rows").cast("double")
    own = sizes.where((F.col("new") > 0) & (F.col("rows") > min_intersection)).select(
        *[F.col("key")[c].alias(c) for c in state.segment], F.col("key.item").alias("item_a"), F.col("key.item").alias("item_b"),
        F.lit(1.0).alias("jaccard"), size.alias("intersection_size"), size.alias("union_size"))
    edges = scored.unionByName(mirrored).drop("new_b").unionByName(own)
    state.edges.add(edges.withColumn("batch", F.lit(batch).cast("long")), batch)


def _start(spark, source, schema, root, segment, actor, item, max_files, available_now, heavy_items, min_intersection) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        state = _State(batch.sparkSession, root, segment)
        rows = batch.where(F.col(actor).isNotNull() & F.col(item).isNotNull()).select(
            *segment, F.col(actor).alias("actor"), F.col(item).alias("item"))
        _count_batch(state, rows, batch_id, heavy_items)
        if min_intersection is not None:
            _score_batch(state, rows, batch_id, min_intersection)

    return start(file_stream(spark, source, schema, max_files), handle, f"{root}/_checkpoint", available_now)


def start_pair_counts(spark: SparkSession, source: str, schema: StructType, root: str, segment: Sequence[str] = SEGMENT,
                      actor: str = "actor_id", item: str = "item_id", max_files_per_trigger: int = 1,
                      available_now: bool = True, heavy_items: int = HEAVY_KEY_ITEMS) -> StreamingQuery:
    """Keep the shared actors of item pairs up to date as files land in ``source``.

    Rows without an actor or item are left out. An actor that buys two items
    in different batches counts once, repeated rows never raise a count, and a
    restart resumes where the stream stopped.
    """
    return _start(spark, source, schema, root, segment, actor, item, max_files_per_trigger, available_now, heavy_items, None)


def pair_counts_result(spark: SparkSession, root: str, segment: Sequence[str] = SEGMENT) -> DataFrame:
    """Current shared actors of every ordered pair of different items."""
    state = _State(spark, root, segment)
    return state.pairs.all().groupBy(*state.pair_key).agg(F.sum("shared").alias("shared"))


def start_customer_graph(spark: SparkSession, source: str, schema: StructType, root: str, min_intersection: int = 100,
                         segment: Sequence[str] = SEGMENT, actor: str = "actor_id", item: str = "item_id",
                         max_files_per_trigger: int = 1, available_now: bool = True,
                         heavy_items: int = HEAVY_KEY_ITEMS) -> StreamingQuery:
    """Keep the customer item graph current as files land in ``source``.

    After every batch the stored graph equals ``similarity_graph`` with this
    threshold over all rows so far. The pair counts are kept as well.
    """
    return _start(spark, source, schema, root, segment, actor, item, max_files_per_trigger, available_now, heavy_items, min_intersection)


def customer_graph_result(spark: SparkSession, root: str, segment: Sequence[str] = SEGMENT) -> DataFrame:
    """The stored graph after the last finished batch."""
    state = _State(spark, root, segment)
    return state.last_versions(state.edges.all()).drop("batch")
