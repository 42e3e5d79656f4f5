"""Connected components of item graphs within segments.

First, each task joins the items of the links that it holds and passes on one
link per joined item, so later steps grow with the items, not with the links.
What follows is min-label propagation with pointer jumping: every item starts labelled with
the smallest of itself and its neighbours. Each round, every item takes the
smallest label among itself and its neighbours, then jumps to its label's
label, which shortens long chains geometrically instead of one hop per round.
Rounds repeat until no label changes. Lineage is cut by a reliable checkpoint
every few rounds, so a long run neither grows its plan without bound nor
depends on lost executors' shuffle files.
"""

from itertools import count
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy import SEGMENT
from cobuy.sources.workspace import work_root


# A task passes on what it joined when it knows so many items.
TASK_ITEMS = 1_000_000


class _Forest:
    """Items joined by the links seen so far; each points to a smaller number of its group."""

    def __init__(self):
        self.places, self.first = {}, np.zeros(0, np.int64)

    def numbers(self, segments: np.ndarray, names: list, items: pa.Array) -> np.ndarray:
        """The number of each (segment, item)."""
        coded = items.dictionary_encode()
        width = max(1, len(coded.dictionary))
        cells, again = np.unique(segments * width + coded.indices.to_numpy(), return_inverse=True)
        values = coded.dictionary.to_pylist()
        keys = [(names[c // width], values[c % width]) for c in cells.tolist()]
        known = [self.places.setdefault(key, len(self.places)) for key in keys]
        self.first = np.concatenate([self.first, np.arange(len(self.first), len(self.places))])
        return np.array(known, np.int64)[again]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.first[left], self.first[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.first, np.maximum(a, b), np.minimum(a, b))
            while ((jumped := self.first[self.first]) != self.first).any():
                self.first = jumped

    def links(self, schema: pa.Schema) -> pa.RecordBatch:
        keys = list(self.places)
        joined = np.flatnonzero(self.first != np.arange(len(keys)))
        rows = [(keys[k][0], keys[k][1], keys[self.first[k]][1]) for k in joined.tolist()]
        return pa.RecordBatch.from_arrays([
            *[pa.array([r[0][c] for r in rows], f.type) for c, f in enumerate(list(schema)[:-2])],
            pa.array([r[1] for r in rows], schema[-2].type), pa.array([r[2] for r in rows], schema[-1].type)], schema.names)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each task, links (segment..., item, item) that connect the same items as all links it read."""
    forest, schema = _Forest(), None
    for batch in batches:
        schema = batch.schema
        segments, names = np.zeros(len(batch), np.int64), [()]
        for column in batch.columns[:-2]:
            coded = column.dictionary_encode(null_encoding="encode")
            values = coded.dictionary.to_pylist()
            cells, segments = np.unique(segments * len(values) + coded.indices.to_numpy(), return_inverse=True)
            names = [(*names[c // len(values)], values[c % len(values)]) for c in cells.tolist()]
        left, right = (forest.numbers(segments, names, items) for items in batch.columns[-2:])
        forest.join(left, right)
        if len(forest.places) > TASK_ITEMS:
            yield forest.links(schema)
            forest = _Forest()
    if schema is not None:
        yield forest.links(schema)


def _round(und: DataFrame, labels: DataFrame) -> DataFrame:
    """One propagation step followed by one pointer jump; adds ``_changed``."""
    nb = und.join(labels.select("_seg", F.col("item").alias("dst"), F.col("label").alias("nl")), ["_seg", "dst"])
    prop = nb.groupBy("_seg", F.col("src").alias("item")).agg(F.min("nl").alias("nl"))
    step = labels.join(prop, ["_seg", "item"], "left").select(
        "_seg", "item", "label", F.least("label", F.coalesce("nl", "label")).alias("stepped")
    )
    hop = step.select("_seg", F.col("item").alias("stepped"), F.col("stepped").alias("jumped"))
    jumped = step.join(hop, ["_seg", "stepped"], "left").select(
        "_seg", "item", "label", F.least("stepped", F.coalesce("jumped", "stepped")).alias("new")
    )
    return jumped.select("_seg", "item", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_changed"))


def connected_items(links: DataFrame, segment: Sequence[str] = SEGMENT, checkpoint_every: int = 3) -> DataFrame:
    """(segment..., item, cluster, size) for every item with at least one link.

    ``links`` has (segment..., item_a, item_b); direction is ignored. The
    cluster is the smallest item of the component in text order.
    """
    work_root(links.sparkSession)
    key = F.struct(*segment).alias("_seg")
    links = links.select(*segment, "item_a", "item_b").where("item_a <> item_b")
    links = links.mapInArrow(_joined, links.schema)
    und = links.select(key, F.col("item_a").alias("src"), F.col("item_b").alias("dst"))
    und = und.unionByName(und.select("_seg", F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = und.checkpoint()
    labels = und.groupBy("_seg", "src").agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = labels.withColumnRenamed("src", "item").checkpoint()
    held = None
    for rnd in count(1):
        new = _round(und, labels)
        new = new.checkpoint() if rnd % checkpoint_every == 0 else new.persist()
        changed = new.where(F.col("_changed")).limit(1).count() > 0
        if held is not None:
            held.unpersist()
        held = new
        labels = new.drop("_changed")
        if not changed:
            break
    sizes = labels.groupBy("_seg", "label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, ["_seg", "label"])
    return out.select(*[F.col("_seg")[s].alias(s) for s in segment], "item", F.col("label").alias("cluster"), "size")
