"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Each document keeps the ``SKETCH`` smallest codes of its distinct shingles,
   all from one hash function. Documents with equal shingle sets form a class
   and go on as one.
2. Inverted lists of the retained codes bring classes together. Similar sets
   share at least half of their retained codes, so each set enters only the
   lists of its rarest codes (all but half, plus one): a passage that thousands
   of documents share then opens no list of thousands.
3. Within a list, the sketch of the union estimates the similarity; pairs
   likely to reach the threshold join groups. A pair already in one group is
   not looked at again, and only links that connect a group are passed on.
4. Within a group, exact similarities on the full shingle sets decide. The
   most typical text is compared with all others first, which settles most.

Large lists and groups are split into parts, and each pair of parts is a task
of its own, so no task holds more than two parts.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.batches import pieces
from cobuy.llm.components import linked_groups
from cobuy.llm.words import sequence_codes, word_codes
from cobuy.sources.workspace import work_root

SKETCH = 48
# The chance that a pair at 80% similarity shares fewer than half of its retained codes is below 1 in 100,000.
LIKELY = 0.5
LIST_PART = 4096
GROUP_PART = 2_000_000

_NONE = np.iinfo(np.int32).max


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted codes of the distinct shingles, A-Z taken as a-z; a shorter text is one shingle."""
    codes = word_codes((text or b"").lower())
    if not len(codes):
        return codes
    return np.unique(sequence_codes(codes, min(words, len(codes))))


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingle_set(t, words) for t in batch["text"].to_pylist()]
            small = [(s[:SKETCH] >> np.uint64(1)).astype(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, small)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                 pa.array([int((s * s | np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *small])))],
                names=["id", "n_shingles", "sum_a", "sum_b", "sketch"])

    return sketch


def _parts(size, most: int):
    """One key for each pair of parts that a row belongs to, for a group of this size."""
    parts = F.ceil(size / most).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(7)), parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))


class _Groups:
    """Rows joined into groups; the smallest row stands for its group."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.first[left], self.first[right]
            low, high = np.minimum(a, b), np.maximum(a, b)
            np.minimum.at(self.first, high, low)
            while (jumped := self.first[self.first]).tobytes() != self.first.tobytes():
                self.first = jumped
            apart = self.first[left] != self.first[right]
            left, right = left[apart], right[apart]

    def links(self, ids: np.ndarray) -> pa.Table:
        joined = np.flatnonzero(self.first != np.arange(len(self.first)))
        return pa.table({"a": pa.array(ids[joined], pa.int64()), "b": pa.array(ids[self.first[joined]], pa.int64())})


def _likely(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the union's sketch puts each pair of sketches near or above the threshold."""
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    real = both != _NONE
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~again, axis=1)
    size = np.minimum(rank[:, -1], SKETCH)
    return (again & (rank <= SKETCH)).sum(axis=1) >= LIKELY * size


def _list_links(table: pa.Table) -> pa.Table:
    """Links that connect the likely pairs within each inverted list of this bucket."""
    lists, ids = table["list"].to_numpy(), table["id"].to_numpy()
    # By id within each list, so that all lists of near copies link them to the same one.
    order = np.lexsort((ids, lists))
    lists, ids = lists[order], ids[order]
    sketches = np.full((len(ids), SKETCH), _NONE, np.int32)
    column = table["sketch"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    sketches[np.arange(SKETCH) < sizes[:, None]] = column.flatten().to_numpy()
    sketches = sketches[order]
    # A document is one node, however many lists it is in.
    names, node = np.unique(ids, return_inverse=True)
    groups, left, step = _Groups(len(names)), np.arange(len(ids)), 0
    while len(left):
        step += 1
        left = left[left + step < len(ids)]
        left = left[lists[left] == lists[left + step]]
        for some in np.array_split(left, len(left) // 20_000 + 1):
            some = some[groups.first[node[some]] != groups.first[node[some + step]]]
            if len(some):
                some = some[_likely(sketches[some], sketches[some + step])]
                groups.join(node[some], node[some + step])
    return groups.links(names)


def _exact_links(words: int, percent: int):
    """Links that connect the pairs of a group whose full sets reach the threshold."""

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [shingle_set(t, words) for t in table["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, terms = np.unique(np.concatenate(sets), return_inverse=True)
        rows = np.repeat(np.arange(len(sets)), sizes)
        postings = rows[np.argsort(terms, kind="stable")]
        counts = np.bincount(terms)
        starts = np.cumsum(counts) - counts
        ends = np.cumsum(sizes)
        groups = _Groups(len(sets))

        def compare(row: int) -> None:
            """Join a document with all that are similar to it."""
            own = terms[ends[row] - sizes[row] : ends[row]]
            own = own[counts[own] > 1]
            if len(own):
                lengths = counts[own]
                places = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                common = np.bincount(postings[places], minlength=len(sets))
                others = np.flatnonzero(100 * common >= percent * (sizes[row] + sizes - common))
                groups.join(others, np.full(len(others), row))

        # The document whose shingles most others have links nearly all copies at once. After that, the largest
        # joined set needs no comparison within itself: only the documents outside it are compared, with all.
        hub = int(np.argmax(np.bincount(rows, weights=counts[terms], minlength=len(sets)) / np.maximum(sizes, 1)))
        compare(hub)
        largest = np.bincount(groups.first).argmax()
        for row in np.flatnonzero(groups.first != largest):
            compare(row)
        return groups.links(ids)

    return link


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` on word shingles.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    ``words`` words), ``component_id`` (the smallest id reachable over links)
    and ``kept`` (true for the document with that id). Letters A-Z count as
    a-z.

    Null and empty texts have no shingles and link with nothing; a text shorter
    than a shingle is one shingle. Rows without an id are kept and form no
    group (``component_id`` null). Rows that repeat an id are one document. Only
    the two named columns are read.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketched = texts.mapInArrow(
        _sketches(words), "id long, n_shingles long, sum_a long, sum_b long, sketch array<long>").checkpoint()
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = (sketched.where("n_shingles > 0 and id is not null").groupBy(same)
               .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")))

    entries = classes.select("id", F.explode("sketch").alias("code"))
    common = entries.groupBy("code").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rarest = entries.join(common, "code").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("members", "code"))).alias("common"))
    entered = F.floor(F.size("sketch") * (1 - LIKELY)) + 1 - (F.size("sketch") - F.size("common"))
    listed = (classes.join(rarest, "id").where(entered > 0)
              .select("id", F.transform("sketch", lambda c: F.shiftright(c, 32).cast("int")).alias("sketch"),
                      F.explode(F.slice("common", F.lit(1), entered.cast("int"))).alias("entry"))
              .select("id", "sketch", "entry.code", F.explode(_parts(F.col("entry.members"), LIST_PART)).alias("part"))
              .select("id", "sketch", F.xxhash64("code", "part").alias("list")))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    likely = (listed.withColumn("bucket", F.pmod("list", F.lit(buckets))).groupBy("bucket")
              .applyInArrow(_list_links, "a long, b long"))

    groups = linked_groups(likely)
    sized = groups.join(classes.select("id", "n_shingles"), "id")
    sized = sized.join(sized.groupBy("group").agg(F.sum("n_shingles").alias("total")), "group")
    split = sized.select("id", "group", F.explode(_parts(F.col("total"), GROUP_PART)).alias("part"))
    exact = texts.join(split, "id").groupBy("group", "part").applyInArrow(_exact_links(words, percent), "a long, b long")

    found = linked_groups(exact).select(F.col("id").alias("class"), "group")
    named = classes.select(*same, F.col("id").alias("class")).join(found, "class", "left")
    joined = sketched.select("id", *same).join(named, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "class", "id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
