"""How the sources of a language differ in the terms they use.

1. A first pass finds the terms that enough documents of a language have.
2. The kept terms, sorted, become a minimal acyclic transducer with the terms'
   lexicographic ordinals as its outputs.
3. All texts stream through it, which counts kept terms by ordinal per language
   and source; no text is compared with a term again.
4. Shares of terms are compared between sources and with the whole language.
   Equal differences of terms are ordered by ordinal.

A vocabulary beyond ``PIECE_TERMS`` is cut into ranges with a transducer and a
pass over the texts each, so a task's memory stays bounded.
"""

import pickle
import re
from collections import Counter
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.batches import pieces
from cobuy.llm.term_transducer import TermTransducer
from cobuy.operators.ranking import top_n_per_group
from cobuy.sources.workspace import work_root

PIECE_TERMS = 1_000_000
# Terms of one language are compared in this many tasks.
PARTS = 32
# Numbers that a task holds at a time while it counts or compares.
CELLS = 4_000_000
WAITING_TERMS = 300_000

SCALE = 1_000_000_000
PRIOR = 5

_END = 0
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.zeros(256, bool)
_IN_TERM[97:123] = _IN_TERM[128:] = True


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language have each term, for the texts of one task."""
    counts: dict[str, Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                 pa.array(list(found.values()), pa.int64())], names=["lang", "term", "docs"])
        counts.clear()

    for batch in pieces(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.setdefault(lang, Counter()).update(set(_TERM.findall(text.encode().lower())))
        if sum(map(len, counts.values())) > WAITING_TERMS:
            yield from flush()
    yield from flush()


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = (t.encode() for batch in batches for t in batch["term"].to_pylist())
    built = TermTransducer(terms)
    yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()),
                                      pa.array([pickle.dumps(built)], pa.binary())], names=["piece", "transducer"])


def _words(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts with A-Z as a-z, each text ended by ``_END``, and where terms start and end."""
    data = b"\0".join([t.replace("\0", " ").encode() for t in batch[column].to_pylist()]) + b"\0"
    data = _LOWER[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_TERM[data], prepend=False))
    return data, edges[::2], edges[1::2]


def _recount(shared, first: int):
    """Occurrences of the transducer's terms per language, source and ordinal."""

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = shared.value
        size = max(1, transducer.size)
        groups: dict[tuple, int] = {}
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            waiting.clear()
            group = pa.array(cells // size)
            langs, sources = (pa.array([g[k] for g in groups], pa.string()).take(group) for k in (0, 1))
            return pa.RecordBatch.from_arrays([langs, sources, pa.array(first + cells % size), pa.array(counts, pa.int64())],
                                              names=["lang", "source", "ordinal", "n"])

        for batch in pieces(batches):
            own = np.array([groups.setdefault(g, len(groups)) for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())])
            data, starts, ends = _words(batch, "text")
            text_ends = np.flatnonzero(data == _END)
            found = transducer.ordinals(data, starts, ends)
            known = found >= 0
            waiting.append(own[np.searchsorted(text_ends, starts[known])] * size + found[known])
            if sum(map(len, waiting)) > CELLS:
                yield flush()
        yield flush()

    return recount


def _name_ordinals(shared, first: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts, ends = _words(batch, "term")
            found = shared.value.ordinals(data, starts, ends)
            kept = pa.array(np.flatnonzero(found >= 0))
            yield pa.RecordBatch.from_arrays([batch["lang"].take(kept), batch["term"].take(kept),
                                              pa.array(first + found[found >= 0], pa.int64())], names=["lang", "term", "ordinal"])

    return name


def _distances(table: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language, over the terms of one part."""
    sources, source = np.unique(table["source"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    ordinal, share = table["ordinal"].to_numpy(), table["share"].to_numpy()
    unseen = np.zeros(len(sources), np.int64)
    unseen[source[ordinal < 0]] = share[ordinal < 0]
    source, share = source[ordinal >= 0], share[ordinal >= 0]
    terms, term = np.unique(ordinal[ordinal >= 0], return_inverse=True)
    far = np.zeros((len(sources), len(sources)), np.int64)
    width = max(1, CELLS // len(sources))
    for start in range(0, len(terms), width):
        some = (term >= start) & (term < start + width)
        cells = np.repeat(unseen[:, None], min(width, len(terms) - start), axis=1)
        cells[source[some], term[some] - start] = share[some]
        for k in range(len(sources)):
            far[k] += np.abs(cells - cells[k]).sum(axis=1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(a), pa.string()), "source": pa.array(sources[a], pa.string()),
                     "item": pa.array(sources[b], pa.string()), "value": pa.array(far[a, b], pa.int64())})


def _share(n: Column) -> Column:
    """The smoothed share of a term seen ``n`` times, in billionths; exact at any count."""
    times = (n + PRIOR).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (F.col("total") + PRIOR * F.col("terms")).cast("decimal(20,0)")
    return (1 + F.floor((times - times % whole) / whole)).cast("long")


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by their term shares.

    Returns (lang, source, part, item, value, rank). In part ``pair``, item is
    another source of the language and value the summed difference of all
    shares. In part ``term``, item is one of the ``top`` terms that the source
    uses more than its language does, and value by how much. Shares are in
    billionths. Terms are runs of letters A-Z, taken as a-z, and of characters
    beyond ASCII; a language keeps those that at least ``min_docs`` of its
    documents have.

    Nulls count as empty text. A source without kept terms is compared like
    any other. Repeated rows count again. Only the three named columns are read.
    """
    spark = docs.sparkSession
    work_root(spark)
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = read.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select(
        "lang", "term").checkpoint()

    terms = kept.select("term").distinct()
    ranges = terms.count() // PIECE_TERMS + 1
    built = terms.repartitionByRange(ranges, "term").sortWithinPartitions("term").mapInArrow(
        _build, "piece long, transducer binary").checkpoint()
    counts = names = None
    for piece in range(ranges):
        rows = built.where(F.col("piece") == piece).select("transducer").collect()
        shared = spark.sparkContext.broadcast(pickle.loads(rows[0][0]) if rows else TermTransducer([]))
        some = read.mapInArrow(_recount(shared, piece << 32), "lang string, source string, ordinal long, n long")
        named = kept.mapInArrow(_name_ordinals(shared, piece << 32), "lang string, term string, ordinal long")
        counts, names = (some, named) if counts is None else (counts.unionByName(some), names.unionByName(named))

    names = names.checkpoint()
    counts = counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
    counts = counts.join(names.select("lang", "ordinal"), ["lang", "ordinal"]).checkpoint()
    sizes = names.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .fillna(0, ["total", "terms"])).checkpoint()
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "ordinal", _share(F.col("n")).alias("share"))

    # A source's share of terms that it never uses stands under ordinal -1 in every part.
    nothing = F.when(F.col("terms") > 0, _share(F.lit(0))).otherwise(0)
    unseen = groups.select("lang", "source", F.lit(-1).cast("long").alias("ordinal"), nothing.alias("share"),
                           F.explode(F.sequence(F.lit(0), F.when(F.col("terms") > 0, PARTS - 1).otherwise(0))).alias("part"))
    far = (shares.withColumn("part", (F.col("ordinal") % PARTS).cast("int")).unionByName(unseen).groupBy("lang", "part")
           .applyInArrow(_distances, "lang string, source string, item string, value long"))
    far = far.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    nearest_last = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = far.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(nearest_last).alias("rank"))

    whole = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    whole = whole.join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
    whole = whole.select("lang", "ordinal", _share(F.col("n")).alias("usual"))
    more = shares.join(whole, ["lang", "ordinal"]).select("lang", "source", "ordinal", (F.col("share") - F.col("usual")).alias("value"))
    best = top_n_per_group(more.where("value > 0"), ["lang", "source"], [F.desc("value"), F.col("ordinal")], top,
                           buckets=PARTS, bucket_by=["ordinal"])
    own = best.join(names, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                       "value", "rank")
    return pairs.unionByName(own)
