"""Removal of passages that repeat across documents.

Any run of ``WINDOW`` words found in two documents holds, at the same distance
from its start, a shorter run (an anchor) that begins at a cover position in
both: ``COVER`` is a difference cover modulo ``PERIOD``. So only anchors at
cover positions are compared first; around those that two documents share, the
full windows are compared next.

Documents are dealt into blocks by a hash of their id. A block sends each
anchor or window code once, however many of its documents hold it, and gets
back those that other blocks hold too. No task sees more than one block of
text or one bucket of codes, and a passage that a third of all documents share
costs one code per block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.words import sequence_codes, word_codes

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

_SENT = "bucket long, block long, codes binary, firsts binary"
_LAST_ID = 2**63 - 1
_MANY = np.uint64(1)


def _texts(table: pa.Table):
    """(id, word codes, text) of each row."""
    for doc, text in zip(table["doc"].to_pylist(), table["text"].to_pylist()):
        text = text or b""
        yield doc, word_codes(text), text


def _distinct(codes: list, docs: list) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with their smallest document; the last bit tells whether several documents hold them."""
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owners = np.repeat(np.array(docs, np.int64), [len(c) for c in codes])
    codes = np.concatenate(codes) & ~_MANY
    order = np.argsort(codes)
    codes, owners = codes[order], owners[order]
    heads = np.flatnonzero(np.diff(codes, prepend=~codes[:1])) if len(codes) else np.zeros(0, int)
    if not len(heads):
        return codes, owners
    first, last = np.minimum.reduceat(owners, heads), np.maximum.reduceat(owners, heads)
    return codes[heads] | (first < last).astype(np.uint64), first


def _by(keys: np.ndarray, *columns: np.ndarray):
    """(key, the columns' values with this key) for each distinct key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    for start, end in zip(heads, np.append(heads[1:], len(keys))):
        yield int(keys[start]), *(c[order[start:end]] for c in columns)


def _sent(keys: np.ndarray, codes: np.ndarray, firsts: np.ndarray | None, block: int | None = None) -> pa.Table:
    """One row for each key: a bucket when ``block`` is the sender, else the block that gets the codes."""
    rows = list(_by(keys, codes) if firsts is None else _by(keys, codes, firsts))
    to = pa.array([r[0] for r in rows], pa.int64())
    sender = pa.array([block or 0] * len(rows), pa.int64())
    return pa.table({"bucket": sender if block is None else to, "block": to if block is None else sender,
                     "codes": pa.array([r[1].tobytes() for r in rows], pa.binary()),
                     "firsts": pa.array([b"".join(x.tobytes() for x in r[2:]) for r in rows], pa.binary())})


def _send(block: int, buckets: int, codes: np.ndarray, firsts: np.ndarray | None) -> pa.Table:
    """The codes of a block, dealt into buckets."""
    return _sent(((codes >> _MANY) % np.uint64(buckets)).astype(np.int64), codes, firsts, block)


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, list[int]]:
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), [len(p) for p in parts]


def _anchors(buckets: int):
    """Each block's distinct anchors."""

    def send(table: pa.Table) -> pa.Table:
        codes, docs = [], []
        for doc, words, _ in _texts(table):
            runs = sequence_codes(words, ANCHOR)
            codes.append(runs[np.isin(np.arange(len(runs)) % PERIOD, COVER)])
            docs.append(doc)
        return _send(table["block"][0].as_py(), buckets, _distinct(codes, docs)[0], None)

    return send


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket, the codes that several documents hold, returned to each block that sent them."""
    codes, sizes = _joined(table["codes"], np.uint64)
    firsts, _ = _joined(table["firsts"], np.int64)
    blocks = np.repeat(table["block"].to_numpy(), sizes)
    order = np.argsort(codes)
    codes, blocks = codes[order], blocks[order]
    plain = codes & ~_MANY
    heads = np.flatnonzero(np.diff(plain, prepend=~plain[:1]))
    counts = np.diff(np.append(heads, len(codes)))
    several = (counts > 1) | (np.maximum.reduceat(codes, heads) & _MANY).astype(bool)
    keep = np.repeat(several, counts)
    if len(firsts):
        firsts = np.repeat(np.minimum.reduceat(firsts[order], heads), counts)[keep]
    return _sent(blocks[keep], plain[keep], firsts if len(firsts) else None)


def _held(codes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code is in the sorted known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(codes), int), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at, known[at] == codes


def _covered(starts: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of n positions lie from ``before`` places before a start to ``after`` places behind it."""
    edges = np.zeros(n + 1, int)
    np.add.at(edges, np.clip(starts - before, 0, n), 1)
    np.add.at(edges, np.clip(starts + after + 1, 0, n), -1)
    return np.cumsum(edges[:-1]) > 0


def _windows(buckets: int):
    """Each block's distinct windows around shared anchors, with the smallest document that holds them."""

    def send(texts: pa.Table, shared: pa.Table) -> pa.Table:
        if not texts.num_rows or not shared.num_rows:
            return _sent(np.zeros(0, np.int64), np.zeros(0, np.uint64), None)
        known = np.sort(_joined(shared["codes"], np.uint64)[0])
        codes, docs = [], []
        for doc, words, _ in _texts(texts):
            runs = sequence_codes(words, ANCHOR) & ~_MANY
            at = np.flatnonzero(np.isin(np.arange(len(runs)) % PERIOD, COVER))
            at = at[_held(runs[at], known)[1]]
            if len(at) and len(words) >= WINDOW:
                full = sequence_codes(words, WINDOW)
                codes.append(full[_covered(at, PERIOD - 1, 0, len(full))])
                docs.append(doc)
        return _send(texts["block"][0].as_py(), buckets, *_distinct(codes, docs))

    return send


def _cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
    """The block's documents without the words of windows that a smaller document holds."""
    known, _ = _joined(repeats["codes"], np.uint64)
    firsts, _ = _joined(repeats["firsts"], np.int64)
    order = np.argsort(known)
    known, firsts = known[order], firsts[order]
    totals, removed, kept = [], [], []
    for doc, codes, text in _texts(texts):
        words = text.split()
        at, there = _held(sequence_codes(codes, WINDOW) & ~_MANY, known)
        starts = np.flatnonzero(there)
        starts = starts[firsts[at[starts]] < doc]
        totals.append(len(words))
        if len(starts):
            stay = np.flatnonzero(~_covered(starts, 0, WINDOW - 1, len(words)))
            removed.append(len(words) - len(stay))
            words = [words[k] for k in stay]
        else:
            removed.append(0)
        kept.append(b" ".join(words))
    return pa.table({"id": texts["id"].cast(pa.int64()), "n_words": pa.array(totals, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = 4 << 20, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Cut each passage of ``WINDOW`` words or more from all documents but the first that holds it.

    A word goes when a window over it also starts in a document with a smaller
    id; windows are judged on the texts as given. Returns one row per input
    row: the id, ``n_words``, ``n_removed`` and ``kept_text``, the words left,
    joined by single spaces.

    Null and empty texts have no words and give an empty text. Rows without an
    id rank behind all others. Rows with the same id count as one document:
    they cut nothing from each other. Only the two named columns are read.
    Windows are compared by 63-bit codes. A task works on ``block_bytes`` of
    text, or compares the codes from ``bucket_bytes`` of text, which take up to
    three times as much memory; each block sends one row to each bucket.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = (max(1, math.ceil(total / size)) for size in (block_bytes, bucket_bytes))
    dealt = slim.select("id", F.coalesce("id", F.lit(_LAST_ID)).alias("doc"), "text",
                        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    anchors = dealt.groupBy("block").applyInArrow(_anchors(buckets), _SENT)
    shared = anchors.groupBy("bucket").applyInArrow(_shared, _SENT)
    windows = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_windows(buckets), _SENT)
    repeats = windows.groupBy("bucket").applyInArrow(_shared, _SENT)
    cut = dealt.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(
        _cut, "id long, n_words long, n_removed long, kept binary")
    return cut.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
