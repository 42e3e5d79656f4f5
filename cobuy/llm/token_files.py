"""Token ids of documents in compact binary files, written and read by Spark.

Documents are dealt into files by ascending id. A file holds segments, each
followed by a line feed, and ends with the number of its tokens. A segment is
laid out as follows, all numbers little-endian:

* a header (``HEADER``);
* one row per document: id, whether it has one, and its number of tokens;
* the frequency table that all blocks of the segment share: token ids and
  their shares of ``2**SHARE_BITS``, deflated;
* one row per block: tokens, coded words, and the checksum of its token ids;
* per checkpoint the decoder's states and its place in the coded words;
* the coded words of each block.

A block is coded by a range asymmetric numeral system with ``LANES`` interleaved
states. Blocks don't depend on each other, and decoding may start at any
checkpoint, so the reader decodes all checkpoints of a segment side by side.
"""

import json
import re
import zlib
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cobuy.llm.batches import pieces
from cobuy.operators.joins import maybe_broadcast

LANES = 32
CHECKPOINT_ROWS = 1024
BLOCK_ROWS = 4 * CHECKPOINT_ROWS
# A segment is closed once it has this many tokens; documents are never split over segments.
SEGMENT_TOKENS = 4_000_000
SHARE_BITS = 20

HEADER = np.dtype([("magic", "S4"), ("table", "<u4"), ("documents", "<u8"), ("tokens", "<u8"), ("words", "<u8")])
DOCUMENT = np.dtype([("id", "<i8"), ("known", "u1"), ("tokens", "<u8")])
BLOCK = np.dtype([("tokens", "<u4"), ("words", "<u4"), ("crc32", "<u4")])
CHECKPOINT = np.dtype([("states", "<u8", LANES), ("word", "<u4")])
# Closes a file: its place in the order of files and its number of tokens, big-endian.
ENDING = np.dtype([("file", ">u8"), ("tokens", ">u8")])

_MAGIC = b"TOK1"
_LOW = np.uint64(1 << 31)
_BITS, _WORD = np.uint64(SHARE_BITS), np.uint64(32)

# Words whose tokens a Python process remembers.
MEMORY = 800_000
# A byte-level tokenizer begins a new piece at a space before anything but white space.
_CUT = re.compile(r" (?=\S)")


class WordTokens:
    """Token ids of texts as little-endian 32-bit numbers; repeated words are encoded once.

    Only tokenizers that surely begin a piece at each ``_CUT`` work word by
    word; others get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        told = json.loads(definition)
        before = told.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not told.get("normalizer")
                        and not any(" " in t["content"] or t["lstrip"] for t in told.get("added_tokens", ())))
        self.spaced = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.spaced[[k for t, k in self.tokenizer.get_vocab().items() if t.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, several in one text: each begins at a token that begins with a space."""
        plain = [w for w in words if " " not in w]
        odd = [w for w in words if " " in w]
        self.known.update(zip(odd, self._encode([" " + w for w in odd])))
        for start in range(0, len(plain), 10_000):
            some = plain[start : start + 10_000]
            data = b"".join(self._encode([" " + " ".join(some[k : k + 20]) for k in range(0, len(some), 20)]))
            begins = np.flatnonzero(self.spaced[np.frombuffer(data, "<u4")]) * 4
            ends = np.append(begins[1:], len(data)).tolist()
            self.known.update(zip(some, (data[a:b] for a, b in zip(begins.tolist(), ends, strict=True)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        if len(self.known) > MEMORY:
            self.known.clear()
        words = [_CUT.split(text) for text in texts]
        found = [list(map(self.known.get, some)) for some in words]
        gaps = [[k for k, data in enumerate(some) if data is None] for some in found]
        new = {some[k] for some, missing in zip(words, gaps) for k in missing}
        if new:
            self._learn(list(new))
        for some, into, missing in zip(words, found, gaps):
            for k in missing:
                into[k] = self.known[some[k]]
        # No space comes before a text's first word.
        for into, data in zip(found, self._encode([some[0] for some in words])):
            into[0] = data
        return list(map(b"".join, found))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordTokens:
    """One for all tasks of a Python process, so that later ones know the words of earlier ones."""
    return WordTokens(definition)


def shares(counts: np.ndarray) -> np.ndarray:
    """Shares of ``2**SHARE_BITS`` near the counts' proportions, at least one each."""
    spare = (1 << SHARE_BITS) - len(counts)
    total = int(counts.sum())
    out = np.array([1 + int(n) * spare // total for n in counts], np.uint64)
    out[np.argmax(counts)] += np.uint64((1 << SHARE_BITS) - int(out.sum()))
    return out


def _starts(share: np.ndarray) -> np.ndarray:
    return np.cumsum(share) - share


def encode_segment(documents: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment of the documents (``DOCUMENT`` rows) whose token ids follow each other in ``ids``."""
    counts = np.bincount(ids)
    tokens = np.flatnonzero(counts)
    share = shares(counts[tokens])
    sign_of = np.zeros(len(counts), np.int32)
    sign_of[tokens] = np.arange(len(tokens))
    size = BLOCK_ROWS * LANES
    blocks = -(-len(ids) // size)
    rows = min(BLOCK_ROWS, -(-len(ids) // LANES))
    rows = -(-rows // CHECKPOINT_ROWS) * CHECKPOINT_ROWS
    # The gap after the last token is filled with a sign that has all shares: coding it changes nothing.
    share_pad = np.append(share, np.uint64(1 << SHARE_BITS))
    start_pad = np.append(_starts(share), np.uint64(0))
    signs = np.full(blocks * size if blocks > 1 else rows * LANES, len(tokens), np.int32)
    signs[: len(ids)] = sign_of[ids]
    signs = signs.reshape(blocks, rows, LANES)

    state = np.full((blocks, LANES), _LOW)
    words = np.zeros((blocks, rows, LANES), np.uint32)
    given = np.zeros((blocks, rows, LANES), bool)
    points = np.zeros((blocks, rows // CHECKPOINT_ROWS), CHECKPOINT)
    for row in range(rows - 1, -1, -1):
        sign = signs[:, row]
        part = share_pad[sign]
        full = (state >> np.uint64(63 - SHARE_BITS)) >= part
        given[:, row] = full
        words[:, row] = state
        state = np.where(full, state >> _WORD, state)
        times, left = np.divmod(state, part)
        state = (times << _BITS) + left + start_pad[sign]
        if row % CHECKPOINT_ROWS == 0:
            points["states"][:, row // CHECKPOINT_ROWS] = state
    ends = np.cumsum(given.sum(axis=2), axis=1)
    points["word"][:, 1:] = ends[:, CHECKPOINT_ROWS - 1 : -1 : CHECKPOINT_ROWS]
    index = np.zeros(blocks, BLOCK)
    index["tokens"] = np.minimum(size, len(ids) - size * np.arange(blocks))
    index["words"] = ends[:, -1]
    index["crc32"] = [zlib.crc32(ids[k * size : (k + 1) * size].tobytes()) for k in range(blocks)]
    coded = words[given]
    table = zlib.compress(np.diff(tokens, prepend=0).astype("<u4").tobytes() + share.astype("<u4").tobytes())
    header = np.array((_MAGIC, len(table), len(documents), len(ids), len(coded)), HEADER)
    return b"".join([header.tobytes(), documents.tobytes(), table, index.tobytes(), points.tobytes(), coded.tobytes()])


def decode_segment(data: memoryview) -> tuple[np.ndarray, np.ndarray, int]:
    """The documents and token ids of the segment that ``data`` begins with, and the segment's length in bytes."""
    place = 0

    def take(kind, count: int) -> np.ndarray:
        nonlocal place
        out = np.frombuffer(data, kind, count, place)
        place += out.nbytes
        return out

    (header,) = take(HEADER, 1)
    if header["magic"] != _MAGIC:
        raise ValueError("not a segment of a token file")
    count = int(header["tokens"])
    documents = take(DOCUMENT, int(header["documents"]))
    table = np.frombuffer(zlib.decompress(take("u1", int(header["table"]))), "<u4").reshape(2, -1)
    tokens, share = np.cumsum(table[0], dtype=np.uint32), table[1].astype(np.uint64)
    index = take(BLOCK, -(-count // (BLOCK_ROWS * LANES)))
    per_block = min(BLOCK_ROWS // CHECKPOINT_ROWS, -(-count // (CHECKPOINT_ROWS * LANES)))
    points = take(CHECKPOINT, len(index) * per_block)
    coded = np.append(take("<u4", int(header["words"])), np.zeros(LANES, np.uint32)).astype(np.uint64)

    sign_of = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))
    start, mask = _starts(share), np.uint64((1 << SHARE_BITS) - 1)
    state = points["states"].copy()
    sizes = index["words"].astype(np.int64)
    word = points["word"].astype(np.int64) + np.repeat(np.cumsum(sizes) - sizes, per_block)
    # Tokens from each checkpoint on; only the last block has fewer than its rows can hold.
    left = np.clip(count - CHECKPOINT_ROWS * LANES * np.arange(len(points)), 0, CHECKPOINT_ROWS * LANES)
    signs = np.zeros((len(points), CHECKPOINT_ROWS, LANES), np.uint32)
    lane = np.arange(LANES)
    for row in range(CHECKPOINT_ROWS):
        slot = state & mask
        sign = sign_of[slot]
        signs[:, row] = sign
        after = share[sign] * (state >> _BITS) + slot - start[sign]
        if left[-1] < (row + 1) * LANES:  # the end of the segment
            after = np.where(row * LANES + lane < left[:, None], after, state)
        short = after < _LOW
        read = np.cumsum(short, axis=1)
        state = np.where(short, (after << _WORD) | coded[np.minimum(word[:, None] + read - 1, len(coded) - 1)], after)
        word += read[:, -1]
    ids = tokens[signs.reshape(-1)[:count]]
    size = BLOCK_ROWS * LANES
    for k, crc in enumerate(index["crc32"]):
        if zlib.crc32(ids[k * size : (k + 1) * size].tobytes()) != crc:
            raise ValueError(f"block {k} of a token file is damaged")
    return documents, ids, place


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text with the tokenizer file ``tokenizer`` and write the token ids under ``path``.

    Documents follow each other by ascending id, those without an id first and
    rows that repeat an id in the order of their texts' hashes; each ends with ``end_id``. Null and
    empty texts have that token alone. No other special tokens are added.
    Only the two named columns are read. Fails if ``path`` exists.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, size = _encoder(definition.value), 0, 0
        ids, rows = [], []

        def segment() -> pa.RecordBatch:
            coded = encode_segment(np.array(rows, DOCUMENT), np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([coded], pa.binary())], ["value"])

        for batch in pieces(batches):
            found = encoder.encode([t or "" for t in batch["text"].to_pylist()])
            for name, data in zip(batch["id"].to_pylist(), found):
                ids += data, end
                rows.append((name or 0, name is not None, len(data) // 4 + 1))
                size += rows[-1][2]
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    total, size, ids, rows = total + size, 0, [], []
        if rows:
            yield segment()
        if total + size:
            last = np.array((TaskContext.get().partitionId(), total + size), ENDING)
            yield pa.RecordBatch.from_arrays([pa.array([last.tobytes()], pa.binary())], ["value"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id"), F.xxhash64("text")]
    files = max(rows.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    # Text files take any bytes, on any file system that Spark writes to.
    ordered.mapInArrow(segments, "value binary").select(F.col("value").cast("string")).write.text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start in zip(batch["content"], batch["start"].to_pylist()):
            data = memoryview(content.as_buffer())[: -ENDING.itemsize - 1]
            while len(data):
                documents, ids, length = decode_segment(data)
                data = data[length + 1 :]
                ends = np.cumsum(documents["tokens"]).astype(np.int64)
                offsets = np.append(0, 4 * ends).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(documents), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents["id"].astype(np.int64), mask=documents["known"] == 0),
                     pa.array(start + np.append(0, ends[:-1])), tokens], names=["id", "start", "ids"])
                start += len(ids)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document in the files: its token ids as little-endian 32-bit numbers.

    ``start`` counts the tokens of all documents before it, over all files.
    Damaged blocks raise an error.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")

    def number(place: int):
        return F.conv(F.hex(F.substring("content", place - 1, 8)), 16, 10).cast("long")

    # One row per file; where it starts follows from the sizes of the files before it.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", number(-16).alias("file"), number(-8).alias("tokens")).select(
        "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    placed = files.select("path", "content").join(maybe_broadcast(starts), "path").select("content", "start")
    return placed.mapInArrow(_documents, "id long, start long, ids binary").withColumnRenamed("id", id_col)
