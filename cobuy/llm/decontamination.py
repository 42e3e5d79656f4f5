"""Finding and cutting benchmark passages with a generalised suffix automaton.

The automaton holds every word sequence of the benchmark's items. A document's
words are streamed through it while it tracks the longest sequence that ends at
each word. Words that no item has reset it, so only runs of known words that
are long enough to matter are streamed.
"""

from array import array
from bisect import bisect_left
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.batches import pieces
from cobuy.sources.workspace import work_root

WINDOW = 10
# Items are put into automata of about this many words; each further automaton is another pass over the documents.
AUTOMATON_WORDS = 2_000_000

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))


def folded(text: bytes | None) -> bytes:
    """The text with A-Z as a-z and a space for every byte that is in no word; lengths stay."""
    return (text or b"").translate(_FOLD)


class _Growing:
    """A suffix automaton that takes words one by one.

    Most states are followed by a single word, kept in ``code`` and ``to``; ``more`` has the further ones.
    """

    def __init__(self) -> None:
        self.code, self.to = array("i", [-1]), array("i", [-1])
        self.link, self.length = array("i", [-1]), array("i", [0])
        self.more: dict[int, dict[int, int]] = {}

    def follow(self, state: int, code: int) -> int:
        """The state behind ``state`` and one more word, -1 if no item has that sequence."""
        if self.code[state] == code:
            return self.to[state]
        more = self.more.get(state)
        return more.get(code, -1) if more else -1

    def _connect(self, state: int, code: int, to: int) -> None:
        if self.code[state] in (-1, code):
            self.code[state], self.to[state] = code, to
        else:
            self.more.setdefault(state, {})[code] = to

    def _state(self, length: int, like: int | None = None) -> int:
        """A new state, followed by the same words as ``like``."""
        new = len(self.link)
        self.code.append(-1 if like is None else self.code[like])
        self.to.append(-1 if like is None else self.to[like])
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        if like in self.more:
            self.more[new] = dict(self.more[like])
        return new

    def _split(self, state: int, code: int) -> int:
        """The state of the sequence ``state`` + ``code`` as its own longest sequence."""
        target = self.follow(state, code)
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, like=target)
        self.link[target] = copy
        while state >= 0 and self.follow(state, code) == target:
            self._connect(state, code, copy)
            state = self.link[state]
        return copy

    def extend(self, last: int, code: int) -> int:
        """Add the sequence of state ``last`` and one more word; returns its state."""
        if self.follow(last, code) >= 0:
            return self._split(last, code)
        new = self._state(self.length[last] + 1)
        while last >= 0 and self.follow(last, code) < 0:
            self._connect(last, code, new)
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new


def _flat(values: np.ndarray) -> array:
    return array("i", values.astype("i").tobytes())


class ItemAutomaton:
    """Suffix automaton of all items in flat arrays, about 50 bytes for each word of the items.

    Windows are numbered by the state they end in, then by length. Window w ends in state s if
    ``first[s] <= w < first[s + 1]``, has ``sizes[w]`` words and is in the items
    ``owners[owned[w] : owned[w + 1]]``.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]]):
        self.words: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        coded = [array("i", [self.words.setdefault(w, len(self.words)) for w in words]) for _, words in items]
        grown = _Growing()
        for codes in coded:
            last = 0
            for code in codes:
                last = grown.extend(last, code)
        self.code, self.to, self.link, self.length = grown.code, grown.to, grown.link, grown.length
        self._pack_branches(grown)
        self._pack_windows(grown, coded)

    def _pack_branches(self, grown: _Growing) -> None:
        """Further words of state s lie sorted in ``more`` from ``branch[s]`` to ``branch[s + 1]``; ``starts`` has the first state's."""
        self.starts = array("i", [grown.follow(0, code) for code in range(len(self.words))])
        pairs = [(state << 32 | code, to) for state, more in grown.more.items() if state for code, to in more.items()]
        keys, targets = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.more, self.more_to = _flat(keys[order] & 0xFFFFFFFF), _flat(targets[order])
        self.branch = _flat(np.searchsorted(keys[order] >> 32, np.arange(len(self.link) + 1)))

    def _pack_windows(self, grown: _Growing, coded: list[array]) -> None:
        ends, sizes, owners = array("i"), array("i"), array("i")
        for owner, codes in enumerate(coded):
            size, state = min(WINDOW, len(codes)), 0
            for place, code in enumerate(codes, 1):
                state = grown.follow(state, code)
                if place >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    ends.append(state)
                    sizes.append(size)
                    owners.append(owner)
        rows = np.array([ends, sizes, owners], np.int32)
        rows = rows[:, np.lexsort(rows[::-1])]
        rows = rows[:, (np.diff(rows, prepend=-1) != 0).any(axis=0)]
        heads = np.flatnonzero((np.diff(rows[:2], prepend=-1) != 0).any(axis=0))
        self.sizes, self.owners = _flat(rows[1, heads]), _flat(rows[2])
        self.owned = _flat(np.append(heads, rows.shape[1]))
        states = np.arange(len(self.link) + 1)
        first = np.searchsorted(rows[0, heads], states)
        self.first = _flat(first)
        self.shortest = min(self.sizes, default=1)
        # The nearest state with windows among a state and its suffixes, 0 if there is none.
        marked = np.where(np.diff(first) > 0, states[:-1], np.maximum(np.frombuffer(self.link, np.int32), 0))
        while (further := marked[marked]).tobytes() != marked.tobytes():
            marked = further
        self.marked = _flat(marked)

    def _follow(self, state: int, code: int) -> int:
        """The state behind ``state`` and one more word, -1 if no item has that sequence."""
        if self.code[state] == code:
            return self.to[state]
        low, high = self.branch[state], self.branch[state + 1]
        if low < high:
            at = bisect_left(self.more, code, low, high)
            if at < high and self.more[at] == code:
                return self.more_to[at]
        return -1

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items of those windows."""
        hit, windows = np.zeros(len(words), bool), set()
        codes = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= self.shortest:
                self._stream(codes[start:end].tolist(), int(start), hit, windows)
        owners = {owner for w in windows for owner in self.owners[self.owned[w] : self.owned[w + 1]]}
        return hit, {self.names[owner] for owner in owners} - {None}

    def _stream(self, codes: list[int], start: int, hit: np.ndarray, windows: set[int]) -> None:
        state = matched = 0
        for place, code in enumerate(codes, start + 1):
            while state and (after := self._follow(state, code)) < 0:
                state = self.link[state]
                matched = self.length[state]
            # The start is followed by every known word.
            state = after if state else self.starts[code]
            matched += 1
            at = self.marked[state] if matched >= self.shortest else 0
            while at:
                for window in range(self.first[at], self.first[at + 1]):
                    size = self.sizes[window]
                    if size <= matched:
                        hit[place - size : place] = True
                        windows.add(window)
                at = self.marked[self.link[at]]


def _without(text: bytes, hit: np.ndarray) -> bytes:
    """The text without the hit words and what follows them up to the next word."""
    word = np.frombuffer(folded(text), np.uint8) != 32
    starts = np.flatnonzero(np.diff(word, prepend=False) & word)
    ends = np.append(starts[1:], len(text))
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    out, last = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        out.append(text[last : starts[first]])
        last = ends[after - 1]
    return b"".join([*out, text[last:]])


def _match(shared, last: bool):
    """Add one automaton's hits to each row; the last pass also counts them and cuts the texts."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in pieces(batches):
            counts, hits, items, texts = [], [], [], []
            for text, bits, names in zip(*(batch[c].to_pylist() for c in ("text", "hit", "items"))):
                words = folded(text).split()
                hit, found = automaton.hits(words)
                if bits:
                    hit |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(words)).astype(bool)
                items.append(sorted(found.union(names or ())))
                if last:
                    counts.append((len(words), int(hit.sum())))
                    texts.append(_without(text, hit) if hit.any() else text)
                else:
                    hits.append(np.packbits(hit).tobytes())
            named = pa.array(items, pa.list_(pa.string()))
            if last:
                totals = [pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch["doc"], *totals, named, pa.array(texts, pa.binary())],
                                                 names=["doc", "n_words", "n_hit", "items", "clean"])
            else:
                yield pa.RecordBatch.from_arrays([batch["doc"], batch["text"], pa.array(hits, pa.binary()), named],
                                                 names=["doc", "text", "hit", "items"])

    return match


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find benchmark passages in documents.

    A passage is ``WINDOW`` consecutive words of an item, or all words of a
    shorter item. Words are runs of digits, letters and non-ASCII characters,
    A-Z taken as a-z. Returns, for every row, (doc, n_words, n_hit, items,
    clean_text): ``doc`` holds the columns named in ``carry``, ``n_hit`` counts
    the words within passages, ``items`` lists the passages' items in text
    order, and ``clean_text`` is the text without those words.

    Null texts have no words and stay null. Items without words match nothing;
    items with equal texts are all listed. Passages of items with a null id are
    found and cut as well, but there is no name to list. An empty benchmark leaves every
    document clean.
    """
    spark = docs.sparkSession
    work_root(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("name"),
                             F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // (4 * AUTOMATON_WORDS) + 1
    found = docs.select(F.struct(*carry).alias("doc"), F.col(text_col).cast("binary").alias("text"),
                        F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    state = found.schema
    result = f"doc {state['doc'].dataType.simpleString()}, n_words long, n_hit long, items array<string>, clean binary"
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).collect()
        automaton = ItemAutomaton([(r["name"], folded(r["text"]).split()) for r in part])
        last = k == passes - 1
        found = found.mapInArrow(_match(spark.sparkContext.broadcast(automaton), last), result if last else state)
        if not last:
            found = found.checkpoint()
    return found.select("doc", "n_words", "n_hit", "items", F.col("clean").cast("string").alias("clean_text"))
