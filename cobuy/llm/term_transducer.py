"""A minimal acyclic transducer: maps each word of a sorted vocabulary to its ordinal, and looks up many words at once."""

from itertools import groupby
from typing import Iterable

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FREE = np.int64(-1)


class TermTransducer:
    """Built from distinct words in ascending byte order.

    Words share their equal beginnings and endings. Each arc puts out how many
    words come before those that pass through it, so the outputs along a
    word's path add up to its ordinal. Arcs lie in one flat hash table, keyed
    by state and byte, which numpy probes for many words side by side.
    """

    def __init__(self, words: Iterable[bytes]):
        known: dict[tuple, int] = {}
        arcs: list[tuple] = []  # per state: whether a word ends here, then (byte, target) pairs
        below: list[int] = []  # words that end in or after the state

        def close(node: list) -> int:
            """The state equal to ``node``, whose last target may still be open."""
            if node[1:] and isinstance(node[-1][1], list):
                node[-1] = (node[-1][0], close(node[-1][1]))
            key = tuple(node)
            if key not in known:
                known[key] = len(arcs)
                arcs.append(key)
                below.append(key[0] + sum(below[target] for _, target in key[1:]))
            return known[key]

        root: list = [0]
        path, last = [root], b""
        for word, _ in groupby(words):
            same = 0
            while same < min(len(last), len(word)) and last[same] == word[same]:
                same += 1
            if same < len(last):
                # What the last word has of its own is complete, from its end backwards.
                for depth in range(len(last) - 1, same - 1, -1):
                    path[depth][-1] = (last[depth], close(path[depth + 1]))
            del path[same + 1 :]
            for byte in word[same:]:
                node: list = [0]
                path[-1].append((byte, node))
                path.append(node)
            path[-1][0] = 1
            last = word
        for depth in range(len(last) - 1, -1, -1):
            path[depth][-1] = (last[depth], close(path[depth + 1]))
        self.root = close(root)
        self.size = below[self.root]
        self.final = np.array([state[0] for state in arcs], bool)
        keys, targets, outputs = [], [], []
        for number, (final, *outgoing) in enumerate(arcs):
            before = final
            for byte, target in outgoing:
                keys.append(number << 8 | byte)
                targets.append(target)
                outputs.append(before)
                before += below[target]
        self._place(np.array(keys, np.int64), np.array(targets, np.int64), np.array(outputs, np.int64))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> self.shift).astype(np.int64)

    def _place(self, keys: np.ndarray, targets: np.ndarray, outputs: np.ndarray) -> None:
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, _FREE)
        rank = np.zeros(1 << bits, np.int64)
        waiting, slot = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            free = self.keys[slot] == _FREE
            self.keys[slot[free]] = keys[waiting[free]]  # of several arcs for one slot, the last stays
            there = self.keys[slot] == keys[waiting]
            rank[slot[there]] = waiting[there]
            waiting, slot = waiting[~there], (slot[~there] + 1) & ((1 << bits) - 1)
        self.targets = (targets if len(keys) else np.zeros(1, np.int64))[rank].astype(np.int32)
        self.outputs = (outputs if len(keys) else np.zeros(1, np.int64))[rank]

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each word ``data[start:end]``, none of them empty; -1 for words not in the vocabulary."""
        found = np.full(len(starts), -1)
        word, place, last = np.arange(len(starts)), starts, ends
        state, total = np.full(len(starts), self.root), np.zeros(len(starts), np.int64)
        while len(word):
            key = state << 8 | data[place]
            slot = self._slot(key)
            probed = self.keys[slot]
            astray = np.flatnonzero((probed != key) & (probed != _FREE))
            while len(astray):
                slot[astray] = (slot[astray] + 1) & (len(self.keys) - 1)
                probed[astray] = self.keys[slot[astray]]
                astray = astray[(probed[astray] != key[astray]) & (probed[astray] != _FREE)]
            on = np.flatnonzero(probed == key)
            slot = slot[on]
            word, place, last = word[on], place[on] + 1, last[on]
            state, total = self.targets[slot].astype(np.int64), total[on] + self.outputs[slot]
            ended = place == last
            done = ended & self.final[state]
            found[word[done]] = total[done]
            on = np.flatnonzero(~ended)
            word, place, last, state, total = word[on], place[on], last[on], state[on], total[on]
        return found
