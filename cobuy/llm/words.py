"""Words and word sequences of UTF-8 texts as 64-bit codes, in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return: what ``bytes.split()`` returns. Codes depend on
the words' bytes alone, so every task of every run gives a word the same code.
"""

import numpy as np

_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True

_draw = np.random.default_rng(20260101).integers
_BYTE = _draw(1, 2**64, 256, np.uint64)
_STEP = _draw(1, 2**64, 64, np.uint64) | np.uint64(1)

# Texts are coded in pieces of about this many bytes, cut between words.
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * PIECE), _powers(_INVERSE, 2 * PIECE)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread codes evenly over all 64-bit values, one to one."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _piece_codes(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece, np.uint8)
    gap = _GAP[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _UP, _DOWN
    if len(data) > len(up):  # a single word longer than a piece
        up, down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_codes(text: bytes) -> np.ndarray:
    """The code of each word of the text, in order."""
    if len(text) <= PIECE:
        return _piece_codes(text)
    codes, start = [], 0
    while start < len(text):
        end = min(start + PIECE, len(text))
        while end < len(text) and not _GAP[text[end]]:
            end += 1
        codes.append(_piece_codes(text[start:end]))
        start = end
    return np.concatenate(codes)


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """The code of each run of ``length`` consecutive words, by first word."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out += codes[k : k + n] * _STEP[k]
    return mixed(out)
