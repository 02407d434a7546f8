"""Words, lines and their hashes for many texts at once, as numpy arrays.

Python tasks receive texts as Arrow columns. The helpers here read the UTF-8
bytes of a column in place and find words and hash them with whole-array
operations, so no Python object is made per word. A word is a run of bytes
other than space, tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes, so that memory follows
# the longest text and not the size of an Arrow batch.
RUN_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

# Multiplier of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, kept between calls for ordinary sizes."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(n - 1, 1).bit_length()
        have = np.ones(size, dtype=np.uint64)
        have[1:] = np.uint64(base)
        np.multiply.accumulate(have, out=have)
        if size <= 4 * RUN_BYTES:
            _POWERS[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextRun:
    """Some consecutive texts of a column: their bytes and word positions.

    ``first`` is the row of the first text in the column, ``bounds`` the byte
    offsets of the texts (one more than there are texts), ``word_start`` and
    ``word_end`` the byte offsets of all words, and ``word_bounds`` the number
    of words before each text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        # A text boundary always splits words: look at edges inside each text only.
        solid = ~_IS_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        before = np.concatenate(([False], solid))
        after = np.concatenate((solid, [False]))
        self.word_start = np.flatnonzero(after & (~before | edge))
        self.word_end = np.flatnonzero(before & (~after | edge))
        self.word_bounds = np.searchsorted(self.word_start, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of the byte ranges ``start`` to ``end``; ``lower`` folds A-Z first."""
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[self.data]
        codes *= _powers(_BASE, len(codes))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)))
        scale = _powers(_INVERSE, len(codes) + 1)
        return mix((total[end] - total[start]) * scale[start] + (end - start).astype(np.uint64))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end, lower)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def text_runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """Split a string column into runs of texts; a null text counts as an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + run_bytes, side="right")) - 1)
        j = min(j, n)
        yield TextRun(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def triples(words: np.ndarray) -> np.ndarray:
    """Order-dependent hash of each three consecutive word hashes."""
    return mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in ascending order, a position of each, and each value's number among them."""
    order = np.argsort(values)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    number = np.empty(len(values), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return values[new], order[new], number
