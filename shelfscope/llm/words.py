"""Words of a whole batch of texts as 64-bit hashes, computed with array operations.

A word is a run of letters, digits and non-ASCII letters, compared in lower
case; ideographs and Hangul syllables are words of one character. The hash of a
word is a polynomial in its bytes, taken from prefix sums, so a batch of texts
costs a fixed number of passes over its bytes and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts; text ``i`` has words ``first[i]:first[i + 1]``.

    ``start`` and ``end`` are byte positions in ``data``, the lower-cased texts,
    of which text ``i`` begins at ``offsets[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def beginnings(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word, as if they were a word; 0 for shorter words."""
        long = np.flatnonzero(self.end - self.start >= size)
        out = np.zeros(len(self.start), np.uint64)
        start = self.start[long]
        out[long] = mix((self.sums[start + size] - self.sums[start]) * _POWERS[1][start])
        return out

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without nulls, and the limits of its values."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, limits, data = column.buffers()
    if limits is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    limits = np.frombuffer(limits, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[limits[0] : limits[-1]], limits - limits[0]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, most: int = 4096) -> Iterator[pa.Array]:
    """Consecutive slices of a text column (nulls as empty texts) of about ``block_bytes`` each."""
    column = column.fill_null("")
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
    at = 0
    while at < len(column):
        total = np.cumsum(sizes[at : at + most], dtype=np.int64)
        n = max(1, int(np.searchsorted(total, block_bytes, side="right")))
        yield column.slice(at, n)
        at += n


def split_words(texts: pa.Array) -> Words:
    """All words of a slice of texts (see ``blocks``)."""
    # A blank after each text keeps its last word apart from the next text.
    spaced = pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    data, offsets = byte_view(spaced)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, offsets, data, np.zeros(1, np.uint64))
    inside = _WORD_BYTE[data]
    top = int(data.max())
    if top >= 0xC2:  # Latin-1 signs such as quotes and inverted marks
        at = np.flatnonzero(data == 0xC2)
        inside[at] = inside[np.minimum(at + 1, n - 1)] = False
    single = None
    if top >= 0xE2:  # general punctuation, then scripts written without blanks
        at = np.flatnonzero(data[:-1] == 0xE2)
        at = at[data[at + 1] == 0x80]
        inside[at] = inside[at + 1] = inside[np.minimum(at + 2, n - 1)] = False
        at = np.flatnonzero((data == 0xE3) & (np.append(data[1:], 0) == 0x80))
        inside[at] = inside[np.minimum(at + 1, n - 1)] = inside[np.minimum(at + 2, n - 1)] = False
        single = (data >= 0xE3) & (data <= 0xED) & inside
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if single is not None and single.any():
        begins |= single
        after = np.flatnonzero(single) + 3
        after = after[after < n]
        begins[after] |= inside[after]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(_POWERS[0]) < n + 1:
        _POWERS[:] = _powers(max(n + 1, BLOCK_BYTES * 5 // 4))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[0][:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _POWERS[1][start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, offsets, data, sums)


def hash_words(words: list[str]) -> np.ndarray:
    """Hash of each string that is one word, as ``split_words`` has it."""
    return split_words(pa.array(words, pa.string())).hashes


class Lookup:
    """Index of each hash in a small vocabulary, or -1; most misses cost one read of a bitmap."""

    def __init__(self, vocabulary: np.ndarray):
        """``vocabulary``: distinct hashes; their indexes are their places in it."""
        self.order = np.argsort(vocabulary)
        self.sorted = vocabulary[self.order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[vocabulary >> np.uint64(44)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1, np.int64)
        if len(self.sorted):
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            near = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self.sorted) - 1)
            same = self.sorted[near] == hashes[at]
            found[at[same]] = self.order[near[same]]
        return found
