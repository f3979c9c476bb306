"""Words and character n-grams of many texts at once, hashed with numpy.

Arrow hands a batch of texts to Python as one buffer of UTF-8 bytes and the
places where texts begin.  Hashing whole buffers takes a fixed number of numpy
passes per byte and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Texts are taken in groups of about this many bytes, which bounds the working arrays.
GROUP_BYTES = 400_000
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_ODD = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@cache
def _tables(fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: a random value (0 for space), that of the lower-case letter for A-Z if ``fold_case``; and whether it is space."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if fold_case:
        values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    values[space] = 0
    return values, space


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up = np.full(size, _ODD, np.uint64)
    down = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_groups(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts into groups: ``(first row, bytes, offsets)``, offsets counting from the group's first byte.

    Null is the empty text.  A text is never cut; one longer than a group is a group.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and per text the index of its first word (one more entry at the end).

    Words are runs of bytes other than white space, lower-cased in A-Z unless ``fold_case`` is false.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values, space = _tables(fold_case)
    blank = space[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, blank[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, blank[1:]
    ends_at = offsets[1:][offsets[1:] > 0]
    after[ends_at - 1] = True
    starts = np.flatnonzero(~blank & before)
    ends = np.flatnonzero(~blank & after)
    size = 1 << max(19, int(len(data)).bit_length())
    up, down = _powers(size)
    running = np.cumsum(values[data] * up[:len(data)], dtype=np.uint64)
    upto = np.where(starts > 0, running[starts - 1], np.uint64(0))
    hashes = mixed((running[ends] - upto) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the pieces ``data[start:end]``, every byte counting, white space too."""
    up, down = _powers(1 << max(19, int(len(data)).bit_length()))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)])
    return mixed((running[ends] - running[starts]) * down[starts])


def ngram_buckets(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket of the ``size`` bytes from each position on; white space counts as one kind of byte."""
    _, space = _tables()
    plain = np.where(space[data], np.uint8(32), data).astype(np.uint32)
    count = len(plain) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint32)
    h = np.full(count, size, np.uint32)
    for i in range(size):
        h = (h ^ plain[i:i + count]) * np.uint32(0x01000193)
    h ^= h >> np.uint32(15)
    return (h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)
