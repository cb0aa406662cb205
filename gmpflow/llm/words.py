"""Words and word shingles of UTF-8 text, cut and hashed with numpy instead of one by one.

Texts are handled as bytes. Every rule here only looks at ASCII bytes, and each byte of
a longer UTF-8 character is above 0x7F, so cutting bytes equals cutting characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Maps A-Z to a-z and every other byte to itself.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes of words that are parted by white space only.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection, so equality is kept)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null texts count as empty."""
    return column.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"").to_pylist()


def grouped(texts: Iterable[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Lists of consecutive texts of about ``size`` bytes; a longer text comes alone."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def word_spans(text: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes for which ``is_word`` holds."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = is_word[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_block_tables: Callable = lru_cache(maxsize=1)(lambda: _tables(_BLOCK))


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from sums of byte values times powers of an odd base.

    Works through blocks of whole words, so memory stays small for very long texts.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        size = int(ends[j - 1] - low)
        up, down = _block_tables() if size <= _BLOCK else _tables(size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((text[low : low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for 64-bit integers, a sort is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: list[bytes], words: int, is_word: np.ndarray = NOT_SPACE) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` lower-cased words.

    A text of fewer words, but not none, has its whole sequence as its one shingle. A
    text without words has an empty set.
    """
    if not texts:
        return []
    joined = np.frombuffer(b" ".join(texts).translate(LOWER), dtype=np.uint8)
    starts, ends = word_spans(joined, is_word)
    hashes = word_hashes(joined, starts, ends)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    cuts = np.searchsorted(starts, bounds)
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        runs = mix(runs * np.uint64(_BASE) + hashes[k : k + len(runs)])
    sets = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= words:
            sets.append(distinct(runs[a : b - words + 1]))
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * np.uint64(_BASE) + h)
            sets.append(whole)
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
