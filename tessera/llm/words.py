"""Vectorised hashing of words and word prefixes in UTF-8 text.

A word is a run of characters other than the ASCII white space 0x09-0x0D and
0x20.  Whole batches of texts are hashed with a handful of numpy passes: with
``v[i]`` a random 64-bit value per byte and ``P`` an odd constant, the prefix sums
``S[k] = sum(v[i] * P**i for i < k)`` give the hash of any byte range as
``(S[b] - S[a]) * P**-a`` modulo 2**64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed in one go; a single longer text is cut at white space.
PIECE_BYTES = 1 << 18
# Bytes of text whose rows a task works on together.
ROWS_BYTES = 1 << 21

_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_P, PIECE_BYTES + 1), _powers(_P_INVERSE, PIECE_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def release_memory() -> None:
    """Give memory that Arrow and Python have freed back to the system, where its C library can.

    Spark keeps its Python workers between tasks and stages; without this, each holds on to the most it ever used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's limits; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and len(data) else np.zeros(0, np.uint8)
    return data[limits[0] : limits[-1]], limits - limits[0]


def bounded(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = ROWS_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text (the column of that number), or of one longer text."""
    for batch in batches:
        block = text_buffer(batch.column(text))[1][:-1] // size
        starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)
        release_memory()


def _pieces(data: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE_BYTES that end between texts or words."""
    at, end = 0, len(data)
    while at < end:
        to = min(end, at + PIECE_BYTES)
        if to < end:
            text_end = limits[np.searchsorted(limits, to, side="right") - 1]
            if text_end > at:
                to = int(text_end)
            else:
                spaces = np.flatnonzero(_SPACE[data[at:to]])
                if len(spaces):
                    to = at + int(spaces[-1]) + 1
                else:  # one word longer than a piece
                    later = limits[np.searchsorted(limits, at, side="right")]
                    spaces = np.flatnonzero(_SPACE[data[to:later]])
                    to = to + int(spaces[0]) if len(spaces) else int(later)
        yield at, to
        at = to


def hash_words(data: np.ndarray, limits: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, each text's limits among them, and one array per prefix length.

    A prefix hash covers a word's first ``n`` bytes, or the whole word where it is
    shorter.  A-Z count as a-z.
    """
    found: list[list[np.ndarray]] = [[] for _ in range(2 + len(prefixes))]
    for at, to in _pieces(data, limits):
        part = data[at:to]
        word = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[limits[(limits >= at) & (limits <= to)] - at] = True
        before = np.concatenate([[False], word[:-1]])
        starts = np.flatnonzero(word & (~before | edge[:-1]))
        after = np.concatenate([word[1:], [False]])
        ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        up, down = (_UP, _DOWN) if len(part) <= PIECE_BYTES else (_powers(_P, len(part) + 1), _powers(_P_INVERSE, len(part) + 1))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
        found[0].append(starts + at)
        for k, stops in enumerate([ends, *(np.minimum(ends, starts + n) for n in prefixes)], 1):
            found[k].append(mix((sums[stops] - sums[starts]) * down[starts]))
    starts, *hashes = [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in found]
    return hashes[0], np.searchsorted(starts, limits), *hashes[1:]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    data, limits = text_buffer(texts)
    words, of_text = hash_words(data, limits)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled = mix(rolled + words[k : k + len(rolled)] + np.uint64(k + 1))
    for a, b in zip(of_text[:-1], of_text[1:]):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            one = np.zeros(1, dtype=np.uint64)
            for k, word in enumerate(words[a:b]):
                one = mix(one + word + np.uint64(k + 1))
            yield mix(one + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
