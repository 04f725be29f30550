"""Vectorised hashes of words and word shingles over Arrow text columns.

Texts are cut into words and hashed in numpy, a block of texts at a time, straight from Arrow's
UTF-8 buffer: a word's hash is a polynomial over its bytes, taken as the difference of two prefix
sums, so the cost per byte is a few array operations however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: list[int], fold_case: bool) -> np.ndarray:
    """A non-zero value per byte that belongs to a word, 0 per separator."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[separators] = 0
    return values


ASCII_SPACE = [0x20, *range(0x09, 0x0E)]
#: Words as runs of anything but ASCII white space, case kept.
SPACED_WORDS = _byte_values(ASCII_SPACE, fold_case=False)
#: Words as runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
PLAIN_WORDS = _byte_values([b for b in range(128) if not chr(b).isalnum()], fold_case=True)
#: Lines as runs of anything but the line feed.
LINES = _byte_values([0x0A], fold_case=False)

_SHINGLE_FACTORS = mix(np.arange(1001, 1001 + 64, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: (bytes, offsets of each text in them).

    A null text counts as empty. A text longer than ``BLOCK_BYTES`` is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: (start byte, end byte, place of each text's first word, with the total last)."""
    inside = values[data] != 0
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | breaks[1:-1]
    end[:-1] &= ~inside[1:] | breaks[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each byte run; equal runs have equal hashes wherever they stand."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text; a shorter text is one shingle of all its words."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k:k + n] * _SHINGLE_FACTORS[k]
    return mix(total)


def text_words(texts: pa.Array, values: np.ndarray = PLAIN_WORDS) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for data, offsets in text_blocks(texts):
        starts, ends, first = runs(data, offsets, values)
        words = hash_runs(data, starts, ends, values)
        for i in range(len(offsets) - 1):
            yield words[first[i]:first[i + 1]]


def block_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles of each block of texts at once: (hashes, row of each hash).

    A text with fewer than ``width`` words has none.
    """
    row = 0
    for data, offsets in text_blocks(texts):
        starts, ends, first = runs(data, offsets, PLAIN_WORDS)
        owner = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(first))
        row += len(offsets) - 1
        if len(starts) < width:
            continue
        hashes = shingle_hashes(hash_runs(data, starts, ends, PLAIN_WORDS), width)
        whole = owner[:len(hashes)] == owner[width - 1:]
        yield hashes[whole], owner[:len(hashes)][whole]
