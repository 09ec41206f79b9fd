"""Words and shingles of many texts at once, as 64-bit codes in numpy arrays.

A word's code is a polynomial over its UTF-8 bytes, computed for a whole block
of texts with a few array operations instead of a Python object per word.
Capital A-Z count as a-z. Two different words share a code with probability
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_BYTE_VALUES = np.random.default_rng(2017).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def byte_class(excluded: str) -> np.ndarray:
    """Value of each byte in a word's code: 0 for the ASCII characters in ``excluded``."""
    values = _BYTE_VALUES.copy()
    values[list(excluded.encode("ascii"))] = 0
    return values


#: Words are runs of anything but white space.
SPACED = byte_class("\t\n\x0b\x0c\r ")
#: Words are runs of digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with the bytes of their texts and each text's offsets.

    Null texts are empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of ``codes`` over all 64 bits."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= _STEPS[0]
    codes ^= codes >> np.uint64(27)
    codes *= _STEPS[1]
    codes ^= codes >> np.uint64(31)
    return codes


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def word_codes(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, and where each text's words begin and end among them."""
    values = kind[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(begins)
    bounds = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    values *= powers(_BASE, len(data))
    return mixed(np.add.reduceat(values, at) * powers(_BASE_INVERSE, len(data))[at]), bounds


def shingle_codes(words: np.ndarray, width: int) -> np.ndarray:
    """Code of the ``width`` words that start at each word (the last ones have none)."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += words[i : i + n] * powers(_BASE, width + 1)[i + 1]
    return mixed(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; fewer than ``width`` words count as one shingle."""
    codes = shingle_codes(words, width)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            found = np.sort(codes[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield shingle_codes(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield codes[:0]
