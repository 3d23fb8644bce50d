"""Vectorised word and shingle hashes of whole text columns.

Texts arrive as Arrow string arrays.  Their UTF-8 bytes are hashed in place:
one running sum over the bytes yields every word's hash, so no Python object
is made per word.  Work proceeds in slices of about ``SLICE_BYTES`` of text
(a longer text forms a slice of its own), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers (xor-shifts and odd multiplications)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking number per byte; A-Z have those of a-z."""
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the table is kept for the next slice."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every white-space separated word, and each text's first word.

    The last array has one more entry, which closes the last text.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    new_text = np.zeros(n + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Hashes of the bytes between each pair of (starts, ends), letter case of A-Z ignored."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, n), out=sums[1:], dtype=np.uint64)
    back = _power_table(_BASE_INVERSE, n)
    return [mix64((sums[ends] - sums[starts]) * back[starts]) for starts, ends in spans]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in order, and each text's first word; see ``word_bounds``."""
    starts, ends, first = word_bounds(data, offsets)
    return span_hashes(data, (starts, ends))[0], first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, repeats included.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.  Returns hashes and per-text offsets like ``word_hashes``.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(made)])
    out = np.empty(offsets[-1], np.uint64)
    if len(words) >= size:
        runs = words[:len(words) - size + 1].copy()
        for j in range(1, size):
            runs = runs * _SHINGLE + words[j:len(words) - size + 1 + j]
        text_of = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(runs))
        whole = at + size <= first[text_of[:len(runs)] + 1]
        out[np.repeat(counts >= size, made)] = runs[whole]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            run = words[first[short]].copy()
            for j in range(1, length):
                run = run * _SHINGLE + words[first[short] + j]
            out[offsets[short]] = run + np.uint64(length)
    return mix64(out), offsets


def distinct_sets(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted, without repeats."""
    parts, sizes = [], np.zeros(len(offsets), np.int64)
    for i in range(len(offsets) - 1):
        part = np.sort(hashes[offsets[i]:offsets[i + 1]])
        if len(part) > 1:
            part = part[np.concatenate([[True], part[1:] != part[:-1]])]
        parts.append(part)
        sizes[i + 1] = len(part)
    return (np.concatenate(parts) if parts else hashes), np.cumsum(sizes)
