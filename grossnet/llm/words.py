"""Word spans, word hashes and word n-grams of Arrow text columns.

Texts are handled as one byte array per slice of rows, so splitting and
hashing cost a few vectorised passes and no Python object per word.  A word
is a maximal run of bytes other than space and the control characters tab
to carriage return; UTF-8 never uses those bytes inside other characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # text handled at once; bounds the temporaries of a task

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """The words of several texts, in order."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # 64-bit hash of each word
    doc: np.ndarray  # row of each word
    bounds: np.ndarray  # words of row i are bounds[i] to bounds[i + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` text bytes (one row at least)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
        ends = _offsets(column)[1:]
        row = 0
        while row < batch.num_rows:
            low = ends[row - 1] if row else _offsets(column)[0]
            upto = max(row + 1, int(np.searchsorted(ends, low + limit, "right")))
            yield batch.slice(row, upto - row)
            row = upto


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; a null text has none.  ``lower`` folds A-Z only."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = ~_BREAK[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[offsets] = True
    cuts = np.flatnonzero(edges)
    begins = cuts[:-1][inside[cuts[:-1]]] if len(cuts) > 1 else cuts[:0]
    ends = cuts[1:][inside[cuts[:-1]]] if len(cuts) > 1 else cuts[:0]
    bounds = np.searchsorted(begins, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(data, begins, ends, hash_spans(data, begins, ends), doc, bounds)


def combine(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values, by the position of its first one."""
    if len(hashes) < n:
        return hashes[:0]
    factor = np.uint64((_FACTOR + 2 * seed) % (1 << 64))
    total = hashes[: len(hashes) - n + 1] + np.uint64(n)
    for k in range(1, n):
        total = total * factor + hashes[k : len(hashes) - n + 1 + k]
    return mix(total)


def whole_runs(words: Words, n: int) -> np.ndarray:
    """Positions whose next ``n`` words belong to one text."""
    if len(words.doc) < n:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(words.doc[: len(words.doc) - n + 1] == words.doc[n - 1 :])


def _offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, base, dtype=np.uint64)) for base in (_FACTOR, _INVERSE))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Polynomial hash of each span, from prefix sums over blocks of the bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers(min(block, len(data)))
    first = 0
    while first < len(starts):
        low = starts[first]
        upto = max(first + 1, int(np.searchsorted(ends, low + block, "right")))
        piece = data[low : ends[upto - 1]].astype(np.uint64)
        if len(piece) > len(up):
            up, down = _powers(len(piece))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        begin = starts[first:upto] - low
        out[first:upto] = (sums[ends[first:upto] - low] - sums[begin]) * down[begin]
        first = upto
    return mix(out)
