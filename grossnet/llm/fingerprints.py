"""Fingerprints of documents that tell which paragraphs differ between versions.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added into three of its cells.  Subtracting the fingerprints of two versions
cancels what they share, and peeling off cells that hold a single digest
recovers the rest.  If too much differs for the size, larger tables are made
until peeling succeeds.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grossnet.llm.words import hash_spans, mix, split_words

SLICE_ROWS = 512
CELLS = 12  # of the stored fingerprint, a multiple of three
GROWTH = 4  # times more cells at each retry
CUT = 4  # one word in so many starts a new part of a long paragraph
SINGLE_WORDS = 16  # first words of a text that are parts of their own, so that short texts have several


class Cells(NamedTuple):
    """Tables of several documents, one after another."""

    count: np.ndarray
    keys: np.ndarray
    checks: np.ndarray


def fingerprint_versions(rows: DataFrame, text_col: str, versions: list[str], digests: bool = False) -> DataFrame:
    """Fingerprints of ``text_col`` and of every column in ``versions``, and how alike they are.

    The text columns give way to ``fingerprint``, and for each version v to
    ``v_fingerprint`` (strings) and ``v_likeness``: the share of paragraphs
    that the two texts have in common, 0 to 1.  ``digests`` adds ``v_changes``,
    the digests of the paragraphs that only one of them has.  Lines are
    paragraphs; long ones are split at words picked by their hash, so that an
    edit changes only the parts it touches.  A null text counts as empty; two
    empty texts are alike.  Equal texts have equal fingerprints.
    """
    names = [text_col, *versions]
    kept = [f for f in rows.schema.fields if f.name not in names]
    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "fingerprint string"]
    for version in versions:
        fields += [f"`{version}_fingerprint` string", f"`{version}_likeness` double"] + [f"`{version}_changes` array<long>"] * digests
    return rows.mapInArrow(partial(_compare, names=names, kept=[f.name for f in kept], digests=digests), ", ".join(fields))


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digest and row of every paragraph; the n-th repeat of one in a text has its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    words = split_words(texts)
    lengths = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    edges = lengths - lengths[0]
    line = np.concatenate([[False], words.data[:-1] == 0x0A]) if len(words.data) else np.zeros(0, dtype=bool)
    number = np.arange(len(words.starts)) - words.bounds[words.doc]
    opens = words.starts[line[words.starts] | (words.hashes % np.uint64(CUT) == 0) | (number < SINGLE_WORDS)]
    starts = np.unique(np.concatenate([edges[:-1][np.diff(edges) > 0], opens]))
    ends = np.append(starts[1:], edges[-1])[: len(starts)]
    row = np.searchsorted(edges[1:], starts, side="right")
    digests = hash_spans(words.data, starts, ends)
    order = np.lexsort((digests, row))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    first = np.flatnonzero(new)
    repeat = np.arange(len(order)) - first[np.cumsum(new) - 1] if len(order) else order
    return mix(digests[order] + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), row[order]


def _places(keys: np.ndarray, table: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each key, one in each third of its table."""
    third = cells // 3
    spread = [mix(keys + np.uint64(k + 1)) % np.uint64(third) for k in range(3)]
    return np.stack([table * cells + k * third + s.astype(np.int64) for k, s in enumerate(spread)])


def fill(keys: np.ndarray, table: np.ndarray, tables: int, cells: int, sign: np.ndarray | int = 1) -> Cells:
    """Tables with every key added, or removed where ``sign`` is -1."""
    made = Cells(np.zeros(tables * cells, np.int32), np.zeros(tables * cells, np.uint64), np.zeros(tables * cells, np.uint64))
    _add(made, keys, _places(keys, table, cells), sign)
    return made


def _add(cells: Cells, keys: np.ndarray, places: np.ndarray, sign: np.ndarray | int) -> None:
    check = mix(~keys)
    for at in places:
        np.add.at(cells.count, at, np.broadcast_to(np.asarray(sign, np.int32), at.shape))
        np.bitwise_xor.at(cells.keys, at, keys)
        np.bitwise_xor.at(cells.checks, at, check)


def subtract(a: Cells, b: Cells) -> Cells:
    return Cells(a.count - b.count, a.keys ^ b.keys, a.checks ^ b.checks)


def peel(cells: Cells, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys that were left in the tables, the table of each, and which tables came out empty."""
    keys, tables = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = np.arange(len(cells.count))
    while len(at):
        single = at[(np.abs(cells.count[at]) == 1) & (mix(~cells.keys[at]) == cells.checks[at])]
        if not len(single):
            break
        found, table, sign = cells.keys[single], single // size, cells.count[single]
        order = np.lexsort((found, table))
        found, table, sign = found[order], table[order], sign[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (table[1:] != table[:-1])
        found, table, sign = found[new], table[new], sign[new]
        places = _places(found, table, size)
        _add(cells, found, places, -sign)
        keys.append(found)
        tables.append(table)
        at = np.unique(places)
    left = (cells.count != 0) | (cells.keys != 0) | (cells.checks != 0)
    return np.concatenate(keys), np.concatenate(tables), ~left.reshape(-1, size).any(axis=1)


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], rows: int, stored: tuple[Cells, Cells]) -> tuple[np.ndarray, np.ndarray]:
    """Digests that only one text of each row has, and their rows.

    ``stored`` are the fingerprints; rows they can't settle are tried again
    with larger tables.
    """
    size, todo = CELLS, np.arange(rows)
    cells = subtract(*stored)
    keys, where = [], []
    while True:
        found, table, done = peel(cells, size)
        settled = done[table]
        keys.append(found[settled])
        where.append(todo[table[settled]])
        todo = todo[~done]
        if not len(todo):
            return np.concatenate(keys), np.concatenate(where)
        size *= GROWTH
        place = np.full(rows, -1)
        place[todo] = np.arange(len(todo))
        tables = []
        for digests, row in (a, b):
            mine = place[row] >= 0
            tables.append(fill(digests[mine], place[row[mine]], len(todo), size))
        cells = subtract(*tables)


def _compare(batches: Iterator[pa.RecordBatch], names: list[str], kept: list[str], digests: bool) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for low in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(low, SLICE_ROWS)
            n = batch.num_rows
            parts = [paragraph_digests(batch.column(name)) for name in names]
            tables = [fill(*part, n, CELLS) for part in parts]
            sizes = [np.bincount(part[1], minlength=n) for part in parts]
            out = {name: batch.column(name) for name in kept} | {"fingerprint": pa.array(_written(tables[0], n))}
            for k, version in enumerate(names[1:], 1):
                changed, row = differences(parts[0], parts[k], n, (tables[0], tables[k]))
                both = np.maximum(sizes[0] + sizes[k], 1)
                out[f"{version}_fingerprint"] = pa.array(_written(tables[k], n))
                out[f"{version}_likeness"] = pa.array(1 - np.bincount(row, minlength=n) / both)
                if digests:
                    order = np.lexsort((changed, row))
                    cuts = np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32)
                    out[f"{version}_changes"] = pa.ListArray.from_arrays(pa.array(cuts), pa.array(changed[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def _written(cells: Cells, tables: int) -> list[str]:
    """Each table as text: counts, keys and half of the checks."""
    parts = [cells.count.astype("<u2"), cells.keys.astype("<u8"), cells.checks.astype("<u4")]
    raw = np.concatenate([np.ascontiguousarray(p).view(np.uint8).reshape(tables, -1) for p in parts], axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in raw]
