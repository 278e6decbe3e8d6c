"""Finds documents that contain items of a benchmark, exactly or nearly.

Every window of a document that is as long as an item gets a SimHash
fingerprint of its word shingles, and so does the item.  Fingerprints are cut
into blocks: if two differ in at most ``RADIUS`` bits, one of their blocks
differs in at most ``RADIUS // BLOCKS``, so an index of all such neighbours
finds every item within the radius.  The exact weighted similarity of the
shingles then decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.hash_table import HashTable
from grossnet.llm.words import combine, mix, row_slices, split_words

BLOCKS, BLOCK_BITS = 4, 16
RADIUS = 19  # bits; similarity 0.8 makes fingerprints differ in about 10
ITEMS_AT_ONCE = 2000  # items of one index, which bounds what is broadcast
SLICE_BYTES = 1 << 20
UNIT = 60  # weight of a shingle that occurs in one item only
_BITS = np.arange(64, dtype=np.uint64)


class Items(NamedTuple):
    """Benchmark items with shingles of one length, indexed by fingerprint."""

    ids: list
    shingle: int  # words of a shingle
    sizes: np.ndarray  # words of each item
    sets: list[np.ndarray]  # distinct shingles of each item
    weights_of: np.ndarray  # summed weight of each set
    shingles: np.ndarray  # all distinct shingles
    weights: np.ndarray
    prints: np.ndarray
    near: list[tuple[np.ndarray, np.ndarray]]  # per block: first entry of each value, items


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first_word, n_words, similarity.

    A document contains an item if some window of as many words shares at
    least ``similarity`` of the weight of their ``words``-word shingles, A-Z
    lower-cased.  A shingle weighs less the more items hold it.  The row
    names the closest window.  An item with fewer words is one shingle.
    Items and documents without words are found nowhere and hold nothing;
    repeated document rows each give rows, repeated items (by id and text)
    count once.

    The items are indexed ``ITEMS_AT_ONCE`` at a time, each index against all
    documents.
    """
    item_rows = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL").distinct().orderBy("item_id", "text")
    id_type, item_type = (frame.schema[name].dataType.simpleString() for frame, name in ((docs, id_col), (benchmark, item_col)))
    schema = f"doc_id {id_type}, item_id {item_type}, first_word long, n_words long, similarity double"
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for rows in itertools.batched(item_rows.toLocalIterator(), ITEMS_AT_ONCE):
        indexes = [tuple(index) for index in index_items([r["item_id"] for r in rows], [r["text"] for r in rows], words)]
        shared = docs.sparkSession.sparkContext.broadcast(indexes)
        part = texts.mapInArrow(partial(_find, shared=shared, similarity=similarity), schema)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def index_items(ids: list, texts: list[str], words: int) -> list[Items]:
    """One index per shingle length; items of ``words`` words or more share one."""
    split = split_words(pa.array(texts, pa.large_string()), lower=True)
    sizes = np.diff(split.bounds)
    indexes = []
    for length in sorted(set(np.minimum(sizes, words).tolist()) - {0}):
        rows = np.flatnonzero(np.minimum(sizes, words) == length)
        runs = [combine(split.hashes[split.bounds[r] : split.bounds[r + 1]], length) for r in rows]
        sets = [np.unique(run) for run in runs]
        shingles, holders = np.unique(np.concatenate(sets), return_counts=True)
        weights = np.maximum(1, UNIT // holders).astype(np.int32)
        weight_of = [weights[np.searchsorted(shingles, run)] for run in runs]
        prints = np.concatenate([fingerprints(_signed(run, weight).sum(axis=0)[None]) for run, weight in zip(runs, weight_of, strict=True)])
        totals = np.array([weights[np.searchsorted(shingles, s)].sum() for s in sets])
        indexes.append(Items([ids[r] for r in rows], length, sizes[rows], sets, totals, shingles, weights, prints, [_neighbours(prints, block) for block in range(BLOCKS)]))
    return indexes


def _signed(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weight of each shingle, positive or negative by each bit of its hash."""
    bits = (mix(shingles)[:, None] >> _BITS & np.uint64(1)).astype(np.int32)
    return (2 * bits - 1) * weights[:, None]


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each row of summed signed weights."""
    return np.packbits(sums > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    return (prints >> np.uint64(BLOCK_BITS * block) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


def _neighbours(prints: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Items whose block is near each possible value, as (first entry of each value, items)."""
    values = np.arange(1 << BLOCK_BITS)
    masks = values[np.bitwise_count(values) <= RADIUS // BLOCKS]
    near = (_block(prints, block)[:, None] ^ masks).ravel()
    order = np.argsort(near, kind="stable")
    starts = np.searchsorted(near[order], np.arange((1 << BLOCK_BITS) + 1)).astype(np.int32)
    return starts, np.repeat(np.arange(len(prints), dtype=np.uint16), len(masks))[order]


def within_radius(index: Items, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (query, item, differing bits) within ``RADIUS`` bits."""
    pairs = []
    for block, (starts, items) in enumerate(index.near):
        value = _block(queries, block)
        counts = starts[value + 1] - starts[value]
        query = np.repeat(np.arange(len(queries)), counts)
        entry = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[value], counts)
        item = items[entry].astype(np.int64)
        bits = np.bitwise_count(queries[query] ^ index.prints[item])
        close = bits <= RADIUS
        pairs.append(np.stack([query[close], item[close], bits[close]]))
    query, item, bits = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return query, item, bits


def _find(batches: Iterator[pa.RecordBatch], shared, similarity: float) -> Iterator[pa.RecordBatch]:
    indexes = [Items(*index) for index in shared.value]
    tables = [HashTable(index.shingles) for index in indexes]
    for batch in row_slices(batches, limit=SLICE_BYTES):
        words = split_words(batch.column("text"), lower=True)
        rows = [row for index, table in zip(indexes, tables, strict=True) for row in _windows_like_items(words, index, table, similarity)]
        if rows:
            doc, item, first, size, likeness = zip(*rows, strict=True)
            ids = batch.column("doc_id").take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([ids, pa.array(item), pa.array(first, pa.int64()), pa.array(size, pa.int64()), pa.array(likeness, pa.float64())], ["doc_id", "item_id", "first_word", "n_words", "similarity"])


def _windows_like_items(words, index: Items, table: HashTable, similarity: float) -> Iterator[tuple]:
    """(row, item id, first word, words, similarity) of the closest window for each row and item."""
    runs = combine(words.hashes, index.shingle)
    known = table.find(runs)
    hits = np.flatnonzero(known >= 0)
    if not len(hits):
        return
    # A window without a shingle of any item is like none of them, so only
    # those around a hit are fingerprinted.
    reach = int(index.sizes.max())
    edge = np.zeros(len(runs) + 1, dtype=np.int32)
    np.add.at(edge, np.maximum(hits - reach, 0), 1)
    np.add.at(edge, np.minimum(hits + reach, len(runs)), -1)
    at = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    weight = np.where(known[at] >= 0, index.weights[known[at]], UNIT).astype(np.int32)
    shared = np.concatenate([[0], np.cumsum(np.where(known[at] >= 0, weight, 0))])
    sums = np.zeros((len(at) + 1, 64), dtype=np.int32)
    np.cumsum(_signed(runs[at], weight), axis=0, out=sums[1:])
    first, item, bits = [], [], []
    for size in np.unique(index.sizes):
        span = size - index.shingle + 1  # shingles of a window
        begin = np.arange(max(0, len(at) - span + 1))
        last = np.minimum(at[begin] + size - 1, len(words.doc) - 1)
        least = similarity * index.weights_of[index.sizes == size].min()
        begin = begin[(at[begin + span - 1] == at[begin] + span - 1) & (words.doc[last] == words.doc[at[begin]]) & (shared[begin + span] - shared[begin] >= least)]
        query, which, differ = within_radius(index, fingerprints(sums[begin + span] - sums[begin]))
        fits = index.sizes[which] == size
        first.append(at[begin[query[fits]]])
        item.append(which[fits])
        bits.append(differ[fits])
    first, item, bits = (np.concatenate(x) for x in (first, item, bits))
    done = set()
    for k in np.lexsort((first, bits)):  # closest fingerprints first
        row, which = int(words.doc[first[k]]), int(item[k])
        if (row, which) in done:
            continue
        likeness = _weighted_similarity(np.unique(runs[first[k] : first[k] + index.sizes[which] - index.shingle + 1]), which, index)
        if likeness >= similarity:
            done.add((row, which))
            yield row, index.ids[which], int(first[k] - words.bounds[row]), int(index.sizes[which]), likeness


def _weighted_similarity(window: np.ndarray, which: int, index: Items) -> float:
    place = np.minimum(np.searchsorted(index.shingles, window), len(index.shingles) - 1)
    weights = np.where(index.shingles[place] == window, index.weights[place], UNIT)
    common = weights[np.isin(window, index.sets[which], assume_unique=True)].sum()
    return float(common / (weights.sum() + index.weights_of[which] - common))
