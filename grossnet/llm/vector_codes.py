"""Short codes for vectors: each part is replaced by the nearest entry of a codebook.

A vector is cut into equal parts, and each part position has a codebook that
is learned in a few rounds.  Finding a part's nearest entry is the work.  Space
is divided into grid cells.  For a cell that holds parts, the least and the
greatest distance from its box to every entry are computed once; an entry whose
least distance exceeds another's greatest can't be nearest to anything in the
box.  The entries left are remembered by the cell's hash key, and only those
are compared exactly.  Repeated and similar vectors share cells, so a common
vector costs little more than its first copy.

All components are integers, ``floor(1024 * x)``, so codes and errors are exact.
Tasks return sums for each entry, not vectors; no group of rows meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.vectors import common_length, components, finite
from grossnet.session import checkpoint_dir

SCALE = 1024
# Edge of a grid cell, in scaled units.  Smaller cells leave fewer entries to
# compare; larger ones are shared by more parts.
CELL = 24
# A task forgets its cells when it holds so many of a part position.
MOST_CELLS = 50_000
# Numbers that one step of the distance calculations may hold.
STEP = 4_000_000


def encode_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """The code of every vector, with what is lost by keeping only the code.

    Returns vec_id, code (index of each part's entry, two hex digits each),
    error (squared distances from the entries, summed over the parts),
    label_error (errors summed over rows with the same label, nulls together)
    and codebooks_sha256 (of all entries' components, joined by commas).

    Codebooks start as the parts of the vectors with the smallest ids; fewer
    vectors than ``entries`` make fewer entries.  An entry becomes the floor of
    its parts' mean, and stays as it is without parts.  Equally near entries:
    the lower index wins.

    Vectors that are null, hold a null or non-finite component or have another
    length than most are left out; that length must be a multiple of ``parts``.
    Repeated rows count as often as they occur.  An empty table gives an empty
    result.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be 1 to 256, as an index has two hex digits")
    spark = vectors.sparkSession
    usable = vectors.where(finite(F.col(vector_col)))
    dims = common_length(usable, vector_col) or parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    kept = usable.where(F.size(vector_col) == dims).select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    scaled = np.floor(np.array([row["vector"] for row in first], np.float64).reshape(-1, dims) * SCALE).astype(np.int64)
    books = list(scaled.reshape(-1, parts, dims // parts).transpose(1, 0, 2).copy())
    for _ in range(rounds if first else 0):
        sums = kept.select("vector").mapInArrow(partial(_sums, books=books), "part int, entry int, n long, total array<long>")
        width = range(dims // parts)
        moved = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in width]).alias("total"))
        for row in moved.collect():  # one row for each entry
            books[row["part"]][row["entry"]] = [total // row["n"] for total in row["total"]]
    kinds = [kept.schema[name].dataType.simpleString() for name in ("vec_id", "label")]
    codes = kept.mapInArrow(partial(_codes, books=books), "vec_id {}, label {}, code string, error long".format(*kinds))
    # Read twice below; kept in the shared folder, so vectors are compared once.
    checkpoint_dir(spark)
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


class CellCache:
    """Finds the nearest codebook entry of vectors, with the entries that a grid cell needs remembered."""

    def __init__(self, book: np.ndarray, cell: int = CELL, most: int = MOST_CELLS):
        self.book, self.cell, self.most = book, cell, most
        self.known: dict[bytes, np.ndarray] = {}

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and its squared distance, for each row of integers."""
        cells = np.ascontiguousarray(rows // self.cell)
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        _, seen, of_row = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) + len(seen) > self.most:
            self.known.clear()
        names = [keys[at].tobytes() for at in seen]
        new = [i for i, name in enumerate(names) if name not in self.known]
        step = max(1, STEP // self.book.size)
        for low in range(0, len(new), step):
            part = new[low : low + step]
            for i, left in zip(part, self._not_dominated(cells[seen[part]])):
                self.known[names[i]] = np.flatnonzero(left)
        return self._compare(rows, [self.known[name] for name in names], of_row)

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell and entry, whether the entry may be nearest to something in the cell."""
        half = (self.cell - 1) / 2  # the box holds whole numbers only
        apart = np.abs(self.book[None] - (cells * self.cell + half)[:, None])
        greatest = np.square(apart + half).sum(axis=2)
        least = np.square(np.maximum(apart - half, 0)).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def _compare(self, rows: np.ndarray, entries: list[np.ndarray], of_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index, distance = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        counts = np.array([len(e) for e in entries])[of_row]
        ends = np.cumsum(counts)
        low = 0
        while low < len(rows):
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + STEP // rows.shape[1], "right")))
            n = counts[low:high]
            tried = np.concatenate([entries[c] for c in of_row[low:high]])
            found = np.square(np.repeat(rows[low:high], n, axis=0) - self.book[tried]).sum(axis=1)
            starts = np.cumsum(n) - n
            best = np.minimum.reduceat(found, starts)
            hits = np.flatnonzero(found == np.repeat(best, n))
            # Entries are in ascending order, so the first hit has the lowest index.
            index[low:high], distance[low:high] = tried[hits[np.searchsorted(hits, starts)]], best
            low = high
        return index, distance


def _parts(column: pa.Array, books: list[np.ndarray]) -> np.ndarray:
    """Integer parts of the vectors, by part position."""
    width = books[0].shape[1]
    rows = np.floor(components(column, width * len(books)) * SCALE).astype(np.int64)
    return rows.reshape(-1, len(books), width).transpose(1, 0, 2)


def _sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts nearest to each entry, over all batches of a task."""
    caches = [CellCache(book) for book in books]
    counts = np.zeros((len(books), len(books[0])), np.int64)
    totals = np.zeros((*counts.shape, books[0].shape[1]), np.int64)
    for batch in batches:
        if batch.num_rows:
            for part, rows in enumerate(_parts(batch.column("vector"), books)):
                index, _ = caches[part].nearest(rows)
                counts[part] += np.bincount(index, minlength=counts.shape[1])
                np.add.at(totals[part], index, rows)
    part, entry = np.nonzero(counts)
    if len(part):
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])


def _codes(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    caches = [CellCache(book) for book in books]
    for batch in batches:
        if batch.num_rows:
            found = [cache.nearest(rows) for cache, rows in zip(caches, _parts(batch.column("vector"), books))]
            codes = [bytes(row).hex() for row in np.stack([index for index, _ in found], axis=1).astype(np.uint8)]
            errors = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(errors)], ["vec_id", "label", "code", "error"])
