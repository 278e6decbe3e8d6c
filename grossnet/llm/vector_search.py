"""Nearest vectors by inner product, through an index of pivot permutations.

A bounded sample of the vectors serves as pivots.  Each vector is represented
by the list of its nearest pivots, in order.  Two vectors that are near each
other see the same pivots in a similar order.  The index is kept in blocks of
rows.  In a block every pivot has an inverted file: the rows that list it, with
its position in their lists.  A query reads the files of its own pivots and
ranks the block's rows by footrule distance, the sum of how far pivots moved
between the two lists (one that is missing counts as moved to the end).  The
best share of the block is then compared by the real inner product, and the
best of all blocks are the answer.

How large a share must be compared depends on the vectors: clustered ones need
little, random ones much.  It is measured when the index is fitted, by
searching the sample both through the index and exhaustively.

Inner products favour long vectors, which permutations of angles can't see.  So
each vector gets one more component that gives all the same length; queries get
a zero there, which leaves the order of inner products as it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.llm.vectors import common_length, components, finite

PIVOTS = 128
LISTED = 32
SAMPLE = 4096
SAMPLE_QUERIES = 200
SHARES = (0.005, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0)
# Most rows of a block, and queries that are ranked together.
BLOCK_ROWS = 8_192
QUERY_ROWS = 256


@dataclass(frozen=True)
class PivotIndex:
    """What every block needs: the pivots, the common length and the share of rows to compare."""

    pivots: np.ndarray
    length: float
    share: float


def nearest_vectors(
    vectors: DataFrame, queries: Column, neighbours: int = 20, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The nearest vectors of each row that satisfies ``queries``, among all other rows.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision.  Equal scores: the smaller vec_id comes first.  A query
    gets all other rows where there are no more than ``neighbours``.

    ``recall`` is the share of true neighbours that the index must find in the
    sample it is fitted on, of at most 4,096 vectors.

    Vectors that are null, zero, hold a null or non-finite component or have
    another length than most take no part, nor do rows without an id.  Of rows
    with one id the smallest vector counts.  An empty table gives an empty result.
    """
    vector = F.col(vector_col)
    usable = vectors.where(F.col(id_col).isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0))
    dims = common_length(usable, vector_col) or 1
    chosen = F.coalesce(queries, F.lit(False)).alias("chosen")
    rows = usable.where(F.size(vector_col) == dims).select(F.col(id_col).cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"), chosen)
    index, count = fit_index(rows, dims, neighbours, recall)
    blocks = max(1, -(-count // BLOCK_ROWS))
    indexed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("query"), "vec_id", "vector")
    asked = rows.where("chosen").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("query"), "vec_id", "vector")
    # The rows of a block come before the queries, which then pass by in batches.
    # Ranges, unlike hashes, give nearly every block a task of its own.
    dealt = indexed.unionByName(asked).repartitionByRange(2 * blocks, "block").sortWithinPartitions("block", "query", "vec_id", "vector")
    found = dealt.mapInArrow(partial(_search, index=index, neighbours=neighbours), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def fit_index(rows: DataFrame, dims: int, neighbours: int, recall: float) -> tuple[PivotIndex, int]:
    """An index fitted on a bounded sample of ``rows``, and the number of rows."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    totals = rows.agg(F.count("*").alias("rows"), F.max(length).alias("length")).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).select("vector").collect()
    plain = np.array([row["vector"] for row in sample], np.float64).reshape(-1, dims)
    longest = totals["length"] or 1.0
    index = PivotIndex(_lengthened(plain[:PIVOTS], longest), longest, 1.0)
    if len(plain) <= PIVOTS:
        return index, totals["rows"]
    asked = plain[-SAMPLE_QUERIES:]
    own = np.arange(len(plain) - len(asked), len(plain))
    exact = asked @ plain.T
    exact[np.arange(len(asked)), own] = -np.inf
    near = np.argsort(-exact, axis=1)[:, :neighbours]
    likeness = Block(index, np.arange(len(plain)), plain).likeness(asked)
    least = np.take_along_axis(likeness, near, axis=1)
    for share in SHARES:
        bar = _bar(likeness, share, neighbours)
        if (least >= bar).mean() >= recall:
            break
    return PivotIndex(index.pivots, longest, share), totals["rows"]


class Block:
    """Rows of the index with the inverted files of their pivots."""

    def __init__(self, index: PivotIndex, ids: np.ndarray, vectors: np.ndarray):
        self.index, self.ids, self.vectors = index, ids, vectors
        weights = _weights(_lengthened(vectors, index.length), index.pivots)
        self.files = [(rows := np.flatnonzero(column), column[rows]) for column in weights.T]

    def likeness(self, queries: np.ndarray) -> np.ndarray:
        """For each query and row, what the footrule distance falls short of its maximum, halved.

        A pivot that both list at positions a and b (from 0, of n) takes
        ``2 * (n - max(a, b))`` off the distance of lists without a common pivot.
        """
        weights = _weights(np.pad(queries, ((0, 0), (0, 1))), self.index.pivots)
        out = np.zeros((len(queries), len(self.ids)), np.int16)
        for asking, (rows, held) in zip(weights.T, self.files):
            for query in np.flatnonzero(asking):
                out[query, rows] += np.minimum(held, asking[query])
        return out

    def search(self, ids: np.ndarray, queries: np.ndarray, neighbours: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and scores of its nearest rows found."""
        likeness = self.likeness(queries)
        tried = likeness >= _bar(likeness, self.index.share, neighbours)
        for query_id, query, row in zip(ids.tolist(), queries, tried):
            at = np.flatnonzero(row & (self.ids != query_id))
            rough = self.vectors[at] @ query
            if len(at) > neighbours:  # leave some room for rounding, then score equal vectors equally
                last = np.partition(rough, -neighbours)[-neighbours]
                at = at[rough >= last - 1e-9 * self.index.length * np.linalg.norm(query)]
            score = (self.vectors[at] * query).sum(axis=1)
            best = np.lexsort((self.ids[at], -score))[:neighbours]
            yield query_id, self.ids[at[best]], score[best]


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    missing = np.sqrt(np.maximum(length**2 - np.square(vectors).sum(axis=1), 0))
    return np.column_stack([vectors, missing])


def _weights(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and pivot, the number of places from the pivot's to the end of the list; 0 if not listed."""
    listed = min(LISTED, len(pivots))
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]
    out = np.zeros((len(vectors), len(pivots)), np.int16)
    np.put_along_axis(out, order, np.arange(listed, 0, -1, dtype=np.int16)[None], axis=1)
    return out


def _bar(likeness: np.ndarray, share: float, neighbours: int) -> np.ndarray:
    """The likeness that the best ``share`` of the rows reach, for each query; ties are in."""
    rows = likeness.shape[1]
    wanted = min(rows, max(neighbours + 1, int(np.ceil(share * rows))))
    return np.partition(likeness, rows - wanted, axis=1)[:, rows - wanted, None]


def _search(batches: Iterator[pa.RecordBatch], index: PivotIndex, neighbours: int) -> Iterator[pa.RecordBatch]:
    """Answers of each block's rows to the queries that follow them."""
    dims = index.pivots.shape[1] - 1
    number, held, block, last = None, [], None, None
    for batch in batches:
        blocks, asks, ids = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("block", "query", "vec_id"))
        vectors = components(batch.column("vector"), dims)
        edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for low, high in zip([0, *edges], [*edges, len(ids)]):
            if low == high:
                continue
            if blocks[low] != number:
                number, held, block, last = blocks[low], [], None, None
            if not asks[low]:
                held.append((ids[low:high], vectors[low:high]))
                continue
            if block is None and held:
                own, rows = (np.concatenate(x) for x in zip(*held))
                own, first = np.unique(own, return_index=True)
                block, held, last = Block(index, own, rows[first]), [], None
            if block is None:
                continue
            new = np.flatnonzero(np.diff(ids[low:high], prepend=ids[low] - 1 if last is None else last)) + low
            last = ids[high - 1]
            for at in range(0, len(new), QUERY_ROWS):
                some = new[at : at + QUERY_ROWS]
                answers = list(block.search(ids[some], vectors[some], neighbours))
                counts = [len(found) for _, found, _ in answers]
                columns = [np.repeat([query for query, _, _ in answers], counts), *(np.concatenate(x) for x in list(zip(*answers))[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])
