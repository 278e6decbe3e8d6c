"""Vector operators against brute force, on small made-up vectors with odd rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grossnet.llm.centroid_clusters import cluster_vectors
from grossnet.llm.vector_codes import CellCache, encode_vectors
from grossnet.llm.vector_search import nearest_vectors

# "cluster", "part" and "chosen" are also names that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, part string, chosen string"


def _rows(n, dims, seed, copies=0):
    """Vectors around a few centres, the first of them ``copies`` times more, with their odd neighbours."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(dims)] for _ in range(5)]
    good = [(i, [float(np.float32(rng.gauss(x, 0.15))) for x in centres[i % 5]], i % 3 or None) for i in range(n)]
    good += [(n + i, good[0][1], 1) for i in range(copies)]
    odd = [
        (9000, None, 1),
        (9020, [], 1),
        (9040, [None, *good[0][1][1:]], 1),
        (9060, [float("nan"), *good[0][1][1:]], 1),
        (9080, [float("-inf"), *good[0][1][1:]], None),
        (9100, good[0][1][: dims // 2], 1),
    ]
    return good, [(*row, "x", None, "y") for row in good + odd]


def _scaled(good):
    return np.floor(np.array([v for _, v, _ in good], np.float64) * 1024).astype(np.int64)


def _digest(values):
    return hashlib.sha256(",".join(str(int(x)) for x in values).encode()).hexdigest()


@pytest.mark.parametrize("n", [3, 90])
def test_clusters_equal_exact_rounds(spark, n):
    good, rows = _rows(n, 8, 1, copies=n // 2)
    values = _scaled(good)
    order = sorted(range(len(good)), key=lambda i: hashlib.sha256(f"3:{good[i][0]}".encode()).hexdigest())
    centroids = values[order[:4]].copy()

    def assigned():
        apart = np.square(values[:, None] - centroids[None]).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(3):
        near, _ = assigned()
        for c in set(near):
            centroids[c] = values[near == c].sum(axis=0) // (near == c).sum()
    near, apart = assigned()
    wanted = {i: (near[k], apart[k], apart[near == near[k]].sum(), apart.sum(), _digest(centroids[near[k]])) for k, (i, *_) in enumerate(good)}
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=4, rounds=3, dims=8).collect()
    assert len(found) == len(good) and {row[0]: tuple(row[1:]) for row in found} == wanted


@pytest.mark.parametrize("n", [5, 120])
def test_codes_equal_exact_rounds(spark, n):
    good, rows = _rows(n, 8, 2, copies=n // 2)
    values = _scaled(good).reshape(-1, 2, 4)
    books = values[:16].copy()

    def assigned():
        apart = np.square(values[:, None] - books[None]).sum(axis=3)
        return apart.argmin(axis=1), apart.min(axis=1).sum(axis=1)

    for _ in range(3):
        near, _ = assigned()
        for part in (0, 1):
            for e in set(near[:, part]):
                books[e, part] = values[near[:, part] == e, part].sum(axis=0) // (near[:, part] == e).sum()
    near, error = assigned()
    labels = [label for *_, label in good]
    total = {label: sum(int(e) for e, other in zip(error, labels) if other == label) for label in labels}
    digest = _digest(books.transpose(1, 0, 2).ravel())
    wanted = {i: (bytes(near[k].tolist()).hex(), error[k], total[label], digest) for k, (i, _, label) in enumerate(good)}
    found = encode_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=16, rounds=3).collect()
    assert len(found) == len(good) and {row[0]: tuple(row[1:]) for row in found} == wanted


@pytest.mark.parametrize("cell", [1, 24, 5000])
def test_remembered_cells_never_lose_the_nearest_entry(cell):
    rng = np.random.default_rng(3)
    book = rng.integers(-300, 300, (40, 4))
    book[7] = book[3]  # a tie between entries
    rows = np.concatenate([rng.integers(-400, 400, (500, 4)), book])
    cache = CellCache(book, cell, most=100)
    apart = np.square(rows[:, None] - book[None]).sum(axis=2)
    for low in range(0, len(rows), 90):  # cells are kept from one batch to the next, and dropped when there are many
        index, distance = cache.nearest(rows[low : low + 90])
        assert (index == apart[low : low + 90].argmin(axis=1)).all() and (distance == apart[low : low + 90].min(axis=1)).all()


def test_search_finds_neighbours_by_inner_product(spark):
    good, rows = _rows(1500, 16, 4, copies=30)
    good += [(5000, [x * 40 for x in good[1][1]], None)]  # a long vector is near to many
    rows += [(*good[-1], "x", None, "y"), (5001, [0.0] * 16, 1, "x", None, "y"), (None, good[1][1], 1, "x", None, "y"), rows[20]]
    ids, vectors = np.array([i for i, *_ in good]), np.array([v for _, v, _ in good], np.float64)
    found = {}
    for row in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for query, answers in found.items():
        scores = vectors @ vectors[ids == query][0]
        exact = [i for i in ids[np.lexsort((ids, -np.round(scores, 9)))].tolist() if i != query][:20]
        hits += len(set(exact) & {i for _, i, _ in answers})
        assert [rank for rank, *_ in answers] == list(range(1, 21))
        assert [(-s, i) for _, i, s in answers] == sorted((-s, i) for _, i, s in answers)
        assert all(s == pytest.approx(scores[ids == i][0]) for _, i, s in answers)
    assert hits >= 0.9 * 20 * len(found)


def test_few_vectors_and_none(spark):
    _, rows = _rows(4, 8, 5)
    few, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    assert [r.vec_id for r in nearest_vectors(few, F.col("vec_id") == 0).collect()] and nearest_vectors(few, F.col("vec_id") == 0).count() == 3
    assert nearest_vectors(none, F.col("vec_id") == 0).count() == cluster_vectors(none).count() == encode_vectors(none).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(few, parts=3)
