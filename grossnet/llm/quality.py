"""Text quality from overlapping heuristics, without labels.

Each heuristic votes good or bad, or abstains.  Expectation-maximisation over
the votes of all documents estimates how often each is right on good and on
bad texts, and with that how likely a text with given votes is good.  These
probabilities teach a linear scorer over hashed word shapes, which then judges
every text, also those on which the heuristics disagree or say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.words import Words, combine, hash_spans, mix, row_slices, split_words

SLICE_BYTES = 1 << 20
BUCKETS = 1 << 16  # hashed features
FEATURES_PER_WORD = 3

# Heuristics: a share (0 to 1) of the text, good up to the first limit, bad
# from the second, no vote otherwise.  Those without a first limit look for one
# fault, and its absence says nothing.
NEVER = -1.0
HEURISTICS = {
    "words equal to the word before": (NEVER, 0.2),
    "words in a five-word run that the text repeats": (0.1, 0.4),
    "words that end in a symbol or are one": (NEVER, 0.2),
    "words in capitals": (NEVER, 0.3),
    "words other than letters and a sentence mark": (0.1, 0.3),
    "words over thirty bytes": (NEVER, 0.1),
}
MOST_WRONG = 0.02  # share of good texts that a heuristic may call bad
# Kinds of byte: letters, capitals, digits, sentence marks, and the rest each for itself.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = ord("a")
_KIND[0x41:0x5B] = ord("A")
_KIND[0x30:0x3A] = ord("0")
_KIND[[ord(c) for c in ".,;:?"]] = ord(".")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@\\^_`{|}~"]] = True


class QualityModel(NamedTuple):
    """Accuracy of each heuristic, and the weights of the scorer."""

    right_on_bad: np.ndarray
    right_on_good: np.ndarray
    share_good: float
    weights: np.ndarray  # of each hashed feature; the last one stands alone


def train_quality(docs: DataFrame, sample_docs: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit the heuristics' accuracies on all documents and the scorer on a sample.

    The votes of every document with a word are counted; there are at most
    3 to the number of heuristics kinds of vote.  The scorer learns from about
    ``sample_docs`` documents, picked by a hash of the text.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    cast = texts.mapInArrow(_vote, "votes long, picked long").groupBy("votes", "picked").agg(F.count("*").alias("n")).toPandas()
    by_vote = cast.groupby("votes")["n"].sum()
    kinds = _unfold(by_vote.index.to_numpy())
    bad, good, share, posterior = estimate_accuracies(kinds, by_vote.to_numpy())
    level = np.cumsum(cast.groupby("picked")["n"].sum().reindex(range(PICK_LEVELS), fill_value=0).to_numpy())
    upto = max(1, int(np.searchsorted(level, sample_docs, side="right")))
    teacher = dict(zip(by_vote.index.tolist(), posterior.tolist(), strict=True))
    rows = texts.mapInArrow(partial(_sampled_features, upto=upto), "votes long, features array<int>, shares array<float>").toArrow()
    return QualityModel(bad, good, share, _fit_scorer(rows, teacher))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with quality (double, 0 to 1, higher is better) added.

    Whole texts are scored.  A null text or one without words scores 0.  A
    column named quality in the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    docs = docs.drop("quality")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_score, shared=shared, text_col=text_col), f"{fields}, quality double")


PICK_LEVELS = 4096  # steps in which the size of the sample is chosen


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Accuracies on bad and on good texts, the share of good ones, and P(good) per kind of vote.

    ``votes`` has a row per kind and a column per heuristic: 1 good, -1 bad,
    0 none.  A heuristic looks for one fault, so at first it is taken to be
    rarely wrong on good texts and often silent about bad ones.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        n_good, n_bad = counts * good, counts * (1 - good)
        share = float((n_good.sum() + 1) / (counts.sum() + 2))
        # Priors worth a few documents keep rare votes from deciding alone.
        on_good = np.maximum(1 - MOST_WRONG, 1 - (n_good @ (votes < 0) + 1) / (n_good.sum() + 100))
        on_bad = (n_bad @ (votes < 0) + 4) / (n_bad.sum() + 10)
        passed = (n_bad @ (votes > 0) + 4) / (n_bad.sum() + 10)
        log = np.log(share / (1 - share)) + (votes > 0) @ np.log(on_good / passed) + (votes < 0) @ np.log((1 - on_good) / on_bad)
        good = 1 / (1 + np.exp(-np.clip(log, -30, 30)))
    return on_bad, on_good, share, good


def _unfold(votes: np.ndarray) -> np.ndarray:
    return votes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1


def _measure(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, one flag per heuristic and word, and hashed features per word."""
    words = split_words(texts)
    n = len(words.starts)
    again = np.zeros(n, dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    runs = combine(words.hashes, 5)
    order = np.argsort(runs + words.doc[: len(runs)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    twin = order[1:][(runs[order[1:]] == runs[order[:-1]]) & (words.doc[order[1:]] == words.doc[order[:-1]])]
    repeated = np.zeros(n, dtype=bool)
    repeated[twin] = True
    kind = _KIND[words.data]
    capital = np.concatenate([[0], np.cumsum(kind == ord("A"))])
    small = np.concatenate([[0], np.cumsum(kind == ord("a"))])
    count = lambda sums: sums[words.ends] - sums[words.starts]
    last = words.data[words.ends - 1] if n else words.data[:0]
    odd = count(capital) + count(small) + (_KIND[last] == ord(".")) < words.ends - words.starts
    flags = np.stack([again, repeated, _SYMBOL[last], (count(capital) > 1) & (count(small) == 0), odd, words.ends - words.starts > 30])
    # The shape of a word is its kinds of byte, each run written once.
    new = np.ones(len(kind), dtype=bool)
    new[1:] = kind[1:] != kind[:-1]
    new[words.starts] = True
    place = np.concatenate([[0], np.cumsum(new)])
    shape = hash_spans(kind[new], place[words.starts], place[words.ends])
    before = np.roll(shape, 1)
    marks = (flags * (1 << np.arange(len(flags)))[:, None]).sum(axis=0).astype(np.uint64)
    features = np.stack([shape, mix(before) + shape, mix(marks + np.uint64(1))], axis=1) % np.uint64(BUCKETS - 1)
    return words, flags, features.astype(np.int64)


def _votes(words: Words, flags: np.ndarray, rows: int) -> np.ndarray:
    sizes = np.maximum(np.diff(words.bounds), 1)
    total = np.zeros(rows, dtype=np.int64)
    for k, (good, bad) in enumerate(HEURISTICS.values()):
        share = np.bincount(words.doc, flags[k], minlength=rows) / sizes
        total += 3**k * (1 + (share <= good).astype(np.int64) - (share >= bad))
    return total


def _pick(words: Words, rows: int) -> np.ndarray:
    """A number below PICK_LEVELS that depends on the text alone."""
    total = np.zeros(rows, dtype=np.uint64)
    np.add.at(total, words.doc, words.hashes)
    return (mix(total) % np.uint64(PICK_LEVELS)).astype(np.int64)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, limit=SLICE_BYTES):
        words, flags, _ = _measure(batch.column("text"))
        some = np.diff(words.bounds) > 0
        yield pa.RecordBatch.from_arrays([pa.array(_votes(words, flags, len(some))[some]), pa.array(_pick(words, len(some))[some])], ["votes", "picked"])


def _sampled_features(batches: Iterator[pa.RecordBatch], upto: int) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, limit=SLICE_BYTES):
        words = split_words(batch.column("text"))
        picked = np.flatnonzero((np.diff(words.bounds) > 0) & (_pick(words, batch.num_rows) < upto))
        texts = batch.column("text").take(pa.array(picked))
        words, flags, features = _measure(texts)
        key, counts = np.unique(words.doc.repeat(FEATURES_PER_WORD) * BUCKETS + features.ravel(), return_counts=True)
        cuts = np.searchsorted(key, np.arange(len(texts) + 1) * BUCKETS).astype(np.int32)
        shares = counts / np.diff(words.bounds)[key // BUCKETS]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(_votes(words, flags, len(texts))),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array((key % BUCKETS).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(shares.astype(np.float32))),
            ],
            ["votes", "features", "shares"],
        )


def _fit_scorer(rows: pa.Table, teacher: dict[int, float], rounds: int = 300, rate: float = 0.5) -> np.ndarray:
    """Logistic regression on shares of features, by gradient steps scaled per feature."""
    weights, slopes = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    if not rows.num_rows:
        return weights
    rows = rows.combine_chunks()
    target = np.array([teacher[v] for v in rows.column("votes").to_pylist()])
    features, shares = (rows.column(c).combine_chunks() for c in ("features", "shares"))
    doc = np.repeat(np.arange(len(target)), features.value_lengths().to_numpy())
    feature, share = features.flatten().to_numpy(), shares.flatten().to_numpy()
    for _ in range(rounds):
        score = np.bincount(doc, weights[feature] * share, minlength=len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.bincount(feature, error[doc] * share, minlength=BUCKETS) / len(target) + 1e-6 * weights
        slope[-1] = error.mean()
        slopes += slope**2
        weights -= rate * slope / np.sqrt(slopes)
    return weights


def _score(batches: Iterator[pa.RecordBatch], shared, text_col: str) -> Iterator[pa.RecordBatch]:
    weights = shared.value
    for batch in row_slices(batches, text_col, SLICE_BYTES):
        words, _, features = _measure(batch.column(batch.schema.get_field_index(text_col)))
        sizes = np.diff(words.bounds)
        total = np.bincount(words.doc, weights[features].sum(axis=1), minlength=len(sizes)) / np.maximum(sizes, 1) + weights[-1]
        score = np.where(sizes > 0, 1 / (1 + np.exp(-np.clip(total, -30, 30))), 0.0)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "quality"])
