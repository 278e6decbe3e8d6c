"""Toxicity scores from two Kneser-Ney language models, one per class.

Words are read letter by letter.  Each class has its own counts of letter runs
(up to ``ORDER`` bytes, starting no earlier than the word), and what a class
has rarely seen is smoothed through backoff counts that both classes share.
A text's score rests on the difference between its toxic and its ordinary
log-likelihood per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.hash_table import HashTable
from grossnet.llm.packed_text import pack_texts, unpack
from grossnet.llm.words import row_slices

ORDER = 5  # bytes of a letter run, the predicted one included; seven fit a key
SLICE_BYTES = 1 << 20
MERGE_ROWS = 2_000_000  # counts a task gathers before it adds them up
_BYTE = np.uint64(8)
_END = 0x20

_NEW_LINE = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())  # ends each text
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios of letter runs, and the scale that turns them into a probability.

    A run whose last byte is 0 stands for all unseen ones that begin like it.
    """

    runs: np.ndarray
    ratios: np.ndarray
    scale: np.ndarray


def train_toxicity(docs: DataFrame, labels: DataFrame, calibration_docs: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit both language models on every labelled document.

    ``labels`` has the id and a 0/1 label; rows with a null are ignored, and
    an id labelled twice counts as toxic if either row says so.  Letter runs
    are counted over all labelled texts, and the model keeps every one.  They
    are short, so new texts soon bring few that are new, and the model grows
    far slower than the documents.  One labelled document in five, or fewer so
    that they are about ``calibration_docs`` at most, is held back from the
    counts and fits the scale.  Without both classes every text scores the
    share of toxic labels.  Empty tables give every text the score 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("key")).agg(F.max(label_col).cast("int").alias("toxic"))
    texts = pack_texts(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).where("text IS NOT NULL AND key IS NOT NULL"), "key")
    one_in = max(5, -(-known.count() // calibration_docs))
    # A merge join at every size: labels grow with the documents, so they are
    # never broadcast, and each packed text moves once.
    labelled = texts.join(known.hint("merge"), "key").withColumn("held_back", F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0)
    held = labelled.where("held_back").select("packed", "toxic")
    counts = (
        labelled.where("NOT held_back")
        .mapInArrow(_count_runs, "run long, toxic long, ordinary long")
        .groupBy("run")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .toArrow()
    )
    runs_seen, toxic, ordinary = (counts.column(name).to_numpy() for name in ("run", "toxic", "ordinary"))
    model = ToxicityModel(*kneser_ney(runs_seen, toxic, ordinary), np.zeros(3))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    found = held.mapInArrow(partial(_ratios_of_packed, shared=shared), "ratio double, words long, toxic int").toArrow()
    shared.unpersist()
    return model._replace(scale=_fit_scale(*(found.column(name).to_numpy() for name in ("ratio", "words", "toxic"))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity (double, 0 to 1) added, replacing a column of that name.

    Whole texts are scored.  A null text or one without letters gets the score
    of a text that says nothing for either class.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    docs = docs.drop("toxicity")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_score, shared=shared, text_col=text_col), f"{fields}, toxicity double")


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter run of the texts: (run, row, whether a word ends).

    A run packs a byte and up to ``ORDER`` - 1 bytes before it into one
    integer, the byte itself lowest; a word ends with a space.
    """
    texts = pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), *_NEW_LINE)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    letter = _LETTER[data]
    before = np.concatenate([[False], letter[:-1]])
    at = np.flatnonzero(letter | before)
    symbols = np.concatenate([np.full(ORDER, _END, dtype=np.uint8), np.where(letter, data, np.uint8(_END))])
    # Bytes since the space that opens the word, that space included.
    opening = np.maximum.accumulate(np.where(letter & ~before, np.arange(len(data)), 0))
    depth = (at - opening[at] + 1).astype(np.int64)
    run = symbols[at + ORDER].astype(np.uint64)
    for back in range(1, ORDER):
        run |= np.where(depth >= back, symbols[at + ORDER - back], np.uint8(0)).astype(np.uint64) << np.uint64(8 * back)
    row = np.searchsorted(offsets[1:] - offsets[0], at, side="right")
    return run, row, ~letter[at]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered, rows = [], 0
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for texts, low in unpack(batch.column("packed"), SLICE_BYTES):
            run, row, _ = letter_runs(texts)
            keys, counts = np.unique(run << np.uint64(1) | (toxic[low + row] > 0).astype(np.uint64), return_counts=True)
            gathered.append((keys, counts))
            rows += len(keys)
            if rows > MERGE_ROWS:
                gathered = [_added(gathered)]
                rows = len(gathered[0][0])
                if rows > MERGE_ROWS // 2:
                    yield _as_rows(*gathered.pop())
                    rows = 0
    if gathered:
        yield _as_rows(*_added(gathered))


def _added(gathered: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([g[0] for g in gathered]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([g[1] for g in gathered])).astype(np.int64)


def _as_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    toxic = keys & np.uint64(1) == 1
    arrays = [(keys >> np.uint64(1)).view(np.int64), np.where(toxic, counts, 0), np.where(toxic, 0, counts)]
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["run", "toxic", "ordinary"])


def kneser_ney(runs: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio of the two smoothed models for every run, and for what is unseen after each context.

    After a context both classes leave some probability to the shared model.
    An unseen run gets its shared probability times that share, so its ratio is
    the ratio of the two shares.  A ratio is drawn towards zero by its standard error, so that runs with a
    few counts, most of which are chance, do not add up over a long text.
    """
    runs = runs.astype(np.uint64)
    contexts, where = np.unique(runs >> _BYTE, return_inverse=True)
    # The shared model counts in how many longer runs a shorter one occurs.
    length = np.zeros(len(runs), dtype=np.uint64)
    for k in range(1, ORDER):
        length[runs >> np.uint64(8 * k) > 0] = k
    shorter = runs & ((np.uint64(1) << length * _BYTE) - np.uint64(1))
    _, run_of, spread = np.unique(shorter, return_inverse=True, return_counts=True)
    _, context_of = np.unique(shorter >> _BYTE | length << np.uint64(56), return_inverse=True)
    backoff = spread[run_of] / np.maximum(np.bincount(context_of)[context_of], 1)
    logs, unseen, totals = [], [], []
    for counts in (toxic, ordinary):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        total = np.bincount(where, counts, minlength=len(contexts))
        kinds = np.bincount(where, counts > 0, minlength=len(contexts))
        # A context that the class lacks leaves everything to the shared model.
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(counts - discount, 0) / np.maximum(total, 1)[where] + left[where] * backoff))
        unseen.append(np.log(left))
        totals.append(discount * kinds)
    ratio = np.concatenate([logs[0] - logs[1], unseen[0] - unseen[1]])
    # The doubt about a share is that of the counts it was set aside from.
    seen = [np.concatenate(pair) for pair in zip((toxic, ordinary), totals)]
    error = np.sqrt(1 / (seen[0] + 0.5) + 1 / (seen[1] + 0.5))
    drawn = (np.sign(ratio) * np.maximum(np.abs(ratio) - error, 0)).astype(np.float32)
    return np.concatenate([runs, contexts << _BYTE]), drawn


class Scorer:
    """Log-likelihood ratios of texts; an unseen run backs off to its context, and an unseen context says nothing."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.runs = HashTable(model.runs)
        self.ratio_at = np.append(model.ratios, np.float32(0))  # the last is for -1

    def ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Summed ratio and number of words of each text."""
        run, row, ends = letter_runs(texts)
        found = self.runs.find(run)
        missing = found < 0
        found[missing] = self.runs.find(run[missing] >> _BYTE << _BYTE)
        ratio = self.ratio_at[found]
        return np.bincount(row, ratio, minlength=len(texts)), np.bincount(row, ends, minlength=len(texts)).astype(np.int64)


def _features(ratio: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Ratio per word, and the length-dependent doubt about it."""
    words = np.maximum(words, 1)
    return np.stack([np.ones(len(words)), ratio / words, 1 / np.sqrt(words)], axis=1)


def _fit_scale(ratio: np.ndarray, words: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    x, y = _features(ratio, words), (toxic > 0).astype(float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    weights = np.array([np.log(share / (1 - share)), 0.0, 0.0])
    if 0 < y.sum() < len(y):
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
            weights = weights + np.linalg.solve(curve, x.T @ (y - p) - 1e-3 * weights)
    return weights


def _ratios_of_packed(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(ToxicityModel(*shared.value))
    for batch in batches:
        for texts, low in unpack(batch.column("packed"), SLICE_BYTES):
            ratio, words = scorer.ratios(texts)
            yield pa.RecordBatch.from_arrays([pa.array(ratio), pa.array(words), batch.column("toxic").slice(low, len(texts))], ["ratio", "words", "toxic"])


def _score(batches: Iterator[pa.RecordBatch], shared, text_col: str) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(ToxicityModel(*shared.value))
    for batch in row_slices(batches, text_col, SLICE_BYTES):
        ratio, words = scorer.ratios(batch.column(batch.schema.get_field_index(text_col)))
        score = 1 / (1 + np.exp(-np.clip(_features(ratio, words) @ scorer.model.scale, -30, 30)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "toxicity"])
