"""Removal of passages that occur earlier in the corpus.

A window is a run of consecutive words.  Neighbouring windows that share
their minimiser (the smallest hash among their short word runs) travel
together as one packed string, so each word is sent about three times rather
than once per window.  Equal windows have equal minimisers and therefore meet
in one bucket, where sorting finds every repeat.  Repeats within one slice of
input are settled before the shuffle, so a passage with very many copies
sends one row per slice and not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.words import combine, mix, row_slices, split_words, whole_runs

MINIMISER_WORDS = 3
SLICE_BYTES = 4 << 20
BUCKETS_PER_PARTITION = 8


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", join_all: bool = False
) -> DataFrame:
    """``docs`` without the words of passages that also start earlier.

    A word goes if a window of ``window`` words that covers it has the same
    word sequence as a window with an earlier start: in a smaller id, or
    earlier in the same document.  All windows are judged on the input.  The
    text column then holds the words left, joined by one space; a text that
    loses nothing stays as it is, unless ``join_all`` asks for that form
    everywhere.  Columns n_words and n_removed (long) are added, replacing
    columns of that name.

    A null text has no words and stays null (empty under ``join_all``).
    Repeated rows with one id are the same document and do not remove each
    other's words.  Rows without an id are left as they are.

    A bucket's windows are sorted in memory, and a partition holds about
    ``BUCKETS_PER_PARTITION`` buckets: size ``spark.sql.shuffle.partitions`` so
    that a partition holds about 100 MB of text.
    """
    session = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(session.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    packed = texts.mapInArrow(partial(_pack, n=window, buckets=buckets), "bucket long, packed binary, doc long, start long, stop long")
    ranges = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partial(_repeats_in_buckets, n=window), "doc long, start long, stop long")
    # Names that no column of the documents is likely to have.
    cuts = ranges.groupBy(F.col("doc").alias("_passage_doc")).agg(F.collect_list(F.struct("start", "stop")).alias("_passage_ranges"))
    docs = docs.drop("n_words", "n_removed")
    joined = docs.join(cuts, F.col(id_col) == F.col("_passage_doc"), "left").drop("_passage_doc")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(partial(_cut, text_col=text_col, join_all=join_all), f"{fields}, n_words long, n_removed long")


def _pack(batches: Iterator[pa.RecordBatch], n: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, limit=SLICE_BYTES):
        order = np.argsort(batch.column("doc").to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        words = split_words(batch.column("text"))
        at = whole_runs(words, n)
        if not len(at):
            continue
        row = words.doc[at]
        doc, start = batch.column("doc").to_numpy()[row], at - words.bounds[row]
        later = _later(combine(words.hashes, n)[at], combine(words.hashes, n, seed=1)[at], doc, start)
        found = _ranges(doc[later], start[later], n)
        spread = (mix(found[0].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        yield _rows(spread, [None] * len(spread), *found)

        least = _sliding_min(combine(words.hashes, MINIMISER_WORDS), n - MINIMISER_WORDS + 1)[at][~later]
        at, doc, start = at[~later], doc[~later], start[~later]
        if not len(at):
            continue
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        bucket = (mix(least[first]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first, last, bucket = first[order], last[order], bucket[order]
        raw = words.data.tobytes()
        low, high = words.starts[at[first]].tolist(), words.ends[at[last] + n - 1].tolist()
        strings = pa.RecordBatch.from_arrays(
            [pa.array(doc[first]), pa.array(start[first]), pa.array([raw[a:b] for a, b in zip(low, high, strict=True)], pa.binary())],
            ["doc", "start", "text"],
        )
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(cuts[1:], len(bucket))
        blobs = [_to_bytes(strings.slice(a, b - a)) for a, b in zip(cuts, ends, strict=True)]
        yield _rows(bucket[cuts], blobs, *([None] * len(cuts),) * 3)


def _rows(bucket, packed, doc, start, stop) -> pa.RecordBatch:
    columns = [pa.array(bucket, pa.int64()), pa.array(packed, pa.binary()), *(pa.array(x, pa.int64()) for x in (doc, start, stop))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "packed", "doc", "start", "stop"])


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _repeats_in_buckets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    names = ["doc", "start", "stop"]
    bucket, parts = None, []
    for batch in batches:
        ready = batch.filter(batch.column("packed").is_null())
        if ready.num_rows:
            yield ready.select(names)
        sent = batch.filter(batch.column("packed").is_valid())
        for number, blob in zip(sent.column("bucket").to_pylist(), sent.column("packed"), strict=True):
            if number != bucket:
                yield _repeats(parts, n)
                bucket, parts = number, []
            strings = pa.ipc.open_stream(blob.as_buffer()).read_next_batch()
            words = split_words(strings.column("text").cast(pa.large_binary()).view(pa.large_string()))
            at = whole_runs(words, n)
            row = words.doc[at]
            doc = strings.column("doc").to_numpy()[row]
            start = strings.column("start").to_numpy()[row] + at - words.bounds[row]
            parts.append((combine(words.hashes, n)[at], combine(words.hashes, n, seed=1)[at], doc, start))
    yield _repeats(parts, n)


def _repeats(parts: list[tuple[np.ndarray, ...]], n: int) -> pa.RecordBatch:
    """Ranges of the windows of a bucket that also start earlier."""
    found = (np.zeros(0, dtype=np.int64),) * 3
    if parts:
        low, high, doc, start = (np.concatenate([p[i] for p in parts]) for i in range(4))
        later = _later(low, high, doc, start)
        found = _ranges(doc[later], start[later], n)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc", "start", "stop"])


def _later(low: np.ndarray, high: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks windows whose 128-bit value also occurs at a smaller (doc, start)."""
    later = np.zeros(len(low), dtype=bool)
    order = np.argsort(low)
    same = low[order[1:]] == low[order[:-1]]
    shared = np.zeros(len(low), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    some = order[shared]
    if not len(some):
        return later
    some = some[np.lexsort((start[some], doc[some], high[some], low[some]))]
    new = np.ones(len(some), dtype=bool)
    new[1:] = (low[some[1:]] != low[some[:-1]]) | (high[some[1:]] != high[some[:-1]])
    earliest = some[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later[some] = (doc[some] != doc[earliest]) | (start[some] != start[earliest])
    return later


def _ranges(doc: np.ndarray, start: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges covered by windows, as (doc, first word, word after the last)."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + n)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return doc[first], start[first], start[last] + n


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by the position of its first one."""
    size, span, least = len(values) - width + 1, 1, values
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:size], least[width - span : width - span + size])


def _cut(batches: Iterator[pa.RecordBatch], text_col: str, join_all: bool) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, text_col):
        column = batch.schema.get_field_index(text_col)
        texts, ranges = batch.column(column), batch.column("_passage_ranges").to_pylist()
        words = split_words(texts)
        raw, counts = words.data.tobytes(), np.diff(words.bounds)
        removed = np.zeros(len(texts), dtype=np.int64)
        new = texts.to_pylist()
        for row, found in enumerate(ranges):
            if not found and not join_all:
                continue
            low, high = words.bounds[row], words.bounds[row + 1]
            keep = np.ones(high - low, dtype=bool)
            for cut in found or ():
                keep[cut["start"] : cut["stop"]] = False
            removed[row] = len(keep) - keep.sum()
            spans = zip(words.starts[low:high][keep].tolist(), words.ends[low:high][keep].tolist(), strict=True)
            new[row] = b" ".join([raw[a:b] for a, b in spans]).decode("utf-8", "replace")
        arrays = {name: batch.column(name) for name in batch.schema.names if name != "_passage_ranges"}
        arrays[text_col] = pa.array(new, pa.string())
        yield pa.RecordBatch.from_arrays([*arrays.values(), pa.array(counts), pa.array(removed)], [*arrays, "n_words", "n_removed"])
