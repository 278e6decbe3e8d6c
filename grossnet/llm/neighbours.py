"""Pairs every document with the next one by id, without ordering all in one task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.words import row_slices

PARTS_PER_PARTITION = 4
_LAST = np.iinfo(np.int64).max
_PACKED = "part int, borrowed boolean, place long, doc_id long, packed binary"


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text, next_text.

    ``next_text`` is the text of the next larger id; after the last comes the
    first.  Null texts count as empty.  Rows of one id follow each other in an
    order that depends on their texts alone; rows without an id come last.

    Ids are dealt over ranges that hold about as many documents each.  The
    first document of a range also travels to the range before it.
    """
    ids = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("place"))
    parts = PARTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit(k / parts) for k in range(1, parts)])
    cuts = ids.agg(F.percentile_approx("place", steps, F.lit(10 * parts)).alias("cuts")).first()["cuts"]
    # The cuts are approximate, and of large ids not even ids; each range opens
    # with the smallest id that lies in it.
    firsts = ids.mapInArrow(partial(_firsts, cuts=np.unique(np.array(cuts or [], dtype=np.int64))), "part int, place long")
    opens = np.array(sorted(row["place"] for row in firsts.groupBy("part").agg(F.min("place").alias("place")).collect()) or [0], dtype=np.int64)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    dealt = texts.mapInArrow(partial(_deal, opens=opens), _PACKED).repartition("part").sortWithinPartitions("part", "borrowed", "place", "packed")
    return dealt.mapInArrow(_pair, "doc_id long, text string, next_text string")


def _firsts(batches: Iterator[pa.RecordBatch], cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The smallest id that a task sees in each range between cuts."""
    least, seen = np.full(len(cuts) + 1, _LAST), np.zeros(len(cuts) + 1, dtype=bool)
    for batch in batches:
        place = batch.column("place").to_numpy()
        part = np.searchsorted(cuts, place, side="right")
        np.minimum.at(least, part, place)
        seen[part] = True
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(least[at])], ["part", "place"])


def _deal(batches: Iterator[pa.RecordBatch], opens: np.ndarray) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=1)
    for batch in row_slices(batches):
        place = batch.column("doc_id").fill_null(_LAST).to_numpy()
        part = np.searchsorted(opens, place, side="right") - 1
        first = np.flatnonzero(opens[part] == place)
        rows = pa.array(np.concatenate([np.arange(len(place)), first]))
        parts = np.concatenate([part, (part[first] - 1) % len(opens)]).astype(np.int32)
        borrowed = np.arange(len(rows)) >= len(place)
        packed = pa.array([packer.compress(text.encode()) for text in batch.column("text").to_pylist()], pa.binary())
        arrays = [pa.array(parts), pa.array(borrowed), pa.array(place).take(rows), batch.column("doc_id").take(rows), packed.take(rows)]
        yield pa.RecordBatch.from_arrays(arrays, ["part", "borrowed", "place", "doc_id", "packed"])


def _pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opener = zstandard.ZstdDecompressor()
    waiting: tuple | None = None  # part, id and text of a document whose next one is still to come
    for batch in batches:
        ids, texts, following, size = [], [], [], 0
        columns = (batch.column(name).to_pylist() for name in ("part", "borrowed", "doc_id", "packed"))
        for part, borrowed, doc, packed in zip(*columns, strict=True):
            if borrowed and waiting is None:
                continue
            text = opener.decompress(packed)
            if waiting is not None:
                ids.append(waiting[1])
                texts.append(waiting[2])
                following.append(text)
                size += len(text)
            waiting = None if borrowed else (part, doc, text)
            if size > 4 << 20:
                yield _pairs(ids, texts, following)
                ids, texts, following, size = [], [], [], 0
        yield _pairs(ids, texts, following)


def _pairs(ids: list, texts: list[bytes], following: list[bytes]) -> pa.RecordBatch:
    strings = [pa.array(column, pa.binary()).cast(pa.string()) for column in (texts, following)]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *strings], ["doc_id", "text", "next_text"])
