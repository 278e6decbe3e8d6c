"""Texts packed with zstd, so that moving them between tasks costs less disk."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from grossnet.llm.words import row_slices


def pack_texts(texts: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of ``texts``, and its text column as packed (binary)."""
    fields = ", ".join(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in keep)
    return texts.mapInArrow(partial(_pack, keep=keep), f"{fields}, packed binary")


def _pack(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=1)
    for batch in row_slices(batches):
        packed = [packer.compress(text.as_py().encode()) if text.is_valid else None for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(packed, pa.binary())], [*keep, "packed"])


def unpack(packed: pa.Array, limit: int) -> Iterator[tuple[pa.Array, int]]:
    """Texts of a column in runs of about ``limit`` bytes, with the row of each run's first."""
    opener = zstandard.ZstdDecompressor()
    texts, size, low = [], 0, 0
    for row, item in enumerate(packed):
        texts.append(opener.decompress(item.as_py()) if item.is_valid else None)
        size += len(texts[-1] or b"")
        if size >= limit:
            yield pa.array(texts, pa.large_binary()).cast(pa.large_string()), low
            texts, size, low = [], 0, row + 1
    if texts:
        yield pa.array(texts, pa.large_binary()).cast(pa.large_string()), low
