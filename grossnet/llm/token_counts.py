"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.words import row_slices

BATCH_BYTES = 256 << 10  # texts handed to the encoder at once
CACHED_PIECES = 400_000  # counts of short pieces a task remembers
LONG_PIECE = 64
_PIECE = re.compile(r"[^\x20\x09-\x0D]+")


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, by default
    word_bpe_49k.json in the folder named by TOKENIZER_DIR.  Counts are those
    of the library for the whole text, without begin or end tokens and without
    truncation.  A null text counts as empty.  Repeated rows each get a row.

    If the tokenizer drops white space, a space or line break is a safe place
    to cut: texts are then counted as the sum of their pieces, and a piece
    seen before is not encoded again.  Otherwise each text is encoded whole.
    """
    path = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    definition = docs.sparkSession.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(partial(_count, definition=definition), f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _count(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    encoder = Tokenizer.from_str(definition.value)
    encoder.no_truncation()
    encoder.no_padding()
    known: dict[str, int] | None = {} if drops_spaces(encoder) else None
    for batch in row_slices(batches):
        texts = batch.column("text").to_pylist()
        counts = encoded_lengths(encoder, texts) if known is None else [piece_sum(encoder, text, known) for text in texts]
        sizes = [len(text.encode()) for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def drops_spaces(encoder) -> bool:
    """Whether white space never joins or makes a token."""
    ids = [encoder.encode(text, add_special_tokens=False).ids for text in ("a", "b", " a\n\t b ", "\n")]
    return ids[2] == ids[0] + ids[1] and not ids[3]


def encoded_lengths(encoder, texts: list[str]) -> list[int]:
    """Tokens of each text, encoded in batches of about equal bytes."""
    counts: list[int] = []
    ends = np.cumsum([len(text) for text in texts])
    while len(counts) < len(texts):
        done = len(counts)
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + BATCH_BYTES, "right")))
        counts += [len(encoding) for encoding in encoder.encode_batch_fast(texts[done:upto], add_special_tokens=False)]
    return counts


def piece_sum(encoder, text: str, known: dict[str, int]) -> int:
    """Tokens of a text as the sum of its space-free pieces."""
    pieces = _PIECE.findall(text)
    new = list({piece for piece in pieces if piece not in known})
    if new:
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = list(set(pieces))
        known.update(zip(new, encoded_lengths(encoder, new), strict=True))
    total = sum([known[piece] for piece in pieces])
    for piece in new:
        if len(piece) > LONG_PIECE:
            del known[piece]
    return total
