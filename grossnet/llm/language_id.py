"""Language identification from words, with character n-grams for unseen words.

A known word scores by its log frequency in each language.  A word the model
has not seen backs off to the longest character n-grams that it knows, then to
shorter ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.words import row_slices

ORDERS = (4, 3, 2, 1)
UNKNOWN = "und"
CACHED_WORDS = 400_000  # unseen words a task remembers
_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel(NamedTuple):
    """Log probabilities per language: of words, and of n-grams marked by word ends."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray  # one row per entry, one column per language


def train_languages(
    labelled: DataFrame, docs_per_language: int = 4000, words: int = 100_000, grams: int = 100_000, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learn word and n-gram frequencies from texts with a known language.

    The model is fitted on a sample of about ``docs_per_language`` documents
    of each language, picked by a hash of the text, and keeps the ``words``
    and ``grams`` entries that are most frequent in any language, each with
    its counts in all of them, so both its cost and its size are bounded.
    Rows without text or language are ignored.  Without any labelled row every text is ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.lower(text_col).alias("text")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    found = sample.select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"))).alias("entry")).groupBy("lang", "entry").agg(F.count("*").alias("n")).cache()
    marked = F.concat(F.lit("<"), F.col("entry"), F.lit(">"))
    pieces = F.flatten(F.array(*[F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - order + 1, F.lit(1))), lambda i, order=order: F.substring(marked, i, F.lit(order))) for order in ORDERS]))
    parts = found.select("lang", F.explode(pieces).alias("entry")).groupBy("lang", "entry").agg(F.count("*").alias("n"))
    languages = sorted(sizes)
    tables = [_log_frequencies(table, limit, languages) for table, limit in ((found, words), (parts, grams))]
    found.unpersist()
    (known, first), (known_parts, second) = tables
    return LanguageModel(languages, known, {gram: row + len(known) for gram, row in known_parts.items()}, np.vstack([first, second]))


def _log_frequencies(counts: DataFrame, limit: int, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    totals = {row["lang"]: row["total"] for row in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    total = F.element_at(F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]), F.col("lang"))
    by_language = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    found = counts.withColumn("share", F.col("n") / total).groupBy("entry").agg(F.max("share").alias("share"), *by_language)
    # Columns take far less of the driver's memory than a row object for each entry.
    top = found.orderBy(F.desc("share"), "entry").limit(limit).drop("share").toArrow()
    entries = {entry: row for row, entry in enumerate(top.column("entry").to_pylist())}
    seen = np.stack([top.column(f"n{i}").to_numpy() for i in range(len(languages))], axis=1) + 0.1
    return entries, np.log(seen / np.array([totals.get(lang, 1) for lang in languages])).astype(np.float32)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred (string) and lang_score (double, 0 to 1) added.

    Whole texts are scored.  ``lang_pred`` is ``und`` with score 0 for a null
    text or one without a letter; ties go to the first language by name.
    Columns of these names in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    docs = docs.drop("lang_pred", "lang_score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_identify, shared=shared, text_col=text_col), f"{fields}, lang_pred string, lang_score double")


def _identify(batches: Iterator[pa.RecordBatch], shared, text_col: str) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(LanguageModel(*shared.value))
    for batch in row_slices(batches, text_col):
        found = [scorer.language(text) for text in batch.column(batch.schema.get_field_index(text_col)).to_pylist()]
        added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "lang_score"])


class Scorer:
    """Scores texts, remembering the rows of unseen words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.size = len(model.scores)
        self.table = np.vstack([model.scores, np.zeros((CACHED_WORDS, len(model.languages)), np.float32)])
        self.rows = dict(model.words)

    def language(self, text: str | None) -> tuple[str, float]:
        """Most likely language of a text and its posterior probability."""
        words = _WORD.findall(text.lower()) if text else []
        if not self.model.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        if self.size + len(set(words)) > len(self.table):  # start the memory anew
            self.rows, self.size = dict(self.model.words), len(self.model.scores)
        known, total = self.rows, np.zeros(len(self.model.languages))
        picked = []
        for word in words:
            row = known.get(word)
            if row is None:
                if self.size == len(self.table):
                    total += self.backed_off(word)
                    continue
                row = known[word] = self.size
                self.table[row] = self.backed_off(word)
                self.size += 1
            picked.append(row)
        total += self.table[picked].sum(axis=0)
        weights = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.model.languages[best], float(weights[best] / weights.sum())

    def backed_off(self, word: str) -> np.ndarray:
        """Mean score of the longest n-grams that the model knows."""
        marked = f"<{word}>"
        for order in ORDERS:
            rows = [self.model.grams[g] for i in range(len(marked) - order + 1) if (g := marked[i : i + order]) in self.model.grams]
            if rows:
                return self.model.scores[rows].mean(axis=0)
        return np.zeros(len(self.model.languages), np.float32)
