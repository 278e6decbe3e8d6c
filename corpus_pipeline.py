"""Prepares the documents of a folder for training a language model.

The stages run in order; each works on what the one before has kept, written
as Parquet in between:

1. ``language``: drop texts without a recognisable language.
2. ``near_duplicates``: keep one document of each group of near copies.
3. ``repeated_passages``: cut passages that occur earlier in the corpus.
4. ``benchmark``: drop documents that contain an item of the benchmark.
5. ``mix``: repeat documents so that languages get their target shares.

Documents without an id, or with the same id, go through all stages like the others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.decontamination import find_benchmark_items
from grossnet.llm.language_id import UNKNOWN, identify_languages, train_languages
from grossnet.llm.mixing import mix_domains, repeat_documents
from grossnet.llm.near_duplicates import near_duplicates
from grossnet.llm.queries import LANGUAGE_TARGETS
from grossnet.llm.repeated_passages import remove_repeated_passages
from grossnet.session import checkpoint_dir


def with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` with row_id: the id, or a hash of the whole row where that is null or shared.

    Such a hash is 2**62 or more, so documents with an id of their own come
    first.  Equal rows share their hash and count as one document.
    """
    own = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    shared = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("shared_id")).count().where("count > 1").select("shared_id")
    if shared.isEmpty():
        return docs.withColumn("row_id", F.coalesce(F.col("doc_id").cast("long"), own))
    unique = F.when(F.col("shared_id").isNull(), F.col("doc_id").cast("long"))
    return docs.join(shared, F.col("doc_id") == F.col("shared_id"), "left").withColumn("row_id", F.coalesce(unique, own)).drop("shared_id")


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language, which fills ``lang`` where it was unknown.

    Texts that are null or have no letter are dropped.
    """
    found = identify_languages(docs, train_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents that share an id are told apart by their rows.  One without an id
    of its own stays if no other of its group has one, and then only one such does.
    """
    rows = with_row_id(docs)
    kept = near_duplicates(rows, id_col="row_id").where("kept").select(F.col("doc_id").alias("row_id")).distinct()
    return rows.join(kept, "row_id", "left_semi").dropDuplicates(["row_id"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left are dropped."""
    left = remove_repeated_passages(with_row_id(docs), id_col="row_id").where("n_words > n_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    rows = with_row_id(docs)
    found = find_benchmark_items(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row_id")
    return rows.join(found.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents, each repeated as often as the target shares of the languages ask for."""
    rows = with_row_id(docs)
    rates = mix_domains(rows, docs, LANGUAGE_TARGETS, domain_col="lang", id_col="row_id")
    return repeat_documents(rows, rates, id_col="row_id").select(docs.columns)


STAGES = [
    ("language", language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each run writes to a new shared folder."""
    out = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
