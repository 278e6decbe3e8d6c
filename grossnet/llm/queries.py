"""The operators applied to a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.centroid_clusters import cluster_vectors
from grossnet.llm.decontamination import find_benchmark_items
from grossnet.llm.fingerprints import fingerprint_versions
from grossnet.llm.language_id import identify_languages, train_languages
from grossnet.llm.mixing import mix_domains
from grossnet.llm.near_duplicates import near_duplicates
from grossnet.llm.neighbours import with_next_text
from grossnet.llm.quality import score_quality, train_quality
from grossnet.llm.repeated_passages import remove_repeated_passages
from grossnet.llm.token_counts import count_tokens
from grossnet.llm.toxicity import score_toxicity, train_toxicity
from grossnet.llm.url_rules import SiteRule, judge_urls
from grossnet.llm.vector_codes import encode_vectors
from grossnet.llm.vector_search import nearest_vectors

SITE_RULES = (
    SiteRule("org/", "allow"),
    SiteRule("example.org/es/", "block"),
    SiteRule("example.org/en/1", "block"),
    SiteRule("com/fr/", "allow"),
    SiteRule("com/de/", "block"),
)

# Share of the tokens that each language should have in the mix.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def verdicts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on two-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=2)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    left = remove_repeated_passages(docs, join_all=True)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, exactly or nearly."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that languages get their target shares."""
    docs = _table(spark, folder, "documents")
    return mix_domains(docs, docs, LANGUAGE_TARGETS, domain_col="lang")


def fingerprints_of_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document beside those of an edited version and of the next document.

    The edit replaces the last quarter of the text by the beginning of the
    next document.
    """
    pairs = with_next_text(_table(spark, folder, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 4)), substring(next_text, 1, int(n_chars div 4)))")
    rows = pairs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    found = fingerprint_versions(rows, "text", ["edited", "next_text"])
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", F.col("edited_likeness").alias("near_edited"), F.col("next_text_likeness").alias("near_next"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def neighbours_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def clusters_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def codes_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every vector, and the error it makes."""
    return encode_vectors(_table(spark, folder, "embeddings"))
