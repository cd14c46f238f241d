"""The training-data jobs: read a folder of tables, apply one operator to the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import held_out
from churnlens.llm.decontamination import benchmark_hits
from churnlens.llm.embeddings import near_vectors
from churnlens.llm.language import predict_language, train_language
from churnlens.llm.licenses import scan_licenses
from churnlens.llm.mixing import mix_sources
from churnlens.llm.passages import drop_repeated_passages
from churnlens.llm.quality import grade_quality, train_quality
from churnlens.llm.simhash import simhash_groups
from churnlens.llm.token_counts import count_tokens
from churnlens.llm.toxicity import score_toxicity, train_toxicity
from churnlens.llm.url_rules import judge_urls
from churnlens.sources.tables import read_table

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with their labels, without the fifth that is held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "quality", "toxic")
    return _documents(spark, tables_dir).select("doc_id", "text").join(labels, "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(_documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels."""
    model = train_toxicity(_labelled(spark, tables_dir))
    return score_toxicity(_documents(spark, tables_dir), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash_groups(_documents(spark, tables_dir))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier ones."""
    return drop_repeated_passages(_documents(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of its paragraphs."""
    return count_tokens(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from the given ones."""
    docs = _documents(spark, tables_dir)
    return predict_language(docs, train_language(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark."""
    return benchmark_hits(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, learnt from three: poor text, good but toxic text, good text.

    ``keep`` selects documents that are more likely than not above the lowest grade."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = train_quality(_labelled(spark, tables_dir).withColumn("grade", grade))
    return grade_quality(_documents(spark, tables_dir), model).select(
        "doc_id", held_out().alias("held_out"), "expected_grade", "at_least", (F.get("at_least", F.lit(0)) >= 0.5).alias("keep"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document names, and where."""
    return scan_licenses(_documents(spark, tables_dir))
