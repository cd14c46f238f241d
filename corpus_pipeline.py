"""Turns raw documents into a training mix, one stage after the other.

Each stage gets the documents that the one before kept, writes its own as Parquet, and the next
reads them from there. ``run`` returns the documents of the mix with their number of copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.decontamination import drop_contaminated
from churnlens.llm.language import drop_unidentified, train_language
from churnlens.llm.mixing import take_mix
from churnlens.llm.passages import drop_repeated_passages
from churnlens.llm.simhash import drop_near_duplicates
from churnlens.sources.tables import checkpoint_folder, read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    return drop_unidentified(docs, train_language(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones, except those of which nothing is left."""
    return drop_repeated_passages(docs).where("text != ''")


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix and how often each counts."""
    return take_mix(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark", benchmark_passages),
    ("mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of ``sf_dir``. Their tables lie in a new folder beside
    the session's checkpoints, which all executors share. A stage's table is emptied once the next one
    stands, so that only the result takes up space."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        if number:
            spark.createDataFrame([], docs.schema).write.mode("overwrite").parquet(f"{folder}/{number - 1}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
