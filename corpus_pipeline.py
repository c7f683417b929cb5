"""From raw documents to a training mix: the stages in order, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.corpus import read_table, shared_folder, word_count
from leadlens.llm.decontaminate import drop_leaks
from leadlens.llm.exact import drop_repeats
from leadlens.llm.mixing import mix_sources, repeat_rows
from leadlens.llm.quality import keep_good
from leadlens.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_equal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the latest."""
    return drop_repeats(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that SimHash links."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for, numbered by `copy`."""
    return repeat_rows(mix_sources(docs, word_count()))


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", drop_equal_documents),
    ("near duplicates", drop_similar_documents),
    ("benchmark leaks", drop_benchmark_documents),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each result is written as Parquet and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
