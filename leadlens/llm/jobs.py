"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.corpus import read_table, word_count
from leadlens.llm.decontaminate import benchmark_leaks
from leadlens.llm.exact import label_repeats
from leadlens.llm.language_model import score_texts
from leadlens.llm.mixing import mix_sources
from leadlens.llm.neighbours import nearest_neighbours
from leadlens.llm.passages import find_repeats
from leadlens.llm.phrases import find_collocations
from leadlens.llm.prefixes import build_trie, graft_openings
from leadlens.llm.quality import score_quality
from leadlens.llm.secrets import report_secrets
from leadlens.llm.simhash import near_duplicates
from leadlens.llm.toxicity import score_toxicity


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs, F.col("size")).select("row.doc_id", "size", "source_size", "target",
                                                   (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return label_repeats(read_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and the groups of documents that they link."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is a good one."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold near copies of benchmark items."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return report_secrets(read_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under word counts and under a language model."""
    return score_texts(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that documents share."""
    return find_repeats(read_table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Trie of the turns that conversations open with, once up to five turns come from the first of each hundred."""
    return build_trie(graft_openings(read_table(spark, folder, "conversations"), group=100, spread=6))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases whose words belong together, the best of each language."""
    return find_collocations(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"))
