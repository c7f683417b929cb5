"""Shared pieces of the corpus jobs: word counting, row keys, cutting lineage, label rows."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Stands for a null document id where a key must not be null.
NO_ID = -(2**63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, a null one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo the divisor; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor, F.lit(-1))


def _checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session without one gets a temporary folder, which only a local master
    can share with its executors.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="leadlens-checkpoint-"))
    return context.getCheckpointDir()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for tables that executors write and read."""
    return f"{_checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there.

    Later steps read the written rows, so a lost executor costs no more than
    the tasks it ran.
    """
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def keep_rows(docs: DataFrame, keys: dict[str, Column], keep: DataFrame) -> DataFrame:
    """The documents whose keys are in `keep`, one row for each; all columns stay as they are.

    `keys` names non-null expressions over the documents.  Rows that agree in
    all of them are taken for repeats of one document.
    """
    names = list(keys)
    rows = docs.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in keys.items()))
    nth = F.row_number().over(Window.partitionBy(*names).orderBy(*names))
    return rows.join(keep.select(*names), names, "left_semi").withColumn("nth", nth).where("nth = 1").select("row.*")


def with_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The labelled documents that may be learned from, with their 0/1 label.

    A quarter of the ids is held out for measuring.  Of repeated labels of a
    document the larger counts.  All columns of `docs` may be shuffled, so it
    should hold no more than is learned from.
    """
    known = labels.where(F.col(label).isNotNull() & (remainder("doc_id", 4) != 2))
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    return docs.where(remainder("doc_id", 4) != 2).join(known, "doc_id")


def sum_cells(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the rows (cell, value) of all partitions by cell; the driver gets one value a cell."""
    sums = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size)
    out[sums["cell"].to_numpy("i8")] = sums["value"]
    return out
