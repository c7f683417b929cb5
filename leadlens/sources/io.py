"""Table reads with equality filters and CSV export."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equality_filter(**filters) -> Column:
    """AND of exact equality filters; a value of None or 'All' means no filter."""
    cond = F.lit(True)
    for column, value in filters.items():
        if value is None or value == "All":
            continue
        cond = cond & (F.col(column) == F.lit(value))
    return F.coalesce(cond, F.lit(False))


# Writing and reading back with these gives the same values: padding, quotes, line breaks, microseconds.
# CSV can't tell an empty text from a missing one, so both read back as null; merged leads have no empty texts.
CSV_FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_csv(df: DataFrame, path: str, score: str | None = None, key: str = "box_key") -> DataFrame:
    """Write ``df`` as a CSV folder with a header, sorted by score descending when given.

    The sort is a range-partitioned global sort, so part files concatenated in
    name order hold the rows in score order.  ``line_no`` numbers the written
    rows from 1 in that order.  Returns the written rows read back.
    """
    from leadlens.operators.ranking import descending, global_index

    if score is not None:
        order = [F.col(score).isNull(), descending(score), F.col(key)]
    else:
        order = [F.col(key)]
    # Numbering reads the rows several times (count, boundary sample, numbering); keep them
    # for the duration of the write only, since the result is read back from the files.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    numbered = global_index(kept, order, "line_no").withColumn("line_no", F.col("line_no") + 1)
    ordered = numbered.orderBy("line_no")
    ordered.write.mode("errorifexists").options(**CSV_FORM, quoteAll=True).csv(path)
    kept.unpersist()
    spark = df.sparkSession
    return spark.read.options(**CSV_FORM, multiLine=True).schema(ordered.schema).csv(path)
