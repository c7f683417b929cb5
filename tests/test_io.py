"""Export-file parsing, import, snapshots, schema evolution and CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from leadlens.functions.text import canonical_header


def _python_parse(content: str):
    text = content.lstrip("﻿")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    return rows[0], rows[1:]


def test_headers_canonical(spark):
    df = spark.createDataFrame([(h,) for h in [" Email Address ", "Phone #", "Guest Count", "Created", "BOX KEY",
                                               "PHONE NUMBER", "email"]], "h string")
    got = [r[0] for r in df.select(canonical_header(F.col("h"))).collect()]
    assert got == ["email", "phone_number", "number_of_guests", "inquiry_date", "box_key", "phone_number", "email"]
