"""Streams with stops, restarts, late files and repeated deliveries equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from leadlens.operators.upsert import upsert_leads
from leadlens.streaming import lead_upsert


def _chunks(df, n, order):
    idx = df.withColumn("_c", F.ntile(n).over(Window.orderBy(*order)))
    return [idx.where(F.col("_c") == i).drop("_c") for i in range(1, n + 1)]


def test_stream_lead_upsert_equals_batch(spark, odd):
    rows = spark.read.parquet(f"{odd}/lead_rows.parquet")
    work = tempfile.mkdtemp(prefix="leadlens-stream-")
    src, root = f"{work}/src", f"{work}/out"
    os.makedirs(src)
    chunks = _chunks(rows, 6, ["loaded_at", "export_id", "line_no"])
    # A late chunk arrives first, and one chunk is delivered twice.
    order = [chunks[3], chunks[0], chunks[1], chunks[1], chunks[2], chunks[5], chunks[4]]
    for i, c in enumerate(order[:3]):
        c.coalesce(1).write.parquet(f"{src}/part{i}")
    q = lead_upsert.run(spark, f"{src}/*", rows.schema, root, max_files_per_trigger=1, compact_every=2)
    q.awaitTermination()
    for i, c in enumerate(order[3:], start=3):
        c.coalesce(1).write.parquet(f"{src}/part{i}")
    q = lead_upsert.run(spark, f"{src}/*", rows.schema, root, max_files_per_trigger=2, compact_every=2)
    q.awaitTermination()
    # A batch replayed after a restart must not change the state.
    writer = lead_upsert.make_batch_writer(f"{root}/state", 2)
    versions = lead_upsert.store.versions(spark, f"{root}/state/deltas")
    writer(chunks[0], lead_upsert._batch_id(versions[-1]))
    assert lead_upsert.store.versions(spark, f"{root}/state/compacted")
    got = lead_upsert.latest(spark, root)
    want = upsert_leads(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compaction_rewrites_only_touched_buckets(spark, odd):
    rows = spark.read.parquet(f"{odd}/lead_rows.parquet").where("box_key IS NOT NULL")
    root = tempfile.mkdtemp(prefix="leadlens-buckets-")
    writer = lead_upsert.make_batch_writer(f"{root}/state", compact_every=2)
    one_key = rows.where(F.col("box_key") == rows.agg(F.max("box_key")).first()[0])
    none = rows.where("false")
    for batch_id, batch in enumerate([rows, none, one_key, none, none, none, one_key]):
        writer(batch, batch_id)
    store, folder = lead_upsert.store, f"{root}/state/compacted"
    full, small, nothing = [len(store.part_paths(spark, folder, v)) for v in store.versions(spark, folder)]
    assert full > 10 and (small, nothing) == (1, 0)
    got, want = lead_upsert.latest(spark, root), upsert_leads(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_before_first_batch_is_empty_with_schema(spark, sf0001):
    root = tempfile.mkdtemp(prefix="leadlens-empty-")
    out = lead_upsert.latest(spark, root)
    want = upsert_leads(spark.read.parquet(f"{sf0001}/lead_rows.parquet"))
    assert out.count() == 0 and out.schema == want.schema
