"""Keep the leads table current while export rows arrive as a stream.

Each micro-batch is reduced per key to, for every column, the maximum of
struct(arrival order, value) over its non-null values.  That merge is
associative, commutative and idempotent, so the final state does not depend on
batch sizes, on the order files arrive in, on copies delivered twice, or on a
batch being replayed after a restart.

The state lies in buckets by a hash of the key.  A batch writes only its own
reduced rows as an immutable delta version (cost proportional to the batch, not
the table).  Every ``compact_every`` batches a compaction merges the deltas since
the previous one into the buckets that they touch and writes these buckets anew;
the newest version of every other bucket stays valid.  The published leads table
is the newest version of each bucket merged with the later deltas, without the
ordering columns; since the merge is idempotent, a delta that is also inside a
compaction does no harm.  A replayed batch whose versions already exist is
skipped, and Spark's checkpoint records which input files each batch consumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.upsert import (ARRIVAL, LEAD_EXPORT_COLUMNS, LEAD_FIELDS, LEAD_KEY_PREFIXES, typed,
                                       with_keys)
from leadlens.sources import store

ORDER = "__o"
BUCKETS = 64


def _batch_state(rows: DataFrame) -> DataFrame:
    """Per key and column: max struct(order, value) over non-null values; max loaded_at."""
    keyed = with_keys(rows, LEAD_KEY_PREFIXES, LEAD_EXPORT_COLUMNS)
    t = keyed.select("key", *ARRIVAL, *[typed(c, k) for c, k in LEAD_FIELDS])
    order = F.struct(*[F.col(a) for a in ARRIVAL])
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(order.alias("o"), F.col(c).alias("v")))).alias(c + ORDER)
            for c, _ in LEAD_FIELDS]
    state = t.groupBy(F.col("key").alias("box_key")).agg(*aggs, F.max("loaded_at").alias("last_loaded_at"))
    return state.withColumn("bucket", F.pmod(F.xxhash64("box_key"), F.lit(BUCKETS)).cast("int"))


def merge_all(parts: list[DataFrame]) -> DataFrame:
    """Merge state tables: per key and column the maximum (order, value), and the latest load."""
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return both.repartition("bucket").groupBy("bucket", "box_key").agg(
        *[F.max(c + ORDER).alias(c + ORDER) for c, _ in LEAD_FIELDS], F.max("last_loaded_at").alias("last_loaded_at"))


def published(state: DataFrame) -> DataFrame:
    """The leads table from a state version."""
    return state.select("box_key", *[F.col(c + ORDER)["v"].alias(c) for c, _ in LEAD_FIELDS], "last_loaded_at")


COMPACT_EVERY = 8


def _version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _batch_id(version: str) -> int:
    return int(version[1:13])


def _write_once(df_of, spark: SparkSession, root: str, batch_id: int, parts_by: str | None = None) -> None:
    """Write a batch's version unless it was committed before.

    Every attempt has a folder of its own, so one that was stopped half-way
    doesn't stand in the way of the next.
    """
    if all(_batch_id(v) != batch_id for v in store.versions(spark, root)):
        store.write_version(df_of(), root, f"{_version(batch_id)}-{uuid.uuid4().hex[:8]}", parts_by)


def current_state(spark: SparkSession, state_root: str, upto: int | None = None, touched_only: bool = False) -> DataFrame | None:
    """The newest version of each bucket merged with the deltas after the last compaction.

    `upto` leaves later batches out; `touched_only` leaves out the buckets that
    those deltas don't change.
    """
    root, within = f"{state_root}/compacted", lambda v: upto is None or _batch_id(v) <= upto
    compacted = [v for v in store.versions(spark, root) if within(v)]
    base_id = _batch_id(compacted[-1]) if compacted else -1
    parts = [store.read_version(spark, f"{state_root}/deltas", v)
             for v in store.versions(spark, f"{state_root}/deltas") if _batch_id(v) > base_id and within(v)]
    touched, seen = None, set()
    if touched_only:
        touched = {f"bucket={r[0]}" for part in parts for r in part.select("bucket").distinct().collect()}
    for version in reversed(compacted):
        paths = store.part_paths(spark, root, version)
        newest = paths.keys() - seen
        chosen = sorted(paths[name] for name in (newest if touched is None else newest & touched))
        if chosen:
            parts.append(spark.read.option("basePath", store.version_path(root, version)).parquet(*chosen))
        seen |= newest
    return merge_all(parts) if parts else None


def make_batch_writer(state_root: str, compact_every: int = COMPACT_EVERY):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_once(lambda: _batch_state(batch), spark, f"{state_root}/deltas", batch_id)
        if (batch_id + 1) % compact_every == 0:
            _write_once(lambda: current_state(spark, state_root, batch_id, touched_only=True), spark,
                        f"{state_root}/compacted", batch_id, parts_by="bucket")
    return write_batch


def run(spark: SparkSession, source: str, schema, root: str, max_files_per_trigger: int | None = None,
        available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start (or resume) the stream from ``source`` into ``root``; returns the streaming query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    writer = (rows.writeStream.foreachBatch(make_batch_writer(f"{root}/state", compact_every))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The published leads table; empty (with its schema) before the first batch."""
    state = current_state(spark, f"{root}/state")
    if state is None:
        from leadlens.operators.upsert import upsert_leads

        empty = spark.createDataFrame([], "export_id bigint, line_no bigint, loaded_at timestamp_ntz, exported_at timestamp_ntz, "
                                          + ", ".join(f"{c} string" for c in LEAD_EXPORT_COLUMNS[2:]))
        return upsert_leads(empty)
    return published(state)


# Folder layout of the stream's state; part of the stream's folder name so that a
# checkpoint is never resumed against a state written in another layout.
LAYOUT = f"buckets-{BUCKETS}"


def stream_root(base: str, source: str) -> str:
    return f"{base}/{hashlib.sha1(f'{source}|{LAYOUT}'.encode()).hexdigest()[:12]}"
