"""Session construction and shared folder lookup."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "leadlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is pinned so date functions are reproducible.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, name: str) -> str:
    """Folder for tables the jobs write, on storage every executor can reach.

    Looks up ``leadlens.store.dir``, then the cluster's ``spark.checkpoint.dir``
    (or the context's checkpoint folder), then ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("leadlens.store.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/leadlens/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there, so that a lost executor costs little.

    A local session without a folder gets a temporary one; on a cluster,
    `spark.checkpoint.dir` has to name one that all executors share.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="leadlens-checkpoint-"))
    return df.checkpoint()


def materialize_large(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for rows that grow with the input: joins with them shuffle both sides.

    Sizes are guessed from compressed files, so millions of narrow rows may pass
    for a table small enough to be sent whole through the Spark driver.
    """
    return materialize(df).hint("merge")
