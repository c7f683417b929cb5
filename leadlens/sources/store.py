"""Versioned tables on shared storage.

A table is a folder of immutable versions ``<root>/v=<version>/``.  A version
is written in one Spark job and becomes visible when the job commits its
``_SUCCESS`` marker, so readers never see a half-written version and earlier
versions are never changed.  Version names sort in time order.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def new_version(ts: _dt.datetime | None = None) -> str:
    ts = ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_name(ts: _dt.datetime) -> str:
    """Deterministic version name for a given timestamp."""
    return ts.strftime("%Y%m%dT%H%M%S%f")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of a table, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(name[len(VERSION_PREFIX):])
    return sorted(found)


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"


def write_version(df: DataFrame, root: str, version: str | None = None, parts_by: str | None = None) -> str:
    """Write ``df`` as a new version, in one folder per value of ``parts_by`` if given; return the version name."""
    version = version or new_version()
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(parts_by) if parts_by else writer).parquet(version_path(root, version))
    return version


def part_paths(spark: SparkSession, root: str, version: str) -> dict[str, str]:
    """Folders of a version that was written in parts, by name (``column=value``)."""
    fs, p = _fs(spark, version_path(root, version))
    return {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory() and "=" in s.getPath().getName()}


def read_version(spark: SparkSession, root: str, version: str | None = None) -> DataFrame | None:
    """Read one version (default: the latest); None when the table has none."""
    if version is None:
        vs = versions(spark, root)
        if not vs:
            return None
        version = vs[-1]
    return spark.read.parquet(version_path(root, version))


def publish(df: DataFrame, root: str, version: str | None = None) -> DataFrame:
    """Write a new version and return it read back, which also cuts the lineage."""
    spark = df.sparkSession
    v = write_version(df, root, version)
    return spark.read.parquet(version_path(root, v))
