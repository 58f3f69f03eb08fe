"""Numbered Parquet versions of a table under one root folder.

A version is the folder ``<root>/version=NNNNNNNNNN``; it counts once Spark
has written its ``_SUCCESS`` marker, which happens after all data files are
in place.  Writers never modify a committed version, they write the next
number; readers take the highest committed one.  Writing a version number
again overwrites it with the same deterministic content, which is what a
replayed batch does.

A table that a stream changes has a log beside its versions: folders
``<log>/batch=N`` with the changed rows of each micro-batch.  Version ``v`` of
such a table holds all batches below ``v``, so readers add only the later ones,
and :func:`compact` merges the log into a new version while they go on reading.
"""

from __future__ import annotations

import re

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:010d}"


def committed_versions(spark: SparkSession, root: str, name: str = "version") -> list[int]:
    """Numbers of the folders ``<name>=N`` below ``root`` that were written to their end."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(rf"{name}=(\d+)", st.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, version))


def with_log(spark: SparkSession, root: str, log: str) -> DataFrame | None:
    """Rows of the latest version and of the committed batches that came after it, not yet merged."""
    version = latest_version(spark, root)
    later = [f"{log}/batch={b}" for b in committed_versions(spark, log, "batch") if b >= (version or 0)]
    rows = None if version is None else read_version(spark, root, version)
    if later:
        changed = spark.read.parquet(*later)
        rows = changed if rows is None else rows.unionByName(changed.select(*rows.columns))
    return rows


def compact(spark: SparkSession, root: str, log: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the log into a new version, unless the latest one has every committed batch already."""
    batches = committed_versions(spark, log, "batch")
    if batches and batches[-1] >= (latest_version(spark, root) or 0):
        write_version(merge(with_log(spark, root, log)), root, batches[-1] + 1)
