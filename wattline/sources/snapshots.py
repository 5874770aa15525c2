"""Versioned snapshot folders, published all or nothing.

Layout under a root folder::

    <root>/<table>/v=<n>/part-*.parquet    table data of version n
    <root>/_published/<n>.json             manifest; its presence publishes version n

Every table of a version is written first; the manifest is then created under a
temporary name and renamed into place, which is atomic on HDFS-like stores, so
readers see either the previous version or the whole new one. A run stopped
before the rename leaves the old version visible, and rerunning overwrites the
unpublished folders and publishes the same version number once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def published_versions(spark: SparkSession, root: str) -> list[int]:
    fs, _, jvm = _fs(spark, root)
    marker_dir = jvm.org.apache.hadoop.fs.Path(f"{root}/_published")
    if not fs.exists(marker_dir):
        return []
    out = []
    for status in fs.listStatus(marker_dir):
        name = status.getPath().getName()
        if name.endswith(".json") and name[:-5].isdigit():
            out.append(int(name[:-5]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int:
    versions = published_versions(spark, root)
    return versions[-1] if versions else 0


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write ``tables`` as the next version under ``root`` and publish it atomically.

    Returns one row per table: table_name, version and row_count.
    """
    version = latest_version(spark, root) + 1
    counts = {}
    for name, df in sorted(tables.items()):
        path = f"{root}/{name}/v={version}"
        df.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    fs, _, jvm = _fs(spark, root)
    manifest = json.dumps({"version": version, "tables": counts}, sort_keys=True)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/_published/.{version}.json.tmp")
    final = jvm.org.apache.hadoop.fs.Path(f"{root}/_published/{version}.json")
    out = fs.create(tmp, True)
    out.write(bytearray(manifest.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish version {version} under {root}")
    rows = [(name, version, counts[name]) for name in sorted(counts)]
    return spark.createDataFrame(rows, "table_name string, version bigint, row_count bigint")


def read_published(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """The rows of ``table`` in a published version (the latest by default)."""
    version = version or latest_version(spark, root)
    if version not in published_versions(spark, root):
        raise FileNotFoundError(f"version {version} is not published under {root}")
    return spark.read.parquet(f"{root}/{table}/v={version}")
