"""Versioned Parquet tables: each write adds a new version; readers take the newest.

A table folder holds ``version=<n>-<attempt>`` subfolders. Writing never deletes or
rewrites an earlier version, so a reader in the middle of a write still sees a complete
table, and a failed write leaves the previous version current. A version counts once
Spark has committed it (its ``_SUCCESS`` marker exists); an attempt that died half-way
is ignored. Folder listing goes through the Hadoop file system of the session, so the
same code works on HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_dir: str, after: int = 0) -> dict[int, str]:
    """Committed version number -> its folder, for versions later than ``after``."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    jvm = spark.sparkContext._jvm
    found: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(_PREFIX)):
            continue
        number = name[len(_PREFIX):].split("-", 1)[0]
        if number.isdigit() and int(number) > after and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(number), status.getPath().toString())
    return found


def stored_bytes(spark: SparkSession, folders: list[str]) -> int:
    """Size of all files in the folders."""
    return sum(fs.getContentSummary(path).getLength() for fs, path in (_fs(spark, folder) for folder in folders))


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as the given version in a fresh attempt folder."""
    path = f"{table_dir.rstrip('/')}/{_PREFIX}{version:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next version of the table and return the written table."""
    spark = df.sparkSession
    versions = committed_versions(spark, table_dir)
    path = write_version(df, table_dir, (max(versions) + 1) if versions else 1)
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of the table, or None if it has none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(versions[max(versions)])
