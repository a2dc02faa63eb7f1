"""Keyed tables that streams keep current by writing only what changed.

A micro-batch adds its rows as a version of their own below ``changes``; readers take the
newest row of each key. Once the changes since the last merged version weigh as much as that
version, all rows are merged into a new one below ``merged``. So what a stream writes stays in
proportion to its changes, however large the table grows, and readers open few folders.

The micro-batch id fixes the version number. A batch that is replayed after a restart finds
its version committed and is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from dirloom.sources.snapshots import committed_versions, stored_bytes, write_version

VERSION = "_version"
# Changes are merged after so many batches at the latest.
MOST_CHANGES = 100


def _folders(spark: SparkSession, table_dir: str) -> tuple[list[str], list[str]]:
    """The last merged version (none or one folder) and the changes since, oldest first."""
    merged = committed_versions(spark, f"{table_dir}/merged")
    last = max(merged, default=0)
    changes = committed_versions(spark, f"{table_dir}/changes", after=last)
    return ([merged[last]] if merged else []), [changes[version] for version in sorted(changes)]


def _newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    first = [*order, VERSION]
    rest = [name for name in rows.columns if name not in {*keys, *first}]
    return rows.groupBy(*keys).agg(F.max(F.struct(*first, *rest)).alias("row")).select(*keys, "row.*").select(rows.columns)


def has_batch(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether the micro-batch is in the table already."""
    return bool(committed_versions(spark, f"{table_dir}/changes", after=batch_id).get(batch_id + 1))


def upsert_batch(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str], order: Sequence[str] = ()) -> None:
    """Add the rows of a micro-batch, which hold complete new values of their keys.

    Of several rows of a key, the one with the greatest ``order`` columns counts, and among
    equals that of the latest batch. Without ``order`` the latest batch always wins, and a
    batch must not repeat a key.
    """
    spark = batch.sparkSession
    if has_batch(spark, table_dir, batch_id):
        return
    rows = batch.withColumn(VERSION, F.lit(batch_id + 1).cast("long"))
    write_version(_newest(rows, keys, order) if order else rows, f"{table_dir}/changes", batch_id + 1)
    merged, changes = _folders(spark, table_dir)
    weighty = stored_bytes(spark, changes) >= stored_bytes(spark, merged)
    if len(changes) > 1 and (weighty or len(changes) >= MOST_CHANGES):
        write_version(_newest(spark.read.parquet(*merged, *changes), keys, order), f"{table_dir}/merged", batch_id + 1)


def current_rows(spark: SparkSession, table_dir: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame | None:
    """The newest row of each key, or None for a table without any batch.

    ``keys`` and ``order`` are those that the batches were added with.
    """
    merged, changes = _folders(spark, table_dir)
    if not merged and not changes:
        return None
    rows = spark.read.parquet(*merged, *changes)
    return (_newest(rows, keys, order) if len(merged + changes) > 1 else rows).drop(VERSION)
