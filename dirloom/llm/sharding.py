"""Sharding by a two-pass external shuffle.

The first pass scatters records into buckets by seeded hashes: a shard by rendezvous
hashing of the key, so that one more shard only takes records into itself, and within the
shard one of as many buckets as keep each small enough for memory. The second pass puts a
bucket into a random order by a Fisher-Yates shuffle and writes it. Buckets follow each
other within their shard, so the order of a shard is random as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dirloom.llm.common import documents, fresh_folder

SHARDS = 16
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose hash with the key is highest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(shard)).alias("draw"), F.lit(shard).alias("shard")) for shard in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def record_bytes(text: str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(df: DataFrame, folder: str, shards: int = SHARDS, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Write all rows to ``folder`` as Parquet, one subfolder per ``shard``, and read them back.

    Added are ``shard`` and ``slot``, the row's place in its shard, without gaps from 0.
    Rows with a null key share a shard. A rerun gives every row the same shard, and the same
    slot unless rows are equal in key and text. ``folder`` must not exist yet.
    """
    added = ["shard", "slot", "_bucket", "_order", "_place"]
    kept = df.drop(*added)
    total = kept.agg(F.sum(record_bytes(text))).first()[0] or 0
    buckets = max(1, -(-total // (shards * BUCKET_BYTES)))
    order = F.xxhash64(F.lit(seed), F.lit("order"), key, text)
    scattered = kept.withColumn("shard", shard_of(F.col(key), shards, seed)).withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)).cast("int"))
    schema = scattered.withColumn("_place", F.lit(0).cast("long")).schema

    def shuffled(table: pa.Table) -> pa.Table:
        # A canonical order first, so that the result does not depend on how rows arrived.
        table = table.sort_by([("_order", "ascending"), (key, "ascending")])
        draw = np.random.default_rng([seed, table.column("shard")[0].as_py(), table.column("_bucket")[0].as_py()])
        places = np.arange(table.num_rows)
        draw.shuffle(places)  # numpy's shuffle of an array is Fisher-Yates
        return table.take(pa.array(places)).append_column("_place", pa.array(np.arange(table.num_rows)))

    scattered.groupBy("shard", "_bucket").applyInArrow(shuffled, schema).write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    written = df.sparkSession.read.schema(schema).parquet(folder)
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard", "_bucket").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    return written.join(starts, ["shard", "_bucket"]).select(*kept.columns, "shard", (F.col("_start") + F.col("_place")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as shards; per document: size, checksum, shard, slot, and shard of one more."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return write_shards(docs, fresh_folder(spark, "shards")).select(
        "doc_id",
        record_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
