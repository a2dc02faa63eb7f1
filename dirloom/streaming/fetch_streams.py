"""Structured Streaming jobs over the fetch log.

The fetch log arrives as Parquet files in a folder. Each job reads it with the declared
schema, keeps its progress and state in a checkpoint folder, and maintains a result
table:

* ``first_fetch_stream``: one row per (run, address) with its first fetch -- the batch
  ``page_snapshot_scan`` kept current. A stateful aggregation (update mode) emits the
  complete new value of every changed key, and ``foreachBatch`` adds those rows to the
  table; rows that did not change are not written again. There is no watermark: a fetch that arrives days late still lands,
  and the state holds exactly one row per result row.
* ``hourly_counts_stream``: fetches, usable and failed per (run, UTC hour) of fetch
  time, upserted the same way; late rows update their own hour.
* ``quarantine_stream``: failed fetches appended to a Parquet table through the file
  sink, whose commit log makes each fetch land exactly once, across restarts too.
* ``run_progress_stream``: per run fetches, usable pages, distinct addresses and the last
  fetch time. Streaming aggregations cannot count distinct values, so the stream keeps
  per-(run, address) partial counts (upserted like the first-fetch table) and the run
  table is re-aggregated from them after every micro-batch.
* ``profile_record_stream``: usable profile pages parsed into company records as they
  arrive, upserted as one record per (run, profile address); the most recent fetch wins.

All run with ``trigger(availableNow=True)`` by default, which drains what is there and
stops; pass another trigger for a continuously running job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirloom import schemas
from dirloom.functions.urls import canonical_url, strip_fragment
from dirloom.operators.fetch_log import fetch_reason
from dirloom.operators.html_pages import element_table, usable_pages
from dirloom.operators.profiles import extract_records
from dirloom.session import fresh_output_dir
from dirloom.sources import tables
from dirloom.sources.changes import current_rows, has_batch, upsert_batch
from dirloom.sources.stages import release

# What identifies a row in the tables that the streams keep.
ADDRESS_KEY = ("run_id", "address")
HOUR_KEY = ("run_id", "hour")
PROFILE_KEY = ("run_id", "source_url")
# Of several records of a profile, that of the latest fetch counts.
NEWEST_FETCH = ("fetched_at", "page_id")


def fetch_log_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The fetch log as a stream of rows from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schemas.FETCHED_PAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, trigger: dict | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer


def first_fetch_stream(stream: DataFrame, state_dir: str, trigger: dict | None = None):
    """Start the first-fetch job; the result table is ``<state_dir>/table``."""
    rows = stream.filter(F.col("run_id").isNotNull() & F.col("url").isNotNull()).select(
        "run_id",
        strip_fragment("url").alias("address"),
        F.struct("page_id", "fetched_at", fetch_reason().alias("reason")).alias("fetch"),
    )
    agg = rows.groupBy("run_id", "address").agg(
        F.min("fetch").alias("first"), F.count(F.lit(1)).alias("fetch_count")
    ).select(
        "run_id",
        "address",
        F.col("first.page_id").alias("page_id"),
        F.col("first.fetched_at").alias("fetched_at"),
        "fetch_count",
        F.col("first.reason").isNull().alias("usable"),
        F.col("first.reason").alias("reason"),
    )
    table = f"{state_dir}/table"
    sink = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, table, ADDRESS_KEY)
    )
    return _run(sink, f"{state_dir}/checkpoint", trigger).start()


def hourly_counts_stream(stream: DataFrame, state_dir: str, trigger: dict | None = None):
    """Start the hourly counts job; the result table is ``<state_dir>/table``."""
    rows = stream.filter(F.col("fetched_at").isNotNull()).select(
        "run_id", F.timestamp_seconds(F.floor(F.unix_timestamp("fetched_at") / 3600) * 3600).alias("hour"), fetch_reason().isNull().alias("ok")
    )
    agg = rows.groupBy("run_id", "hour").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("ok").alias("usable")
    ).withColumn("failed", F.col("fetches") - F.col("usable"))
    table = f"{state_dir}/table"
    sink = agg.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, table, HOUR_KEY)
    )
    return _run(sink, f"{state_dir}/checkpoint", trigger).start()


def quarantine_stream(stream: DataFrame, state_dir: str, trigger: dict | None = None):
    """Start the quarantine job; failed fetches are appended to ``<state_dir>/table``."""
    failed = stream.select(
        "page_id", "run_id", "url", "fetched_at", fetch_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())
    sink = failed.writeStream.format("parquet").outputMode("append").option("path", f"{state_dir}/table")
    return _run(sink, f"{state_dir}/checkpoint", trigger).start()


def run_progress_stream(stream: DataFrame, state_dir: str, trigger: dict | None = None):
    """Start the run progress job; :func:`run_progress` reads its table ``<state_dir>/table``."""
    rows = stream.select(
        "run_id",
        F.when(F.col("url").isNotNull(), strip_fragment("url")).alias("address"),
        fetch_reason().isNull().alias("ok"),
        "fetched_at",
    )
    per_address = rows.groupBy("run_id", "address").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("ok").alias("usable"), F.max("fetched_at").alias("last_fetch")
    )
    table = f"{state_dir}/table"
    sink = per_address.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, table, ADDRESS_KEY)
    )
    return _run(sink, f"{state_dir}/checkpoint", trigger).start()


def run_progress(spark: SparkSession, table: str) -> DataFrame | None:
    """Progress of every run so far, from the table of the run progress job."""
    addresses = current_rows(spark, table, ADDRESS_KEY)
    if addresses is None:
        return None
    return addresses.groupBy("run_id").agg(
        F.sum("fetches").cast("long").alias("fetches"),
        F.sum("usable").cast("long").alias("usable"),
        F.count("address").alias("distinct_addresses"),
        F.max("last_fetch").alias("last_fetch"),
    )


def profile_record_stream(stream: DataFrame, runs: DataFrame, rules: DataFrame, state_dir: str, trigger: dict | None = None):
    """Start the profile record job; records keyed by (run_id, source_url) in ``<state_dir>/table``."""
    table = f"{state_dir}/table"
    stage = f"stream-profile-elements-{uuid.uuid4().hex}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if has_batch(spark, table, batch_id):
            return
        pages = usable_pages(batch, "profile").select(
            "page_id", "run_id", "fetched_at", canonical_url("url").alias("source_url"), "html"
        ).filter(F.col("source_url").isNotNull())
        elements = element_table(pages, stage).filter(F.col("error").isNull())
        fields = extract_records(pages.select("page_id", "source_url"), elements, rules)
        records = pages.select("page_id", "run_id", "fetched_at", "source_url").join(fields, "page_id").join(
            runs.select("run_id", F.col("as_of").alias("scraped_at")), "run_id"
        ).filter(F.col("company_name").isNotNull())
        upsert_batch(records, batch_id, table, PROFILE_KEY, NEWEST_FETCH)
        release(spark, stage)

    sink = stream.writeStream.foreachBatch(merge)
    return _run(sink, f"{state_dir}/checkpoint", trigger).start()


# Jobs over a tables folder ---------------------------------------------------------


def _drain(spark: SparkSession, tables_dir: str, name: str, start) -> str:
    """Run a stream over the tables folder's fetch log to the end; its table's folder."""
    state = fresh_output_dir(spark, name)
    stream = fetch_log_stream(spark, *tables.stream_source(spark, tables_dir, "fetched_pages", schemas.FETCHED_PAGES))
    start(stream, state).awaitTermination()
    return f"{state}/table"


def stream_first_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the fetch log through the first-fetch stream and return its table."""
    table = _drain(spark, tables_dir, "stream_first_fetch", first_fetch_stream)
    return current_rows(spark, table, ADDRESS_KEY).select(
        "run_id", "address", "page_id", "fetched_at", "fetch_count", "usable", "reason"
    )


def stream_hourly_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the fetch log through the hourly counts stream and return its table."""
    table = _drain(spark, tables_dir, "stream_hourly_fetch_counts", hourly_counts_stream)
    return current_rows(spark, table, HOUR_KEY).select("run_id", "hour", "fetches", "usable", "failed")


def stream_fetch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the fetch log through the quarantine stream and return the appended rows."""
    return spark.read.parquet(_drain(spark, tables_dir, "stream_fetch_quarantine", quarantine_stream))


def stream_run_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the fetch log through the run progress stream and return the run table."""
    return run_progress(spark, _drain(spark, tables_dir, "stream_run_progress", run_progress_stream))


def stream_profile_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the fetch log through the profile record stream and return its records."""
    runs = tables.crawl_runs(spark, tables_dir)
    rules = tables.host_rules(spark, tables_dir)
    table = _drain(
        spark,
        tables_dir,
        "stream_profile_records",
        lambda stream, state: profile_record_stream(stream, runs, rules, state),
    )
    return current_rows(spark, table, PROFILE_KEY, NEWEST_FETCH)
