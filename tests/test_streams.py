"""Streams over a fetch log that arrives in pieces, with a restart, against batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dirloom.operators.fetch_log import fetch_reason, page_snapshot_scan
from dirloom.plans.directory import profile_record_extraction
from dirloom.sources import tables
from dirloom.sources.changes import current_rows
from dirloom.streaming import fetch_streams as streams


@pytest.fixture()
def drain(spark, sf001, scratch_dir):
    """Run a stream over two files in two batches, then again after a third file has come."""

    def run(start):
        log = tables.fetched_pages(spark, sf001)
        for piece in range(3):
            log.where(F.pmod(F.xxhash64("page_id"), F.lit(3)) == piece).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
            if piece:
                stream = streams.fetch_log_stream(spark, f"{scratch_dir}/log", max_files_per_trigger=1)
                start(stream, f"{scratch_dir}/state").awaitTermination()
        return f"{scratch_dir}/state/table"

    return run


def rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_first_fetches(spark, sf001, drain):
    columns = ["run_id", "address", "page_id", "fetch_count"]
    got = current_rows(spark, drain(streams.first_fetch_stream), streams.ADDRESS_KEY)
    want = streams.stream_first_fetch(spark, sf001)
    assert rows(got, *columns, "usable", "reason") == rows(want, *columns, "usable", "reason")
    assert got.count() == page_snapshot_scan(spark, sf001).count()


def test_hourly_counts(spark, sf001, drain):
    got = current_rows(spark, drain(streams.hourly_counts_stream), streams.HOUR_KEY)
    log = tables.fetched_pages(spark, sf001).withColumn("failed", fetch_reason().isNotNull())
    want = log.groupBy("run_id", F.date_trunc("hour", "fetched_at").alias("hour")).agg(F.count("*").alias("fetches"), F.count_if("failed").alias("failed"))
    assert rows(got, "run_id", "hour", "fetches", "failed") == rows(want, "run_id", "hour", "fetches", "failed")


def test_quarantine(spark, sf001, drain):
    got = spark.read.parquet(drain(streams.quarantine_stream))
    want = tables.fetched_pages(spark, sf001).withColumn("reason", fetch_reason()).where("reason is not null")
    assert rows(got, "page_id", "reason") == rows(want, "page_id", "reason")


def test_run_progress(spark, sf001, drain):
    got = streams.run_progress(spark, drain(streams.run_progress_stream))
    log = tables.fetched_pages(spark, sf001)
    want = log.groupBy("run_id").agg(F.count("*").alias("fetches"), F.count_if(fetch_reason().isNull()).alias("usable"), F.max("fetched_at").alias("last_fetch"))
    assert rows(got, "run_id", "fetches", "usable", "last_fetch") == rows(want, "run_id", "fetches", "usable", "last_fetch")


def test_profile_records(spark, sf001, drain):
    runs, rules = tables.crawl_runs(spark, sf001), tables.host_rules(spark, sf001)
    table = drain(lambda stream, state: streams.profile_record_stream(stream, runs, rules, state))
    got = current_rows(spark, table, streams.PROFILE_KEY, streams.NEWEST_FETCH)
    fetched = tables.fetched_pages(spark, sf001).select(F.col("page_id").alias("record_id"), "fetched_at")
    named = profile_record_extraction(spark, sf001).where("company_name is not null").join(fetched, "record_id")
    fields = ["company_name", "phone_numbers", "websites", "last_updated"]
    newest = named.groupBy("run_id", "source_url").agg(F.max(F.struct("fetched_at", "record_id", *fields)).alias("r")).select("run_id", "source_url", "r.*")
    assert rows(got, "run_id", "source_url", *fields) == rows(newest, "run_id", "source_url", *fields)
    assert not [table.name for table in spark.catalog.listTables() if "stream_profile" in table.name]


@pytest.fixture(scope="module")
def in_folders(spark, sf001, tmp_path_factory):
    """The tables as folders of several files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("fetched_pages", "crawl_runs", "host_rules"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_fetch_quarantine,
        streams.stream_first_fetch,
        streams.stream_hourly_fetch_counts,
        streams.stream_profile_records,
        streams.stream_run_progress,
    ],
)
def test_log_in_several_files(spark, sf001, in_folders, job):
    got, want = job(spark, in_folders), job(spark, sf001)
    assert rows(got, *want.columns) == rows(want, *want.columns) != []
