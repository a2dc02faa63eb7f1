"""The whole export on a small crawl. Pages, names and contacts are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from dirloom import schemas
from dirloom.plans import directory

SITE = "https://dir.example"
AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def profile(name, phone):
    return f'<html><body><div class="result_main"><h1 class="company_name">{name}</h1><a href="tel:{phone}">call</a></div></body></html>'


def crawl(spark):
    cards = "".join(f'<a href="/ru/companies/{slug}/{n}">x</a>' for n, slug in enumerate(["one", "two", "again", "gone", "bare", "late"], 1))
    listing = f'<html><body><div id="results_list_wrapper"><div class="results_list">{cards}</div></div></body></html>'
    seed = f"{SITE}/ru/yellow_pages/shops/1"
    runs = [("r", "shops", seed, SITE, 5, AT), ("dead", "none", f"{SITE}/ru/yellow_pages/none/2", SITE, None, AT)]
    ok = lambda n, url, html: (n, "r", url, AT, 200, None, "text/html", html)
    pages = [
        ok(1, seed, listing),
        ok(2, f"{SITE}/ru/companies/one/1/", profile("One", "+1 1")),  # fetched under a slash
        ok(3, f"{SITE}/ru/companies/two/2?from=list", profile("Two", "+1 2")),  # and under a query
        ok(4, f"{SITE}/ru/companies/again/3", profile("ONE", "+1(1)")),
        (5, "r", f"{SITE}/ru/companies/gone/4", AT, 404, "HTTP 404", "text/html", None),
        ok(6, f"{SITE}/ru/companies/bare/5", "<html><body><p>nothing</p></body></html>"),
        ok(7, f"{SITE}/ru/companies/late/6", profile("Late", "+1 6")),
        (8, "dead", f"{SITE}/ru/yellow_pages/none/2", AT, 500, "HTTP 500", "text/html", None),
    ]
    rules = [("dir.example", "own_site")]
    return (
        spark.createDataFrame(runs, schemas.CRAWL_RUNS),
        spark.createDataFrame(pages, schemas.FETCHED_PAGES),
        spark.createDataFrame(rules, schemas.HOST_RULES),
    )


def test_crawl_becomes_records_quarantine_and_counters(spark, scratch_dir):
    result = directory.build(spark, *crawl(spark))
    links = [f"{SITE}/ru/companies/{link}" for link in ("one/1", "two/2", "again/3", "gone/4", "bare/5", "late/6")]
    assert [r.url for r in result.frontier.orderBy("ord").collect()] == links
    assert [r.url for r in result.limited.orderBy("ord").collect()] == links[:5]
    assert [r.company_name for r in result.exported.orderBy("ord").collect()] == ["One", "Two"]
    quarantine = {(r.url.split("/")[-2], r.reason, r.status, r.error) for r in result.extraction.quarantine.collect()}
    assert quarantine == {("gone", "fetch_failed", 404, "HTTP 404"), ("bare", "no_name", None, None)}
    status = {r.run_id: r.status for r in result.counters.collect()}
    assert status["r"] == "ok" and status["dead"] != "ok"
    directory.write_exports(result, scratch_dir)
    assert os.listdir(f"{scratch_dir}/summary").count("run=dead") == 0
    (report,) = Path(scratch_dir, "summary", "run=r").glob("part-*.csv")
    assert report.read_text("utf-8-sig").splitlines() == [
        "Metric,Value",
        f"Source Category URL,{SITE}/ru/yellow_pages/shops/1",
        "Scrape Timestamp (UTC),2026-03-01T00:00:00+00:00",
        "Configured Maximum Rows,5",
        "Available Profile Links,6",
        "Successful Rows,2",
        "Failed Rows,2",
        "Duplicate Count,1",
        "Note,",
    ]


def test_two_links_to_one_page_give_one_record(spark):
    """Further links to a page count as parsed and as duplicates; a page without name fails all of them."""
    runs, pages, rules = crawl(spark)
    links = ["one/1", "one/1/", "two/2", "two/2?x=1", "bare/5", "bare/5/"]
    listing = "<main>" + "".join(f'<a href="/ru/companies/{link}">x</a>' for link in links) + "</main>"
    seed = F.col("page_id") == 1
    result = directory.build(spark, runs.withColumn("max_rows", F.lit(9).cast("long")), pages.withColumn("html", F.when(seed, F.lit(listing)).otherwise(F.col("html"))), rules)
    assert [(r.company_name, r.source_url) for r in result.exported.orderBy("ord").collect()] == [
        ("One", f"{SITE}/ru/companies/one/1"),
        ("Two", f"{SITE}/ru/companies/two/2"),
    ]
    run = result.counters.where("run_id = 'r'").first()
    assert (run.profiles_attempted, run.profiles_successfully_parsed, run.profiles_failed) == (6, 4, 2)
    assert (run.duplicates_removed, run.final_rows_exported) == (2, 2)


def test_invalid_settings_fail_the_gate(spark):
    runs, pages, rules = crawl(spark)
    result = directory.build(spark, runs.withColumn("base_url", F.lit("dir.example")), pages, rules)
    assert {r.failure for r in result.counters.collect()} == {"bad_base"}
    assert result.exported.isEmpty()


def test_restarted_export_equals_one_pass(spark, scratch_dir):
    runs, pages, rules = crawl(spark)
    directory.resumable_export(spark, runs.where("run_id = 'dead'"), pages, rules, f"{scratch_dir}/two")
    two = directory.resumable_export(spark, runs, pages, rules, f"{scratch_dir}/two")
    one = directory.resumable_export(spark, runs, pages, rules, f"{scratch_dir}/one")
    assert sorted(map(tuple, two.collect())) == sorted(map(tuple, one.collect())) != []


def test_an_exported_run_is_one_file_however_many_tasks_write(spark, scratch_dir):
    """Small runs, whose rows lie in many partitions, come to one file each."""
    runs, pages, rules = crawl(spark)
    result = directory.build(spark, runs, pages, rules)
    result.exported = result.exported.repartition(4, "record_id")
    result.extraction.quarantine = result.extraction.quarantine.repartition(4, "url")
    assert result.exported.select(F.spark_partition_id()).distinct().count() > 1
    directory.write_exports(result, scratch_dir)
    for table in ("exported", "quarantine"):
        assert len(list(Path(scratch_dir, table, "run_id=r").glob("part-*.parquet"))) == 1
