"""A finished stage is read again as long as its input files stay the same."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from dirloom.operators import html_pages, profiles
from dirloom.plans import directory
from dirloom.sources import stages


@pytest.fixture()
def crawl(sf001, scratch_dir):
    for name in ("crawl_runs", "fetched_pages", "host_rules"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_second_job_parses_no_page(spark, crawl, monkeypatch):
    first = directory.limited_frontier(spark, crawl).count()
    records = directory.profile_record_extraction(spark, crawl).count()

    def refuse(batches):
        raise AssertionError("a page was parsed again")
        yield

    monkeypatch.setattr(html_pages, "elements_from_batches", refuse)
    assert directory.limited_frontier(spark, crawl).count() == first
    assert directory.profile_link_frontier(spark, crawl).count() >= first
    assert directory.profile_record_extraction(spark, crawl).count() == records > 0


def test_changed_file_is_noticed(spark, crawl):
    before = profiles.contact_link_rows(spark, crawl).count()
    path = f"{crawl}/fetched_pages.parquet"
    part = f"{crawl}/part"
    spark.read.parquet(path).where(F.col("page_id") % 2 == 0).coalesce(1).write.parquet(part)
    (name,) = [name for name in os.listdir(part) if name.endswith(".parquet")]
    os.replace(f"{part}/{name}", path)
    assert 0 < profiles.contact_link_rows(spark, crawl).count() < before


def test_lost_files_are_made_again(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/in")
    stage = lambda: stages.materialize(spark.read.parquet(f"{scratch_dir}/in").where("id > 1"), "test-lost")
    (folder,) = {os.path.dirname(file.removeprefix("file://")) for file in stage().inputFiles()}
    assert {os.path.dirname(file.removeprefix("file://")) for file in stage().inputFiles()} == {folder}
    os.rename(folder, f"{scratch_dir}/away")
    assert sorted(row.id for row in stage().collect()) == [2, 3, 4]
