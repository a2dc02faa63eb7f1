"""Address resolution is the dearest expression of these jobs: each address must pass it once."""

from __future__ import annotations

from dirloom import schemas
from dirloom.functions.urls import canonical_url
from dirloom.operators import html_pages, listings
from dirloom.plans.directory import page_lookup


def steps(df) -> int:
    """Lambda functions in the plan; nearly all of them belong to address resolution."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction(")


def test_pager_links(spark):
    pages = spark.createDataFrame([(1, "<a class='next_page' href='/ru/yellow_pages-2/yp/7'>2</a>")], "page_id bigint, html string")
    bases = spark.createDataFrame([(1, "https://dir.example")], "page_id bigint, base_url string")
    links = listings.pagination_links(html_pages.page_elements(pages), bases)
    once = steps(bases.select(canonical_url("base_url", "base_url").alias("url")))
    assert once <= steps(links) < 2 * once
    assert [row.url for row in links.collect()] == ["https://dir.example/ru/yellow_pages-2/yp/7"]


def test_page_lookup(spark):
    url = "https://dir.example/ru/companies/a/1"
    rows = [(1, "r", url, None, 200, None, None, "<p>x</p>"), (2, "r", "mailto:x", None, 200, None, None, "<p>x</p>")]
    pages = spark.createDataFrame(rows, schemas.FETCHED_PAGES)
    lookup = page_lookup(pages)
    once = steps(pages.select(canonical_url("url").alias("url")))
    assert once <= steps(lookup) < 2 * once
    assert [(row.url, row.page_id) for row in lookup.collect()] == [(url, 1)]
