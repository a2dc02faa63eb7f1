"""Comparisons of crawls, on a small one. Pages, names and contacts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from dirloom import schemas
from dirloom.operators import companies
from dirloom.plans import reviews

SITE = "https://dir.example"
DAY = lambda n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)


def profile(name, *phones):
    links = "".join(f'<a href="tel:{phone}">call</a>' for phone in phones)
    return f'<body><div class="result_main"><h1>{name}</h1>{links}</div></body>'


def listing(*links, pager=""):
    return f'<main>{"".join(f"<a href=/ru/companies/{link}>x</a>" for link in links)}<div class="paging">{pager}</div></main>'


@pytest.fixture(scope="module")
def crawl(spark):
    seed = f"{SITE}/ru/yellow_pages-1/yp/7"
    runs = [
        ("first", "shops", seed, SITE, None, DAY(1)),
        ("second", "shops", seed, SITE, None, DAY(9)),
        ("holes", "shops", seed, SITE, 2, DAY(5)),
        ("dead", "shops", seed, SITE, None, DAY(7)),
        ("invalid", "shops", seed, SITE, 0, DAY(8)),
    ]
    pager = '<a href="/ru/yellow_pages-2/yp/7">2</a>'
    rows = [
        ("first", seed, 1, listing("one/1", "two/2")),
        ("first", f"{SITE}/ru/companies/one/1", 1, profile("One", "+1 1", "+1 2")),
        ("first", f"{SITE}/ru/companies/two/2", 1, profile("Two", "+1 5")),
        ("second", seed, 9, listing("one/1/", "three/3")),
        ("second", f"{SITE}/ru/companies/one/1", 9, profile("ONE!", "+1(2)", "+1 1")),
        ("second", f"{SITE}/ru/companies/three/3", 9, profile("Three", "+1 7")),
        ("holes", seed, 5, listing("one/1", "two/2", "three/3", pager=pager)),
        ("holes", f"{SITE}/ru/companies/one/1?a=b", 5, None),
        ("holes", f"{SITE}/ru/companies/one/1", 6, None),
        ("holes", f"{SITE}/ru/companies/three/3", 5, profile("Three", "+1 8")),
        ("dead", seed, 7, None),
    ]
    pages = [
        (n, run, url, DAY(day), 200 if html else 503, None if html else f"HTTP 503 on {day}", "text/html", html)
        for n, (run, url, day, html) in enumerate(rows, 1)
    ]
    return (
        spark.createDataFrame(runs, schemas.CRAWL_RUNS),
        spark.createDataFrame(pages, schemas.FETCHED_PAGES),
        spark.createDataFrame([("dir.example", "own_site")], schemas.HOST_RULES),
    )


def test_worklist_holds_what_was_wanted_and_never_got(crawl):
    got = {(r.run_id, r.url.removeprefix(f"{SITE}/ru/")): (r.kind, r.attempts, r.reason, r.last_error) for r in reviews.unfetched(*crawl[:2]).collect()}
    assert got == {
        ("dead", "yellow_pages-1/yp/7"): ("listing", 1, "error", "HTTP 503 on 7"),
        ("holes", "yellow_pages-2/yp/7"): ("listing", 0, "never_fetched", None),
        ("holes", "companies/one/1"): ("profile", 2, "error", "HTTP 503 on 6"),
        ("holes", "companies/two/2"): ("profile", 0, "never_fetched", None),
    }


def test_change_log_ignores_respelling(crawl):
    got = [tuple(r) for r in reviews.changes(*crawl).select("page_id", "field", "previous_page_id", "old_value", "new_value").collect()]
    assert got == [(6, "phone_numbers", 10, "+1 8", "+1 7")]


def test_turnover_compares_whole_runs(crawl):
    got = {tuple(r) for r in reviews.turnover(*crawl).collect()}
    assert got == {("second", "2", "left", "first", "Two"), ("second", "3", "joined", "first", "Three")}


def test_audit_of_exported_records(spark, crawl):
    def record(number, run, name, phones, url):
        return (number, run, 1, name, None, None, None, None, phones, [], [], [], [], [], None, url, DAY(1))

    exported = [
        record(1, "first", "one", ["+1 2", "+1 1"], f"{SITE}/ru/companies/one/1#x"),
        record(2, "second", "Three", ["+1 7", "+1 9"], f"{SITE}/ru/companies/three/3/"),
        record(2, "second", "Three", ["+1 7", "+1 9"], f"{SITE}/ru/companies/three/3/"),
        record(3, "holes", "One", [], f"{SITE}/ru/companies/one/1"),
        record(4, "first", "None", [], None),
    ]
    got = sorted(tuple(r) for r in reviews.audited(*crawl, spark.createDataFrame(exported, schemas.COMPANY_RECORDS)).select("finding", "page_id", "record_id", "exported_value", "page_value").collect())
    assert got == [
        ("no_page", None, 3, None, None),
        ("no_page", None, 4, None, None),
        ("not_exported", 3, None, None, None),
        ("not_exported", 5, None, None, None),
        ("not_exported", 10, None, None, None),
        ("phone_numbers", 6, 2, "+1 7; +1 9", "+1 7"),
        ("phone_numbers", 6, 2, "+1 7; +1 9", "+1 7"),
    ]


def test_business_groups_follow_chains(spark):
    rows = [
        (1, "A", ["+1 1"], ["a@x"], []),
        (2, "B", ["+1(1)", "5"], [], ["https://b.example/"]),
        (3, "C", [], [], ["https://b.example/"]),
        (4, "D", ["9"], ["d@x"], []),
    ]
    df = spark.createDataFrame(rows, "company_id long, company_name string, phone_numbers array<string>, email_addresses array<string>, websites array<string>")
    got = {(r.company_id, r.group_id, r.companies, r.company_name) for r in companies.grouped_businesses(df).collect()}
    assert got == {(1, 1, 3, "A"), (2, 1, 3, "B"), (3, 1, 3, "C")}
