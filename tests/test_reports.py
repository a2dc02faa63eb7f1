"""Entity lists, reports over contacts and records, and exported files. All rows are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import Counter
from pathlib import Path

import pytest

from dirloom import schemas
from dirloom.operators import contacts, dedup, fetch_log, records

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
PAGE = "https://dir.example/companies/"


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (1, 3, "email", "mailto:Info@One.example?subject=x", None),
        (1, 1, "email", " sales@one.example ", None),
        (1, 2, "email", "info@one.example", None),
        (2, 0, "email", "INFO@one.example", None),
        (2, 1, "email", "not an address", None),
        (3, 0, "email", None, None),
        (1, 0, "phone", "+7 (1) 2", None),
        (1, 1, "phone", "tel:+712", None),
        (2, 0, "phone", "+71 2", None),
        (3, 0, "phone", "712", None),
        (1, 2, "url", "/b#part", PAGE),
        (1, 0, "url", "https://dir.example/b", PAGE),
        (1, 1, "url", "a", PAGE),
        (1, 3, "url", "javascript:void(0)", PAGE),
        (4, 0, "text", "  Two\n words ", None),
        (4, 1, "text", "Two words", None),
        (4, 2, "text", "two words", None),
        (4, 3, "text", " ", None),
    ]
    return spark.createDataFrame(rows[::-1], schemas.RAW_CONTACTS)


def test_distinct_values_keep_case_and_first_order(raw):
    got = {(r.entity_id, r.kind): r["values"] for r in contacts.distinct_values(raw).collect()}
    assert got[4, "text"] == ["Two words", "two words"]
    assert got[3, "email"] == []


def test_distinct_emails_ignore_case_and_link_form(raw):
    got = {r.entity_id: r.emails for r in contacts.distinct_emails(raw).collect()}
    assert got[1] == ["sales@one.example", "info@one.example"]
    assert got[3] == []


def test_distinct_urls_are_resolved_and_without_fragment(raw):
    got = {r.entity_id: r.urls for r in contacts.distinct_urls(raw).collect()}
    assert got == {1: ["https://dir.example/b", "https://dir.example/companies/a"]}


def test_phone_keys_that_entities_share(raw):
    """The plus belongs to the key, and two rows of one entity are no sharing."""
    got = [tuple(r) for r in contacts.shared_phone_keys(raw).select("phone_key", "entities", "first_entity", "rows").collect()]
    assert got == [("+712", 2, 1, 3)]


def test_email_domains(raw):
    got = [tuple(r) for r in contacts.email_domain_counts(raw).select("domain", "entities", "addresses").collect()]
    assert got == [("one.example", 2, 2)]


def company(record_id, run_id, ord_, name="A", url=None, at=None, types=None, phones=None):
    values = dict.fromkeys(schemas.COMPANY_RECORDS.names)
    values |= dict(record_id=record_id, run_id=run_id, ord=ord_, company_name=name, source_url=url, scraped_at=at, activity_types=types, phone_numbers=phones)
    return tuple(values.values())


def table(spark, *rows):
    return spark.createDataFrame(rows, schemas.COMPANY_RECORDS)


def test_activity_types_count_once_a_row_and_again_for_repeated_rows(spark):
    df = table(
        spark,
        company(1, "r", 0, types=["Food", " Food ", None, "Cars"]),
        company(1, "r", 0, types=["Food", " Food ", None, "Cars"]),
        company(2, "s", 0, types=["Food", ""]),
        company(3, "s", 1),
    )
    got = {r.activity_type: (r.records, r.runs) for r in records.activity_counts(df).collect()}
    assert got == {"Food": (3, 2), "Cars": (2, 1)}


def test_companies_of_several_runs_and_their_latest_record(spark):
    day = dt.timedelta(days=1)
    df = table(
        spark,
        company(1, "r", 0, "Old", f"{PAGE}1", T0),
        company(2, "s", 0, "New", f"{PAGE}1#top", T0 + day),
        company(3, "s", 1, "Tie", f"{PAGE}1", T0 + day),
        company(4, "s", 2, "Once", f"{PAGE}2", None),
        company(5, "s", 3, "Nowhere", None, T0),
    )
    several = records.companies_in_several_runs(df).collect()
    assert [(r.address, r.runs, r.records, r.last_scraped - r.first_scraped) for r in several] == [(f"{PAGE}1", 2, 3, day)]
    latest = {r.source_url: (r.record_id, r.company_name, r.versions) for r in records.latest_snapshot(df).collect()}
    assert latest == {f"{PAGE}1": (3, "Tie", 3), f"{PAGE}2": (4, "Once", 1)}


def test_kept_records_with_the_name_of_an_earlier_one(spark):
    df = table(
        spark,
        company(1, "r", 0, "Orchid", f"{PAGE}1"),
        company(2, "r", 1, "«ORCHID»", f"{PAGE}2"),
        company(3, "r", 2, "orchid", f"{PAGE}1"),  # removed as a duplicate, so not listed
        company(4, "s", 0, "Orchid", f"{PAGE}4"),
        company(5, "r", 3, "—", f"{PAGE}5"),
        company(6, "r", 4, "—", f"{PAGE}6"),
    )
    got = dedup.name_only_matches(df, dedup.first_wins(df)).collect()
    assert [tuple(r) for r in got] == [(2, "r", "orchid", 1)]


def test_markup_sizes(spark):
    rows = [(n, "r", "u", T0, 200, None, None, "x" * n) for n in range(1, 101)] + [(0, "r", "u", T0, 500, None, None, None)]
    (got,) = fetch_log.html_size_quantiles(spark.createDataFrame(rows, schemas.FETCHED_PAGES)).collect()
    assert tuple(got) == ("r", 100, 50, 90, 99)


def cells(folder):
    """Rows of all CSV files of a folder, without their headers."""
    texts = [path.read_text("utf-8-sig") for path in sorted(Path(folder).glob("part-*.csv"))]
    return [row for text in texts for row in list(csv.reader(io.StringIO(text)))[1:]]


def test_deduplicated_export_writes_the_kept_records_of_every_run(spark, odd_dir, scratch_dir):
    kept = records.deduplicated_export(spark, odd_dir, scratch_dir).collect()
    runs = Counter(row.run_id or "unknown" for row in kept)
    assert runs and {folder.removeprefix("run=") for folder in os.listdir(f"{scratch_dir}/records") if folder.startswith("run=")} == set(runs)
    for run, count in runs.items():
        in_order = sorted((row for row in kept if (row.run_id or "unknown") == run), key=lambda row: (row.ord is not None, row.ord, row.record_id))
        assert [row[0] for row in cells(f"{scratch_dir}/records/run={run}")] == [row.company_name or "" for row in in_order]
        ((records_in, removed, exported),) = cells(f"{scratch_dir}/summary/run={run}")
        assert int(records_in) - int(removed) == int(exported) == count
