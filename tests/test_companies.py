"""Company master list and field fill shares, on small records made up for the tests."""

from __future__ import annotations

import datetime as dt

from dirloom import schemas
from dirloom.operators import companies, records

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def row(record_id, run_id, day, name, phones=(), emails=(), sites=(), source=None, legal=None):
    values = dict(
        record_id=record_id, run_id=run_id, ord=record_id, company_name=name, legal_name=legal, phone_numbers=list(phones),
        email_addresses=list(emails), websites=list(sites), addresses=[], activity_types=[], social_links=[],
        source_url=source, scraped_at=T0 + dt.timedelta(days=day),
    )
    return tuple(values.get(name) for name in schemas.COMPANY_RECORDS.fieldNames())


def test_records_of_one_company_merge_over_a_chain(spark):
    rows = [
        row(5, "a", 0, "Orchid", ["+374 10 111111"], ["X@orchid.example"], source="https://dir.example/1"),
        # Linked to 5 by its address, and to 9 by name and website.
        row(7, "b", 2, "ORCHID LLC", ["+374 (10) 111111", "+374 10 222222"], ["x@orchid.example"], ["http://orchid.example/"], "https://dir.example/1"),
        row(9, "b", 1, "Orchid LLC", [], [], ["http://orchid.example/#top"]),
        row(8, "b", 1, "Alone"),
        row(6, "a", 1, "Alone"),
    ]
    got = {r.company_id: r for r in companies.master_list(spark.createDataFrame(rows[::-1], schemas.COMPANY_RECORDS)).collect()}
    assert set(got) == {5, 6, 8}
    one = got[5]
    assert (one.company_name, one.records, one.runs) == ("ORCHID LLC", 3, 2)
    assert [p[-2:] for p in one.phone_numbers] == ["11", "22"] and "(" not in one.phone_numbers[0]
    assert one.email_addresses == ["x@orchid.example"] and len(one.websites) == 1 and len(one.source_urls) == 1
    assert (got[8].records, got[8].phone_numbers, got[8].source_urls) == (1, [], [])


def test_empty_records_give_no_company(spark):
    assert companies.master_list(spark.createDataFrame([], schemas.COMPANY_RECORDS)).count() == 0


def test_fill_share_is_compared_with_the_previous_run(spark):
    rows = [row(1, "r1", 0, "A", ["1"], legal="A Ltd"), row(2, "r1", 0, "B", legal="  "), row(3, "r3", 0, "C", [None, " "]), row(4, "other", 0, "D")]
    runs = [("r1", "food", 0), ("r2", "food", 1), ("r3", "food", 2), ("other", "cars", 1)]
    runs = spark.createDataFrame([(n, c, T0 + dt.timedelta(days=d)) for n, c, d in runs], "run_id string, category string, as_of timestamp")
    got = records.fill_drift(spark.createDataFrame(rows, schemas.COMPANY_RECORDS), runs).collect()
    assert len(got) == 12 and {(r.run_id, r.previous_run_id) for r in got} == {("r3", "r1")}
    shares = {r.field: (r.previous_share, r.share) for r in got}
    assert shares["company_name"] == (1.0, 1.0) and shares["legal_name"] == (0.5, 0.0) == shares["phone_numbers"]
    assert shares["addresses"] == (0.0, 0.0)
