"""First-wins deduplication against its sequential definition."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dirloom import schemas
from dirloom.operators import dedup
from dirloom.session import checkpoint_dir

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def record(record_id, run_id, ord_, name, phones=(), sites=(), source=None):
    return (
        record_id, run_id, ord_, name, None, None, None, None,
        list(phones), [], list(sites), [], [], [], None, source, T0,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.COMPANY_RECORDS)


def sequential(spark, rows):
    """Visit records in (ord, record_id) order per run; keep unless an earlier kept record shares a key."""
    keys = {r[0]: [] for r in rows}
    for k in dedup.identity_keys(frame(spark, rows)).collect():
        keys[k.record_id].append((k.kind, k.name_key, k.value))
    result = {}
    by_run = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        by_run.setdefault(r[1], []).append(r[0])
    for run, ids in by_run.items():
        owner = {}
        for rid in ids:
            if any(k in owner for k in keys[rid]):
                result[rid] = False
            else:
                result[rid] = True
                for k in keys[rid]:
                    owner[k] = rid
        order = {rid: i for i, rid in enumerate(ids)}
        for rid in ids:
            if not result[rid]:
                result[rid] = min((owner[k] for k in keys[rid] if k in owner), key=order.get)
            else:
                result[rid] = None
    return result


def decided(spark, rows):
    out = dedup.first_wins(frame(spark, rows)).collect()
    return {r.record_id: (None if r.kept else r.kept_by) for r in out}


def test_identity_keys(spark):
    rows = [record(7, "r", 1, "Blue-Sky 2", phones=["tel:+1 (20) 3"], sites=["HTTPS://Sky.example#top"], source="ftp://x.example")]
    keys = {(k.kind, k.name_key, k.value) for k in dedup.identity_keys(frame(spark, rows)).collect()}
    assert keys == {("url", None, ""), ("phone", "bluesky2", "+1203"), ("website", "bluesky2", "https://sky.example/")}


def test_removed_records_block_nothing(spark):
    # A and B share a phone, B and C a website: A and C are kept.
    rows = [
        record(1, "r", 1, "Acme", phones=["+374 10 111111"], sites=["https://a.example/"]),
        record(2, "r", 2, "ACME!", phones=["+374(10)111111"], sites=["https://b.example/"]),
        record(3, "r", 3, "acme", phones=["+374 10 333333"], sites=["https://b.example/#top"]),
        record(4, "r", 4, None, phones=["+374 10 111111"]),
    ]
    assert decided(spark, rows) == {1: None, 2: 1, 3: None, 4: None}


def test_only_first_phone_counts_and_runs_are_separate(spark):
    rows = [
        record(1, "r", 1, "X", phones=["1", "2"]),
        record(2, "r", 2, "X", phones=["3", "2"]),
        record(3, "s", 1, "X", phones=["1"]),
        record(4, None, 1, "X", phones=["1"]),
        record(5, None, 2, "X", phones=["1"]),
    ]
    assert decided(spark, rows) == {1: None, 2: None, 3: None, 4: None, 5: 4}


def test_ties_in_ord_go_by_record_id(spark):
    rows = [record(9, "r", 1, "Y", source="https://d.example/c/1"), record(3, "r", 1, "Y", source="https://d.example/c/1#x")]
    assert decided(spark, rows) == {3: None, 9: 3}


def test_long_chain_is_decided_in_work_proportional_to_its_length(spark):
    """Every record shares a key with the one before: each second record stays."""

    def rows_read(count):
        spark_dir = Path(checkpoint_dir(spark).removeprefix("file:"))
        before = set(spark_dir.glob("first-wins-*"))
        rows = [record(n, "r", n, "Chain", phones=[str(n // 2)], sites=[f"https://s{(n + 1) // 2}.example/"]) for n in range(count)]
        assert decided(spark, rows) == {n: None if n % 2 == 0 else n - 1 for n in range(count)}
        (work,) = set(spark_dir.glob("first-wins-*")) - before
        return spark.read.parquet(f"{work}/undecided").count()

    assert rows_read(200) < 2.5 * rows_read(100)


def test_repeated_ids_end(spark):
    rows = [record(1, "r", 1, "A", phones=["1"]), record(1, "r", 2, "A", phones=["2"]), record(2, "r", 3, "A", phones=["2"])]
    assert sorted((r.ord, r.kept) for r in dedup.first_wins(frame(spark, rows)).collect()) == [(1, True), (2, True), (3, False)]


names = st.sampled_from(["Alfa", "ALFA", "Beta", "Gamma", ""])
phones = st.lists(st.sampled_from(["+1 1", "+11", "22", "+3-3"]), max_size=2)
sites = st.lists(st.sampled_from(["https://a.example/", "https://A.example/#x", "https://b.example/"]), max_size=2)
sources = st.one_of(st.none(), st.sampled_from(["https://d.example/1", "https://d.example/2", "HTTPS://D.example/1"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["r", "s"]), st.integers(0, 6), names, phones, sites, sources), min_size=1, max_size=14))
def test_matches_sequential_definition(spark, items):
    rows = [record(i, run, o, n, p, s, src) for i, (run, o, n, p, s, src) in enumerate(items)]
    assert decided(spark, rows) == sequential(spark, rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables_match_sequential_definition(spark, tables):
    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    recs = pd.read_parquet(f"{d}/company_records.parquet")
    rows = [
        (r.record_id, r.run_id, r.ord, r.company_name, None, None, None, None,
         list(r.phone_numbers) if r.phone_numbers is not None else [], [],
         list(r.websites) if r.websites is not None else [], [], [], [], None, r.source_url, T0)
        for r in recs.itertuples()
    ]
    assert decided(spark, rows) == sequential(spark, rows)
