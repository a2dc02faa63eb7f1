"""Keyed tables kept by micro-batches, against the same updates applied to a dictionary."""

from __future__ import annotations

import random

from dirloom.sources.changes import current_rows, upsert_batch
from dirloom.sources.snapshots import committed_versions, stored_bytes

SCHEMA = "k int, part string, at int, value int"


def test_many_batches_equal_a_dictionary(spark, scratch_dir):
    chance = random.Random(5)
    newest, latest = {}, {}
    for batch_id in range(6):
        rows = {(chance.choice([None, *range(20)]), chance.choice("ab")): (chance.randrange(4), chance.randrange(100)) for _ in range(8)}
        batch = spark.createDataFrame([(*key, *value) for key, value in rows.items()], SCHEMA).coalesce(1)
        # The second call stands for a replay after a restart.
        for _ in range(2):
            upsert_batch(batch, batch_id, f"{scratch_dir}/latest", ["k", "part"])
            upsert_batch(batch, batch_id, f"{scratch_dir}/newest", ["k", "part"], ["at"])
        for key, value in rows.items():
            latest[key] = value
            if key not in newest or value[0] >= newest[key][0]:
                newest[key] = value
        for name, order, want in (("latest", [], latest), ("newest", ["at"], newest)):
            got = current_rows(spark, f"{scratch_dir}/{name}", ["k", "part"], order)
            assert got.columns == ["k", "part", "at", "value"]
            assert {(row.k, row.part): (row.at, row.value) for row in got.collect()} == want
            assert got.count() == len(want)


def test_small_changes_leave_a_large_table_alone(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    for batch_id in range(2):
        upsert_batch(spark.range(100_000).selectExpr("id", f"hash(id, {batch_id}) as value"), batch_id, table, ["id"])
    merged = committed_versions(spark, f"{table}/merged")
    for batch_id in range(2, 6):
        upsert_batch(spark.range(3).selectExpr("id", "-1 as value").coalesce(1), batch_id, table, ["id"])
    assert committed_versions(spark, f"{table}/merged") == merged
    changes = committed_versions(spark, f"{table}/changes", after=2)
    assert len(changes) == 4 and 20 * stored_bytes(spark, list(changes.values())) < stored_bytes(spark, list(merged.values()))
    rows = current_rows(spark, table, ["id"])
    assert (rows.count(), rows.where("value = -1").count()) == (100_000, 3)


def test_no_batch_yet(spark, scratch_dir):
    assert current_rows(spark, f"{scratch_dir}/nothing", ["id"]) is None
