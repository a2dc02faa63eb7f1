"""Written CSV files, read back. All rows are made up."""

from __future__ import annotations

import csv
from pathlib import Path

from dirloom.sources import csv_export

COLUMNS = [("name", "Имя"), ("note", "Note")]
SCHEMA = "run string, ord long, record_id long, name string, note string"


def export(spark, rows, folder):
    csv_export.write_csv_per_group(spark.createDataFrame(rows, SCHEMA).repartition(5), "run", ["ord", "record_id"], COLUMNS, folder)


def files(folder, run):
    return [path.read_bytes().decode("utf-8") for path in sorted(Path(folder, f"run={run}").glob("part-*.csv"))]


def test_mark_header_quoting_and_order(spark, scratch_dir):
    rows = [("r", 2, 1, 'say "hi", twice', None), ("r", 1, 9, "  пробел ", "two\nlines"), ("r", 1, 3, "first", ""), ("s", 1, 1, "other", "x")]
    export(spark, rows, scratch_dir)
    (text,) = files(scratch_dir, "r")
    assert text == '﻿Имя,Note\nfirst,\n  пробел ,"two\nlines"\n"say ""hi"", twice",\n'
    # A second export replaces its run and leaves the other one.
    export(spark, rows[:1], scratch_dir)
    assert len(files(scratch_dir, "r")) == 1 and "first" not in files(scratch_dir, "r")[0]
    assert files(scratch_dir, "s") == ["﻿Имя,Note\nother,x\n"]


def test_large_run_is_written_by_several_tasks_in_order(spark, scratch_dir, monkeypatch, request):
    monkeypatch.setattr(csv_export, "FILE_ROWS", 100)
    # Adaptive execution gives rows as few as these to one task.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    request.addfinalizer(lambda: spark.conf.set(merging, "true"))
    export(spark, [("big", n // 2, n, f"n{n}", None) for n in range(1000)] + [("small", n, n, f"n{n}", None) for n in range(90)], scratch_dir)
    parts = files(scratch_dir, "big")
    assert len(parts) > 3 and len(files(scratch_dir, "small")) == 1
    rows = [row[0] for part in parts for row in list(csv.reader(part.splitlines()))[1:]]
    assert rows == [f"n{n}" for n in range(1000)]
