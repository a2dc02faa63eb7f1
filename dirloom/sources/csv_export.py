"""CSV sinks: one folder per run with display headers and a UTF-8 byte-order mark.

The export is partitioned by run (``<out>/run=<run>/part-*.csv``). A run of up to
``FILE_ROWS`` rows is one file. A larger one is cut along its order into several, which
different tasks write; read in the order of their names they give the rows in order, and each
begins with the header. The byte-order mark is the first character of the first header, so
every file starts with it. Dynamic partition overwrite replaces exactly the runs being exported
and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "﻿"

# Writer options that match spreadsheet-style CSV: quotes are doubled, NULL and ''
# are empty cells, white space at cell ends is kept, lines end with '\n'.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "partitionOverwriteMode": "dynamic",
}


# Rows in one file, about, and the most files that a run is cut into.
FILE_ROWS = 1_000_000
MOST_FILES = 100


def _with_part(df: DataFrame, group: str, place: str) -> DataFrame:
    """Add ``part``, the number of the row's file within its group, which ascends with ``place``."""
    shares = [n / MOST_FILES for n in range(1, MOST_FILES)]
    cuts = df.groupBy(F.col(group).alias("of_group")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(place, shares, 10 * MOST_FILES).alias("cuts")
    )
    # Every so many cuts begins a new file; a small group uses none.
    step = F.ceil(F.lit(FILE_ROWS * MOST_FILES) / F.col("rows"))
    used = cuts.select("of_group", F.filter("cuts", lambda cut, n: (n + 1) % step == 0).alias("used"))
    joined = df.join(used, F.col(group).eqNullSafe(F.col("of_group")))
    return joined.withColumn("part", F.size(F.filter("used", lambda cut: cut < F.col(place)))).drop("of_group", "used")


def write_csv_per_group(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    columns: list[tuple[str, str]],
    out_dir: str,
    partition_name: str = "run",
) -> None:
    """Write ``columns`` (name, header) of ``df`` as one CSV output per value of ``group_col``.

    Rows are ordered by ``order_cols``, of which the first is a number. An existing export of the same
    group under ``out_dir`` is replaced; other groups are kept.
    """
    headers = [(name, (BOM + header) if i == 0 else header) for i, (name, header) in enumerate(columns)]
    projected = df.select(
        F.col(group_col).alias(partition_name),
        *[F.col(c) for c in order_cols if c not in {n for n, _ in columns}],
        *[F.col(name).alias(header) for name, header in headers],
    )
    parts = []
    if order_cols:
        projected, parts = _with_part(projected, partition_name, order_cols[0]), ["part"]
    # Ranges keep a file's rows together and number the files in order.
    ordered = projected.repartitionByRange(partition_name, *parts).sortWithinPartitions(partition_name, *parts, *order_cols).drop(*parts)
    (
        ordered.drop(*[c for c in order_cols if c not in {h for _, h in headers}])
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .partitionBy(partition_name)
        .csv(out_dir)
    )
