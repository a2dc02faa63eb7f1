"""Near-duplicate groups from bottom-k MinHash sketches.

One hash function orders all word n-grams; a text retains the ``SKETCH`` smallest of its set.

1. **Inverted lists.** Two similar sets share most of what they retain, so they also share one
   of the rarest of these values (as many as may be missing, and one). Only those go into the
   lists. Values that many unrelated texts have in common, such as those of a licence notice,
   stay out of the lists unless they make up most of a text.
2. **Tiles.** Texts of a list gather around its most central member, whose retained values are
   the most common ones. What gathers at one place is dealt into tiles of bounded size, and
   two tiles are compared only if a list holds texts of both.
3. **Comparison.** The sketch of the union estimates the similarity of each pair of texts. The
   rows of pairs that may reach it are compared by their full sets, so every link is exact. A
   comparison returns a spanning forest of its links, never all pairs.

A pair of the demanded similarity is overlooked with a chance below ``MISS`` per step. Rows with
equal sets share one sketch. Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dirloom.llm.common import documents, text_bytes, text_slices
from dirloom.llm.near_duplicates import forest, linked, set_number, shingle_sets
from dirloom.operators.components import components, stored

SHINGLE_WORDS = 4
PERCENT = 80
SKETCH = 64
MISS = 1e-10
# N-grams in one tile; a longer text makes a tile of its own.
TILE_SHINGLES = 1 << 17
GROUPS_PER_PARTITION = 2


def least_shared(size: int, percent: int) -> int:
    """Of ``size`` random values of a union, how many both sets have with near certainty."""
    p, below = percent / 100, 0.0
    for count in range(size + 1):
        below += math.comb(size, count) * p**count * (1 - p) ** (size - count)
        if below > MISS:
            return count
    return size


def sketches(df: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """Key, set size, set number (null for an empty set) and retained n-grams of every row."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(text_bytes(batch.column("text")), size)
            columns = [
                batch.column("key"),
                pa.array(map(len, sets), pa.int64()),
                pa.array([set_number(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "node", "retained"])

    return df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        number, "key long, n_shingles long, node long, retained array<long>"
    )


def inverted_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """``value``, ``node``, ``size`` and ``centrality`` of the list entries that can lead to a partner."""
    entries = nodes.select("node", "size", F.explode("retained").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("count")).where("count > 1")
    shared = entries.join(common, "value")
    # Values that one text alone retains are its rarest; they take their places without a row.
    held = F.least("size", F.lit(SKETCH))
    by_rarity = Window.partitionBy("node").orderBy("count", "value")
    whole = Window.partitionBy("node")
    needed = F.when(F.col("size") * 100 <= SKETCH * percent, F.ceil(F.col("size") * percent / 100)).otherwise(least_shared(SKETCH, percent))
    return (
        shared.withColumn("place", F.row_number().over(by_rarity) + held - F.count("*").over(whole))
        .withColumn("centrality", F.sum("count").over(whole) / held)
        .where(F.col("place") <= held - needed + 1)
        .select("value", "node", "size", "centrality")
    )


def tiled(entries: DataFrame) -> DataFrame:
    """Add to each list entry the tile (``home``, ``part``) of its text."""
    lists = entries.groupBy("value").agg(F.count("*").alias("length"), F.max_by("node", F.struct("centrality", "node")).alias("centre"))
    lists = lists.where("length > 1")
    homes = entries.join(lists, "value").groupBy("node").agg(F.max(F.struct("length", "centre"))["centre"].alias("home"), F.first("size").alias("size"))
    homes = stored(homes, "homes")
    parts = homes.groupBy("home").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("parts"))
    tiles = homes.join(parts, "home").select("node", "home", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"))
    return entries.join(lists.select("value"), "value", "left_semi").join(tiles, "node").select("value", "node", "home", "part")


def full_sets(df: DataFrame, nodes: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """Full n-gram set of each node, read again from the text of one of its rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [s for s in shingle_sets(text_bytes(batch.column("text")), size) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_number, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "grams"]
            )

    keys = nodes.select("key").distinct()
    rows = df.select(F.col(key).cast("long").alias("row_key"), F.col(text).alias("text"))
    texts = rows.join(keys, rows["row_key"].eqNullSafe(keys["key"]), "left_semi").select("text")
    # Rows may repeat a key, so that the texts of other nodes come along.
    return texts.mapInArrow(gather, "node long, grams binary").join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def may_reach(rows: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs the sketch of their union leaves in question.

    Below the least of the two largest retained values both sets are known completely. The
    share of common values there estimates the similarity; for two short sets it is exact.
    """
    heads, other_heads = ([s[:SKETCH] for s in side] for side in (rows, others))
    common = np.zeros((len(rows), len(others)), np.float32)
    values, column = np.unique(np.concatenate(heads + other_heads), return_inverse=True)
    owner = np.repeat(np.arange(len(rows) + len(others)), list(map(len, heads + other_heads)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(column, column[begin] + 4096))
        block = np.zeros((len(rows) + len(others), int(column[end - 1] - column[begin]) + 1), np.float32)
        block[owner[begin:end], column[begin:end] - column[begin]] = 1
        common += block[: len(rows)] @ block[len(rows) :].T
        begin = end
    top = np.iinfo(np.uint64).max
    limits, other_limits = (np.array([s[SKETCH - 1] if len(s) > SKETCH else top for s in side], np.uint64) for side in (rows, others))

    def known(side: list[np.ndarray], bounds: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(s, bounds, "right") for s in side])

    union = known(heads, other_limits) + known(other_heads, limits).T - common
    complete = (limits[:, None] == top) & (other_limits[None, :] == top)
    return common * 100 >= union * np.where(complete, percent, 100 * least_shared(SKETCH, percent) / SKETCH)


def compared(rows: list[np.ndarray], others: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Index pairs of two tiles (or of one with itself) whose full sets reach the similarity."""
    open_pairs = may_reach(rows, others or rows, percent)
    if others is None:
        open_pairs = np.triu(open_pairs, 1)
    left, right = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
    if not len(left):
        return np.empty((0, 2), np.int64)
    some, more = [rows[n] for n in left], [(others or rows)[n] for n in right]
    reached = linked(some, more, np.array(list(map(len, some))), np.array(list(map(len, more))), percent)
    pairs = np.argwhere(reached & open_pairs[np.ix_(left, right)])
    return np.stack([left[pairs[:, 0]], right[pairs[:, 1]]], 1)


def links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect what is similar, from exact comparisons."""
    tiles = entries.select("value", "home", "part").distinct()
    other = tiles.select("value", F.col("home").alias("home_2"), F.col("part").alias("part_2"))
    pairs = tiles.join(other, "value").where("struct(home, part) <= struct(home_2, part_2)").select("home", "part", "home_2", "part_2").distinct()
    sides = pairs.withColumn("side", F.explode(F.array_distinct(F.array(F.struct("home", "part"), F.struct(F.col("home_2").alias("home"), F.col("part_2").alias("part"))))))
    members = entries.select("node", "home", "part").distinct().join(sets, "node").select(F.struct("home", "part").alias("side"), "node", "grams")
    groups = GROUPS_PER_PARTITION * int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pair = F.xxhash64("home", "part", "home_2", "part_2")
    blocks = sides.join(members, "side").select(
        F.pmod(tile_pair, F.lit(groups)).alias("unit"), "home", "part", "home_2", "part_2",
        (F.col("side") == F.struct("home", "part")).alias("first"), "node", "grams",
    )

    def compare(table: pa.Table) -> pa.Table:
        names = ["home", "part", "home_2", "part_2"]
        table = table.sort_by([(name, "ascending") for name in names] + [("first", "descending"), ("node", "ascending")])
        pair = np.stack([table.column(name).to_numpy() for name in names])
        cuts = np.flatnonzero((pair[:, 1:] != pair[:, :-1]).any(0)) + 1
        node, first, grams = table.column("node").to_numpy(), table.column("first").to_numpy(), table.column("grams")
        found = []
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(node)]):
            rows = [np.frombuffer(grams[n].as_py(), np.uint64) for n in range(begin, end)]
            half = int(first[begin:end].sum())
            if half == len(rows):
                near = compared(rows, None, percent)
            else:
                near = compared(rows[:half], rows[half:], percent) + [0, half]
            found += [(int(node[begin + a]), int(node[begin + b])) for a, b in forest(near, len(rows))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return blocks.groupBy("unit").applyInArrow(compare, "a long, b long")


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Rows whose n-gram sets reach ``percent`` of Jaccard similarity link; ``component_id`` is the
    least key that links lead to, and ``kept`` marks the row that has it. A text of fewer than
    ``size`` words is one n-gram; a null or empty one has none and links with nothing. ``key``
    is an integer column; a row without key never names a group and is kept only if it is
    alone. Rows that repeat a key are judged by their own texts. Other columns are ignored.
    """
    rows = stored(sketches(df, text, key, size), "sketches")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("size"), F.first("retained").alias("retained")
    )
    nodes = stored(nodes, "nodes")
    entries = stored(tiled(inverted_lists(nodes, percent)), "entries")
    candidates = nodes.select("node", "key").join(entries.select("node").distinct(), "node", "left_semi")
    groups = components(links(entries, full_sets(df, candidates, text, key, size), percent))
    placed = nodes.select("node", "key").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("key").alias("component_id"))
    names = placed.join(least, "root").select("node", "component_id")
    return rows.drop("retained").join(names, "node", "left").select(
        F.col("key").alias(key),
        "n_shingles",
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )


def near_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its 4-word shingle set, id of its group, and whether it stays."""
    return near_duplicates(documents(spark, tables_dir))
