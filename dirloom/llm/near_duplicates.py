"""N-gram Jaccard join: link texts whose sets of word n-grams overlap, and group them.

The overlaps are entries of the product of the sparse document by n-gram matrix with its
own transpose. It is never formed whole:

1. Columns are dealt into buckets of n-grams. A column with one document adds nothing, so
   only entries of shared n-grams come back. A document whose shared n-grams are fewer than
   the overlap that its size demands has no partner and is dropped.
2. Two similar documents must share one of the rarest n-grams of each (as many as may be
   missing, and one). Documents that share such an n-gram, directly or over others, form a
   cluster; all links lie inside clusters.
3. A cluster is cut into tiles by set size. For every pair of tiles whose sizes
   allow the similarity, numpy multiplies the two blocks, column block by column block, and
   returns a spanning forest of the links it found, never all pairs.

Texts with equal sets are one row of the matrix, and a task sends each set once, however
many copies it reads. Sets and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dirloom.llm.common import documents, text_bytes, text_slices
from dirloom.llm.words import Words, joined, mixed
from dirloom.operators.components import components, stored

SHINGLE_WORDS = 5
PERCENT = 80
# A tile has about so many documents, and fewer than three times as many.
TILE_ROWS = 512
COLUMN_BLOCK = 4096
# Small clusters are multiplied one after the other by this many groups per partition.
GROUPS_PER_PARTITION = 2


def shingle_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; ASCII letters count as lower case."""
    words = Words([joined((text or b"").lower()) for text in texts])
    hashes = words.window_hashes(size)
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1)).tolist()
    sets = []
    for begin, end in zip(bounds, bounds[1:]):
        if end - begin >= size:
            sets.append(np.unique(hashes[begin : end - size + 1]))
        elif end > begin:
            # A shorter text is one n-gram of its own length.
            short = np.array([end - begin], np.uint64)
            for value in words.hashes[begin:end]:
                short = mixed(short ^ value) + value
            sets.append(short)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_number(members: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = mixed(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(members))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def numbered_sets(df: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """Key, set size and set number (null for an empty set) of every row."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(text_bytes(batch.column("text")), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(map(len, sets), pa.int64()), pa.array([set_number(s) if len(s) else None for s in sets], pa.int64())],
                ["key", "n_shingles", "node"],
            )

    return df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(number, "key long, n_shingles long, node long")


def shared_entries(df: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Per set, its n-grams that another set has too, if they are enough for a partner.

    The rarest come first. ``rare`` tells how many of them a partner cannot all be without.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in text_slices(batches, "text"):
            new = {set_number(s): s for s in shingle_sets(text_bytes(batch.column("text")), size) if len(s)}
            new = {number: s for number, s in new.items() if number not in sent}
            if not new:
                continue
            sent.update(new)
            sizes = np.array([len(s) for s in new.values()])
            grams = np.concatenate(list(new.values()))
            owner = np.repeat(np.arange(len(new), dtype=np.int32), sizes)
            bucket = (grams % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
            numbers = np.array(list(new), np.int64)
            rows = []
            for n, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                if begin < end:
                    part = order[begin:end]
                    held, place = np.unique(owner[part], return_inverse=True)
                    steps = np.diff(place, prepend=0).astype(np.uint8)  # owners ascend by 0 or 1
                    rows.append((n, grams[part].tobytes(), steps.tobytes(), numbers[held].tobytes(), sizes[held].astype(np.int64).tobytes()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32()] + 4 * [pa.binary()])]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "grams", "steps", "nodes", "sizes"])

    def keep_shared(table: pa.Table) -> pa.Table:
        grams, nodes, sizes = [], [], []
        for row in table.to_pylist():
            owner = np.cumsum(np.frombuffer(row["steps"], np.uint8), dtype=np.int64)
            grams.append(np.frombuffer(row["grams"], np.uint64))
            nodes.append(np.frombuffer(row["nodes"], np.int64)[owner])
            sizes.append(np.frombuffer(row["sizes"], np.int64)[owner])
        grams, nodes, sizes = map(np.concatenate, (grams, nodes, sizes))
        order = np.argsort(grams, kind="stable")
        grams, nodes, sizes = grams[order], nodes[order], sizes[order]
        # A column is shared if it holds two different sets; one set may come from many tasks.
        begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        lengths = np.diff(np.append(begins, len(grams)))
        shared = np.repeat(np.minimum.reduceat(nodes, begins) != np.maximum.reduceat(nodes, begins), lengths)
        # How common an n-gram is, in steps that fit a byte; all its entries are here.
        levels = np.repeat((4 * np.log2(lengths)).astype(np.uint8), lengths)[shared]
        grams, nodes, sizes = grams[shared], nodes[shared], sizes[shared]
        order = np.lexsort((grams, nodes))
        grams, nodes, sizes, levels = grams[order], nodes[order], sizes[order], levels[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1]))[: len(grams)]
        grams, nodes, sizes, levels = grams[new], nodes[new], sizes[new], levels[new]
        # Dealt by document next; one row carries all entries that go the same way.
        part = (nodes % buckets).astype(np.int32)
        order = np.argsort(part, kind="stable")
        parts, begins = np.unique(part[order], return_index=True)
        packed = [[values[rows].tobytes() for rows in np.split(order, begins[1:])] if len(parts) else [] for values in (nodes, sizes, grams, levels)]
        return pa.table([pa.array(parts, pa.int32()), *(pa.array(column, pa.binary()) for column in packed)], ["part", "nodes", "sizes", "grams", "levels"])

    def gather(table: pa.Table) -> pa.Table:
        nodes, sizes, grams = (np.concatenate([np.frombuffer(value.as_py(), np.int64) for value in table.column(name)]) for name in ("nodes", "sizes", "grams"))
        levels = np.concatenate([np.frombuffer(value.as_py(), np.uint8) for value in table.column("levels")])
        order = np.lexsort((grams, levels, nodes))
        nodes, sizes, grams = nodes[order], sizes[order], grams[order]
        begins = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        shared = np.diff(np.append(begins, len(nodes)))
        enough = 100 * shared >= percent * sizes[begins]
        grams = grams[np.repeat(enough, shared)]
        bounds = np.append(0, np.cumsum(shared[enough]))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams))
        rare = shared + (-percent * sizes[begins] // 100) + 1
        return pa.table({"node": nodes[begins][enough], "size": sizes[begins][enough], "rare": rare[enough].astype(np.int32), "grams": lists})

    return (
        df.select(F.col(text).alias("text"))
        .mapInArrow(deal, "bucket int, grams binary, steps binary, nodes binary, sizes binary")
        .groupBy("bucket")
        .applyInArrow(keep_shared, "part int, nodes binary, sizes binary, grams binary, levels binary")
        .groupBy("part")
        .applyInArrow(gather, "node long, size long, rare int, grams array<long>")
    )


def linked(rows: list[np.ndarray], others: list[np.ndarray] | None, sizes: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of two tiles (or of one tile with itself) reach the similarity."""
    everyone = rows + (others or [])
    owner = np.repeat(np.arange(len(everyone)), list(map(len, everyone)))
    _, column, count = np.unique(np.concatenate(everyone), return_inverse=True, return_counts=True)
    useful = count[column] > 1
    owner, column = owner[useful], column[useful]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.append(False, column[1:] != column[:-1]))[: len(column)]
    overlap = np.zeros((len(rows), len(others or rows)), np.float32)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(column, column[begin] + COLUMN_BLOCK))
        block = np.zeros((len(everyone), int(column[end - 1] - column[begin]) + 1), np.float32)
        block[owner[begin:end], column[begin:end] - column[begin]] = 1
        overlap += block[: len(rows)] @ (block[len(rows) :] if others else block).T
        begin = end
    overlap = overlap.astype(np.int64)
    return 100 * overlap >= percent * (sizes[:, None] + other_sizes[None, :] - overlap)


def forest(pairs: np.ndarray, count: int) -> list[tuple[int, int]]:
    """Spanning forest of the pairs (two rows of node numbers)."""
    parent = list(range(count))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in pairs.tolist():
        if (x := top(a)) != (y := top(b)):
            parent[x] = y
            kept.append((a, b))
    return kept


def similar_groups(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (least key of the linked group) per row.

    Two rows link if their n-gram sets reach ``percent`` of Jaccard similarity; groups are
    what links connect. A text of fewer than ``size`` words is one n-gram; a null or empty
    one has none and links with nothing. ``key`` is an integer column; a null key stays a
    row and never names a group of others.
    """
    sets = stored(numbered_sets(df, text, key, size), "sets")
    candidates = stored(shared_entries(df, text, size, percent), "candidates")
    # Each of the rarest n-grams ties its documents to the least of them.
    rarest = candidates.select("node", F.explode(F.slice("grams", F.lit(1), F.col("rare"))).alias("gram"))
    least = rarest.groupBy("gram").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    clusters = components(rarest.join(least, "gram").select(F.col("node").alias("a"), "b"))
    # Only the sizes that occur are put in order; documents of one size are dealt by hash.
    sized = clusters.join(candidates.select("node", "size"), "node")
    smaller = Window.partitionBy("root").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy("root", "size").agg(F.count("*").alias("count")).withColumn("before", F.coalesce(F.sum("count").over(smaller), F.lit(0)))
    dealt = F.floor(F.col("before") / TILE_ROWS) + F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / TILE_ROWS))
    placed = sized.join(counts, ["root", "size"]).select("node", "root", dealt.cast("int").alias("tile"))
    members = stored(placed.join(candidates.drop("rare"), "node"), "members")
    tiles = members.groupBy("root", "tile").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    later = tiles.select("root", F.col("tile").alias("tile_2"), F.col("low").alias("low_2"))
    allowed = tiles.join(later, "root").where((F.col("tile_2") >= F.col("tile")) & (F.col("low_2") * percent <= F.col("high") * 100)).select("root", "tile", "tile_2")
    sides = allowed.select("*", F.explode(F.array_distinct(F.array("tile", "tile_2"))).alias("side"))
    groups = GROUPS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        sides.join(members.select("root", F.col("tile").alias("side"), "node", "size", "grams"), ["root", "side"])
        .withColumn("unit", F.pmod(F.xxhash64("root", "tile", "tile_2"), F.lit(groups)))
    )

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("tile", "ascending"), ("tile_2", "ascending"), ("side", "ascending")])
        node, sizes, side, tile, tile_2, root = (table.column(name).to_numpy() for name in ("node", "size", "side", "tile", "tile_2", "root"))
        grams = table.column("grams").combine_chunks()
        cuts = np.flatnonzero((root[1:] != root[:-1]) | (tile[1:] != tile[:-1]) | (tile_2[1:] != tile_2[:-1])) + 1
        found = []
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(node)]):
            rows = [grams[n].values.to_numpy() for n in range(begin, end)]
            if tile[begin] == tile_2[begin]:
                pairs = np.argwhere(np.triu(linked(rows, None, sizes[begin:end], sizes[begin:end], percent), 1))
            else:
                half = int((side[begin:end] == tile[begin]).sum())
                pairs = np.argwhere(linked(rows[:half], rows[half:], sizes[begin : begin + half], sizes[begin + half : end], percent)) + [0, half]
            found += [(int(node[begin + a]), int(node[begin + b])) for a, b in forest(pairs, end - begin)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    links = components(blocks.groupBy("unit").applyInArrow(multiply, "a long, b long"))
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("key").alias("key")).join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = nodes.groupBy("root").agg(F.min("key").alias("component_id"))
    names = stored(nodes.join(named, "root").select("node", "component_id"), "components")
    return sets.join(names, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its shingle set and the id of its group of near duplicates."""
    return similar_groups(documents(spark, tables_dir))
