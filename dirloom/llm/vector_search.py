"""Exact top-k search by inner product, score at a time over an impact-ordered index.

Per dimension of a block of vectors, the index holds posting segments: rows with similar
values, from the highest value to the lowest. A query processes the segments of all
dimensions in descending order of what they can add to a score. It stops once the rest can
no longer lift more than a few rows to the k-th best score; those possible members are
scored again in full, so the result is exact wherever the search stopped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dirloom.sources.tables import read_table

SCALE = 1024
NEIGHBOURS = 10
QUERY_EVERY = 100
BLOCK_ROWS = 4096
SEGMENTS = 8
# Rows that are scored in full rather than ruled out by more segments.
FEW_ROWS = 128


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        by_value = np.argsort(-self.vectors, axis=0, kind="stable")
        self.segments = [part for part in np.array_split(by_value, min(SEGMENTS, len(ids))) if len(part)]
        self.highs = np.stack([np.take_along_axis(self.vectors, part[:1], 0)[0] for part in self.segments])
        self.lows = np.stack([np.take_along_axis(self.vectors, part[-1:], 0)[0] for part in self.segments])

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but ``own_id``, best first, ties by lesser id."""
        # Impacts count from the least that a dimension adds to any row, so none is negative.
        impacts = np.maximum(query * self.highs, query * self.lows)
        least = np.minimum(query * self.highs, query * self.lows).min(0)
        impacts = impacts - least
        # Equal impacts go in the query's direction too, which ``rest`` relies on.
        turn = np.arange(len(self.segments))[:, None] * np.where(query >= 0, 1, -1)
        order = np.lexsort((turn.ravel(), -impacts.ravel()))
        segments, dimensions = np.unravel_index(order, impacts.shape)
        # What each dimension can still add: its next segment in the query's direction.
        rest = impacts.max(0)
        scores = np.zeros(len(self.ids), self.vectors.dtype)
        own = self.ids == own_id
        members = np.flatnonzero(~own)
        check = max(1, len(order) // 8)
        for done, (segment, dimension) in enumerate(zip(segments.tolist(), dimensions.tolist()), 1):
            rows = self.segments[segment][:, dimension]
            scores[rows] += query[dimension] * self.vectors[rows, dimension] - least[dimension]
            after = segment + 1 if query[dimension] >= 0 else segment - 1
            rest[dimension] = impacts[after, dimension] if 0 <= after < len(self.segments) else 0
            if done % check == 0 and len(members) > k:
                held = scores[members]
                members = members[held + rest.sum() >= np.partition(held, -k)[-k]]
                if len(members) <= FEW_ROWS:
                    break
        exact = self.vectors[members] @ query
        best = np.lexsort((self.ids[members], -exact))[:k]
        return self.ids[members][best], exact[best]


def padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, vector in enumerate(column):
        values = vector.values.to_numpy()
        out[row, : len(values)] = values
    return out


def safe_dtype(*sides: np.ndarray) -> type:
    """64-bit integers if no sum of products can leave their range, else Python's integers."""
    highest = [max(int(side.max(initial=0)), -int(side.min(initial=0))) for side in sides]
    return np.int64 if 4 * sides[0].shape[1] * highest[0] * highest[1] < 2**63 else object


def sort_key(score: int) -> bytes:
    """Bytes that sort as the scores do, however large they are."""
    return (int(score) + 2**190).to_bytes(24, "big")


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of ``candidates`` with the highest inner product for each of ``queries``.

    Both have ``vec_id`` (long, not null) and ``vector`` (array of long). A candidate with the
    query's id is its own row and left out. Shorter vectors count as padded with zeros.
    Repeated rows count once, on either side. If one id has different vectors, they share its
    k ranks as a query, and take a rank each as candidates. Ranks are exact for components of
    any size; a score beyond the range of long is returned as the end of that range.
    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. Blocks of queries meet
    blocks of candidates, each pair in a task of its own.
    """
    queries, candidates = (df.select("vec_id", "vector").distinct() for df in (queries, candidates))
    blocks = [max(1, -(-df.count() // BLOCK_ROWS)) for df in (queries, candidates)]
    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = queries.select("vec_id", "vector", number(blocks[0]).alias("query_block")).withColumn("block", every(blocks[1]))
    held = candidates.select("vec_id", "vector", number(blocks[1]).alias("block")).withColumn("query_block", every(blocks[0]))

    def search(wanted: pa.Table, given: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": [], "key": []}
        if wanted.num_rows and given.num_rows:
            width = max(max(map(len, side.column("vector"))) for side in (wanted, given))
            asking, asked_for = padded(wanted.column("vector"), width), padded(given.column("vector"), width)
            dtype = safe_dtype(asking, asked_for)
            index = ImpactIndex(given.column("vec_id").to_numpy(), asked_for.astype(dtype))
            for query_id, query in zip(wanted.column("vec_id").to_pylist(), asking.astype(dtype)):
                ids, scores = index.search(query, query_id, k)
                found["query_id"] += [query_id] * len(ids)
                found["vec_id"] += ids.tolist()
                found["score"] += [min(max(score, -(2**63)), 2**63 - 1) for score in scores.tolist()]
                found["key"] += map(sort_key, scores.tolist())
        return pa.table({name: pa.array(values, pa.binary() if name == "key" else pa.int64()) for name, values in found.items()})

    key = ["query_block", "block"]
    best = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score long, key binary")
    order = Window.partitionBy("query_id").orderBy(F.desc("key"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(df: DataFrame) -> DataFrame:
    """Vectors in whole steps of 1/SCALE; rows without a sound vector or id are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = scaled_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
