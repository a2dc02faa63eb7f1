"""Ranked lexical search: the exact best documents for each query, found in ball trees.

A document is a sparse vector with one whole number per term, which grows with the term's
count and shrinks with the document's length; a query is one too, of its term counts times
the terms' weights. The score is their inner product, in whole numbers.

Each task gathers the documents it reads into trees. A node holds the centroid of its
documents and the radius around it, so that no document below it can score more than
``q . centroid + |q| * radius``. A query visits the nodes by falling bound and stops when no
bound reaches its k-th best score. Bounds are computed in doubles and rounded up by more than
their error; documents in leaves are scored exactly. What a query has found in one tree bounds
the search of the next, and the best of all tasks are merged.

Only terms of the queries matter, so vectors hold no others. Queries are taken in blocks of
bounded text size, each with one pass over the documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dirloom.llm.common import documents, text_bytes, text_slices
from dirloom.operators.components import stored
from dirloom.sources.tables import read_table

BEST = 20
# Bytes of query text per pass over the documents.
BLOCK_BYTES = 1 << 20
# Term entries of the documents in one tree, and documents in one leaf.
TREE_ENTRIES = 1 << 20
LEAF = 128
# Relative error that bounds are raised by; a double's is about 1e-16 per operation.
SLACK = 1e-9
NO_KEY = np.iinfo(np.int64).max
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text, A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split(b" ") if text else []


class BallTree:
    """Documents as rows of a sparse matrix, every row with at least one entry."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.width = width
        self.nodes: list[tuple] = []  # first row, end row, centroid's terms and values, radius, children
        self.starts, self.lengths, self.terms, self.values = np.cumsum(lengths) - lengths, lengths, terms, values
        order = np.arange(len(keys))
        self._add(order, 0)
        place = self._entries(order)
        self.keys, self.terms, self.values = keys[order], terms[place], values[place]
        self.starts = np.append(0, np.cumsum(lengths[order]))

    def _entries(self, rows: np.ndarray) -> np.ndarray:
        lengths = self.lengths[rows]
        return np.arange(lengths.sum()) + np.repeat(self.starts[rows] - np.cumsum(lengths) + lengths, lengths)

    def _add(self, rows: np.ndarray, first: int) -> int:
        """Add the node of ``rows`` (a view, which is put in tree order) and those below it."""
        place = self._entries(rows)
        terms, values = self.terms[place], self.values[place].astype(float)
        cuts = np.cumsum(self.lengths[rows]) - self.lengths[rows]
        centroid = np.bincount(terms, values, self.width) / len(rows)
        squares = np.add.reduceat(values * values, cuts)
        centre = centroid @ centroid
        apart = squares - 2 * np.add.reduceat(values * centroid[terms], cuts) + centre
        radius = math.sqrt(max(apart.max(), 0) + SLACK * (squares.max() + centre))
        used = np.flatnonzero(centroid)
        number = len(self.nodes)
        self.nodes.append((first, first + len(rows), used, centroid[used], radius, ()))
        if len(rows) > LEAF:
            # Halve the rows along the line from the outermost row to the centroid.
            outer = int(apart.argmax())
            line = -centroid
            end = cuts[outer] + self.lengths[rows[outer]]
            line[terms[cuts[outer] : end]] += values[cuts[outer] : end]
            rows[:] = rows[np.argsort(np.add.reduceat(values * line[terms], cuts), kind="stable")]
            half = len(rows) // 2
            below = self._add(rows[:half], first), self._add(rows[half:], first + half)
            self.nodes[number] = (*self.nodes[number][:-1], below)
        return number

    def search(self, query: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best`` (score and negative key, best first) together with this tree's documents."""
        length = math.sqrt(float(query @ query.astype(float)))

        def bound(number: int) -> tuple[float, int]:
            _, _, used, centroid, radius, _ = self.nodes[number]
            return -((query[used] @ centroid + length * radius) * (1 + SLACK) + 1), number

        waiting = [bound(0)]
        while waiting:
            limit, number = heapq.heappop(waiting)
            least = best[-1][0] if len(best) == k else 1
            if -limit < least:
                break
            first, end, _, _, _, below = self.nodes[number]
            if below:
                for child in below:
                    heapq.heappush(waiting, bound(child))
                continue
            low, high = self.starts[first], self.starts[end]
            scores = np.add.reduceat(query[self.terms[low:high]] * self.values[low:high], self.starts[first:end] - low)
            found = np.flatnonzero(scores >= least)
            if len(found):
                best = sorted(best + [(s, -key) for s, key in zip(scores[found].tolist(), self.keys[first + found].tolist())], reverse=True)[:k]
        return best


def term_counts(docs: DataFrame, text: str, key: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: key, number of all terms, and counts of those that have a number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, terms, counts = [], [], []
            for content in text_bytes(batch.column("text")):
                words = [word for word in terms_of(content) if word]
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["key", "n_terms", "terms", "counts"],
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "key long, n_terms long, terms array<int>, counts array<int>")


def holders(counted: DataFrame, width: int) -> dict[int, int]:
    """How many documents hold each numbered term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=width)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "documents"])

    rows = counted.select("terms").mapInArrow(count, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    return {row.term: row.documents for row in rows.collect()}


def search_block(docs: DataFrame, queries: list[tuple], text: str, key: str, k: int) -> DataFrame:
    """``query`` (place in ``queries``, pairs of id and text), ``rank``, ``key``, ``score``."""
    wanted = [Counter(term for term in terms_of((content or "").encode()) if term) for _, content in queries]
    numbers = {term: n for n, term in enumerate(sorted(set().union(*wanted)))}
    counted = stored(term_counts(docs, text, key, numbers), "term-counts")
    size = counted.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    held = holders(counted, len(numbers))
    weight = {term: math.floor(1000 * math.log((2 * size.documents + 2) / (2 * held.get(n, 0) + 1))) for term, n in numbers.items()}
    vectors = [
        (np.array([numbers[t] for t in terms], np.int64), np.array([times * weight[t] for t, times in terms.items()], np.int64)) for terms in wanted
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in vectors]
        query = np.zeros(len(numbers), np.int64)

        def visit(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lengths = table.column("terms").combine_chunks().value_lengths().to_numpy().astype(np.int64)
            terms, counts = (table.column(name).combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            # A document's length against the average one slows the growth with the count.
            norm = np.repeat(100 - 25 + 25 * table.column("n_terms").to_numpy() * size.documents // size.terms, lengths)
            values = 1_000_000_000 * counts // (1000 * counts + 12 * norm)
            tree = BallTree(table.column("key").fill_null(NO_KEY).to_numpy(), lengths, terms, values, len(numbers))
            for n, (places, weights) in enumerate(vectors):
                query[places] = weights
                best[n] = tree.search(query, best[n], k)
                query[places] = 0

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries >= TREE_ENTRIES:
                visit(held)
                held, entries = [], 0
        if entries:
            visit(held)
        rows = [(n, -key if -key != NO_KEY else None, score) for n, found in enumerate(best) for score, key in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["query", "key", "score"]
        )

    found = counted.where(F.size("terms") > 0).mapInArrow(search, "query int, key long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_matches(
    docs: DataFrame,
    queries: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    query_text: str = "text",
    query_key: str = "item_id",
    k: int = BEST,
) -> DataFrame:
    """``query_key``, ``rank`` from 1, ``key`` and ``score`` of each query's ``k`` best documents.

    Only scores above 0 count; equal ones go by ascending ``key``, a missing key last. Null and
    empty texts have no terms: such a document is found by no query, and such a query finds
    nothing. Repeated rows of documents are documents of their own, repeated rows of queries
    one query; queries that share an id but not the text are ranked apart. Keys are integers.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_key).cast("long").alias("id"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    results = []
    for block in range(blocks):
        rows = [tuple(row) for row in asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()]
        found = search_block(docs, rows, text, key, k)
        ids = spark.createDataFrame([(n, row[0]) for n, row in enumerate(rows)], "query int, id long")
        results.append(found.join(ids, "query").select(F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item in their words."""
    return best_matches(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
