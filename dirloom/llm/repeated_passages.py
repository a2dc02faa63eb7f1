"""Substring dedup: remove every word that a repeated window of words covers.

Windows are counted exactly, in buckets. A window goes to the bucket of its minimiser, the
least hash among its short word grams. Neighbouring windows mostly share it, so a run of
them travels as one packed string, a super-k-mer, instead of one string per window. Within
a bucket, sorting brings equal windows together.

Each task first counts its own slice of texts and sends one copy of every window it holds,
with a mark if the window already repeats there. A passage that stands in a large share of
all texts thus reaches its bucket once per slice and not once per text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dirloom.llm.common import documents, text_bytes, text_slices
from dirloom.llm.words import SPACE, Words, joined, runs

WINDOW_WORDS = 35
# Words of the grams that minimisers are chosen from: long enough that no single gram of
# everyday language draws a large share of all windows.
MINIMISER_WORDS = 4
BUCKETS_PER_PARTITION = 4

# A row holds the packed strings of one slice for one bucket, compressed together, with
# the text key and first word of each. Rows without strings carry word ranges that are
# settled already.
PACKED = "bucket int, packed binary, packed_size long, ids array<long>, checks array<long>, firsts array<int>, lasts array<int>"
RANGES = "range_id long, range_check long, first int, last int"
NEW, KNOWN = 0, 1


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def equal_windows(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """Number the windows at ``at`` so that two have one number exactly if they are equal.

    Windows are sorted by hash and neighbours with one hash compared in full, run by run.
    Should two different windows share a hash, another hash function is taken.
    """
    seed = 0
    while True:
        hashes = words.window_hashes(size)[at]
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        left, right = at[order[:-1][same]], at[order[1:][same]]
        by_left = np.argsort(left)
        left, right = left[by_left], right[by_left]
        begin, stop = runs(left, right - left)
        low, high = words.starts[left[begin]].tolist(), words.ends[left[stop] + size - 1].tolist()
        low_2, high_2 = words.starts[right[begin]].tolist(), words.ends[right[stop] + size - 1].tolist()
        text = words.buffer
        if all(text[a:b] == text[c:d] for a, b, c, d in zip(low, high, low_2, high_2)):
            numbers = np.empty(len(at), np.int64)
            numbers[order] = np.cumsum(np.append(0, ~same))[: len(at)]
            return numbers
        seed += 1
        words = Words(text[:-1].split(b"\n"), seed)


def first_word(words: Words, at: np.ndarray) -> np.ndarray:
    """Place of a word within its own text."""
    return at - np.searchsorted(words.text, words.text[at])


def packed_slice(texts: list[bytes], ids: list[int], buckets: int, size: int) -> Iterator[tuple]:
    """The rows of one slice: settled ranges, and super-k-mers by bucket."""
    words = Words([joined(text) for text in texts])
    checks = np.array([zlib.crc32(text) for text in texts], np.int64)
    keys = np.array(ids, np.int64)
    at = words.windows(size)
    if not len(at):
        return
    numbers = equal_windows(words, at, size)
    known = np.bincount(numbers)[numbers] > 1
    begin, stop = runs(at[known], words.text[at[known]])
    if len(begin):
        low, high = at[known][begin], at[known][stop]
        owner = words.text[low]
        start = first_word(words, low)
        yield int(checks[0] % buckets), None, 0, keys[owner], checks[owner], start, start + (high - low) + size - 1
    gram = min(MINIMISER_WORDS, size)
    least = least_of(words.window_hashes(gram), size - gram + 1)[at]
    sent = np.zeros(len(at), bool)
    sent[np.unique(numbers, return_index=True)[1]] = True
    at, least, known = at[sent], least[sent], known[sent]
    begin, stop = runs(at, words.text[at], least, known)
    bucket = (least[begin] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    begin, stop, bucket = begin[order], stop[order], bucket[order]
    low, high = words.starts[at[begin]].tolist(), words.ends[at[stop] + size - 1].tolist()
    owner, start, known = words.text[at[begin]], first_word(words, at[begin]), known[begin]
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
    for a, b in zip(cuts, cuts[1:]):
        strings = b"\n".join([words.buffer[x:y] for x, y in zip(low[a:b], high[a:b])])
        packed = pa.compress(strings, codec="zstd", asbytes=True)
        yield int(bucket[a]), packed, len(strings), keys[owner[a:b]], checks[owner[a:b]], start[a:b], np.where(known[a:b], KNOWN, NEW)


def repeated_ranges(table: pa.Table, size: int) -> pa.Table:
    """Word ranges that repeated windows cover, from all rows of one bucket."""
    rows = table.to_pylist()
    settled = [row for row in rows if row["packed"] is None]
    counted = [row for row in rows if row["packed"] is not None]
    joint = lambda name, of: np.concatenate([np.array(row[name], np.int64) for row in of] or [np.empty(0, np.int64)])
    parts = [[joint(name, settled) for name in ("ids", "checks", "firsts", "lasts")]]
    if counted:
        strings = [pa.decompress(row["packed"], row["packed_size"], codec="zstd", asbytes=True) for row in counted]
        words = Words(b"\n".join(strings).split(b"\n"))
        ids, checks, firsts, known = (joint(name, counted) for name in ("ids", "checks", "firsts", "lasts"))
        at = words.windows(size)
        numbers = equal_windows(words, at, size)
        count = np.bincount(numbers, 1 + known[words.text[at]])
        open_ones = at[(count[numbers] > 1) & (known[words.text[at]] == NEW)]
        begin, stop = runs(open_ones, words.text[open_ones])
        low, high = open_ones[begin], open_ones[stop]
        owner = words.text[low]
        start = firsts[owner] + first_word(words, low)
        parts.append([ids[owner], checks[owner], start, start + (high - low) + size - 1])
    ids, checks, firsts, lasts = (np.concatenate(column) for column in zip(*parts))
    return pa.table({"range_id": ids, "range_check": checks, "first": firsts.astype(np.int32), "last": lasts.astype(np.int32)})


def without_ranges(text: bytes, ranges: list[dict]) -> tuple[bytes, int, int]:
    """``text`` without the words of the ranges, its number of words, and how many went.

    White space within a run of such words goes with them; all other bytes stay.
    """
    if not ranges:
        return text, len(text.split()), 0
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], (data != SPACE) & ((data < 9) | (data > 13)), [False]))
    starts, ends = np.flatnonzero(inside[1:] > inside[:-1]), np.flatnonzero(inside[1:] < inside[:-1])
    covered = np.zeros(len(starts) + 1, np.int64)
    for span in ranges:
        covered[span["first"]] += 1
        covered[span["last"] + 1] -= 1
    gone = np.flatnonzero(np.cumsum(covered)[:-1])
    begin, stop = runs(gone)
    kept_from, kept_to = [0, *ends[gone[stop]].tolist()], [*starts[gone[begin]].tolist(), len(text)]
    return b"".join([text[a:b] for a, b in zip(kept_from, kept_to)]), len(starts), len(gone)


def without_repeats(df: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW_WORDS) -> DataFrame:
    """Cut all words that a repeated window covers out of ``text``; add word counts.

    A window is ``window`` consecutive words of one text; it repeats if its word sequence
    starts anywhere else, in another text or the same. All windows are judged on the input,
    so no copy of a repeated passage stays. What is left keeps its line breaks and
    indentation, and a text without repeats stays as it is. Added are ``n_words`` (of the
    input) and ``n_removed``. A null text has no words and stays null.
    Rows with one integer ``key`` (null included) are told apart by their texts; exact
    copies of a row are repeats of each other. Other columns pass through.
    """
    spark = df.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    no_key = -(2**63)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("packed", pa.binary()), ("packed_size", pa.int64()), ("ids", pa.list_(pa.int64())), ("checks", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int32())), ("lasts", pa.list_(pa.int32()))])
        for batch in text_slices(batches, "_text"):
            rows = list(packed_slice(text_bytes(batch.column("_text")), batch.column("_key").to_pylist(), buckets, window))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    keyed = df.select(F.coalesce(F.col(key).cast("long"), F.lit(no_key)).alias("_key"), F.col(text).alias("_text")).where(F.col("_text").isNotNull())
    ranges = (
        keyed.mapInArrow(pack, PACKED)
        .groupBy("bucket")
        .applyInArrow(lambda table: repeated_ranges(table, window), RANGES)
        .groupBy(F.col("range_id").alias("_range_id"), F.col("range_check").alias("_range_check"))
        .agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
    )
    kept = df.drop("n_words", "n_removed")
    marked = kept.join(
        ranges,
        (F.coalesce(F.col(key).cast("long"), F.lit(no_key)) == F.col("_range_id")) & (F.crc32(F.col(text)) == F.col("_range_check")),
        "left",
    ).drop("_range_id", "_range_check")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            cuts = [
                (None, 0, 0) if value is None else without_ranges(value, ranges)
                for value, ranges in zip(text_bytes(batch.column(text)), batch.column("_ranges").to_pylist())
            ]
            texts, counts, removed = zip(*cuts)
            columns = [
                pa.array(texts, pa.binary()).cast(pa.string()) if name == text else column
                for name, column in zip(batch.schema.names, batch.columns)
                if name != "_ranges"
            ]
            names = [name for name in batch.schema.names if name != "_ranges"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    schema = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return marked.mapInArrow(cut, schema)


def repeated_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed, and a digest of the words left, one space between them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
