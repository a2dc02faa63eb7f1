"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first n characters is a polynomial in a fixed base, modulo a prime.
With the hashes of all prefixes at hand, any span has its hash by one subtraction, so two
spans are compared without reading them, and the longest common extension of two places is
found by binary search. A fingerprint keeps the whole text's hash, the hashes of an even
grid of prefixes and suffixes, and the prefix hashes at cuts that the text itself sets.

From two fingerprints, the common beginning and end of their texts are located to within a
grid step. Cuts depend on the characters next to them alone, so that the spans between them
are found again wherever they stand, before, between and after any edits. The likeness is
the share of the longer text that is common by the one or the other, whichever shows more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache, cached_property

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dirloom.llm.common import documents, text_slices

PRIMES = ((1 << 31) - 1, (1 << 31) - 19)
BASES = (911382323, 972663749)
# A grid has fewer marks than this and at least half as many, if the text is that long.
GRID_MARKS = 32
# A text is cut after about one in so many places that it has from 32 to 64 spans, but spans
# are not meant to be shorter than LEAST_SPAN: the shortest are common to unlike texts.
SPANS = 64
LEAST_SPAN = 16
# Characters that decide whether there is a cut behind them.
CUT_CHARS = 8
# More cuts are made where there is none for so many times the usual distance.
LONG_GAP = 8
BUCKETS_PER_PARTITION = 4


@cache
def power_table(prime: int, base: int, bits: int) -> np.ndarray:
    """base ** n modulo prime for n under 2 ** bits."""
    if not bits:
        return np.ones(1, np.int64)
    half = power_table(prime, base, bits - 1)
    return np.concatenate((half, half * pow(base, len(half), prime) % prime))


def powers(which: int, exponents: np.ndarray, sign: int = 1) -> np.ndarray:
    """Powers of a base, or with ``sign`` -1 of its inverse."""
    bits = max(12, int(exponents.max(initial=0)).bit_length())
    return power_table(PRIMES[which], pow(BASES[which], sign, PRIMES[which]), bits)[exponents]


class PrefixHashes:
    """Hashes of all prefixes of a text, under two primes.

    The character at place i counts (code + 1) * base ** i, so that the hash of a span is a
    difference of two prefix hashes, shifted by the place where the span begins.
    """

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64) + 1
        places = np.arange(len(codes))
        self.length = len(codes)
        self.sums = [np.append(0, np.cumsum(codes * powers(n, places) % prime) % prime) for n, prime in enumerate(PRIMES)]

    def joined(self, kept: int, other: PrefixHashes, taken: int) -> PrefixHashes:
        """Hashes of the first ``kept`` characters followed by ``taken`` ones of ``other``."""
        both = PrefixHashes.__new__(PrefixHashes)
        both.length = kept + taken
        both.sums = [
            np.append(own[: kept + 1], (own[kept] + theirs[1 : taken + 1] * int(powers(n, np.array([kept]))[0])) % PRIMES[n])
            for n, (own, theirs) in enumerate(zip(self.sums, other.sums))
        ]
        return both

    def spans(self, begins: np.ndarray, ends: np.ndarray, shift: int) -> np.ndarray:
        """Comparable 62-bit hashes of spans, as if each began at place ``shift``."""
        first, second = (
            (sums[ends] - sums[begins]) % prime * powers(n, shift - begins) % prime for n, (sums, prime) in enumerate(zip(self.sums, PRIMES))
        )
        return first << 31 | second

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the cuts, and the span length up to which each of them is one.

        The characters before a place are hashed; it is a cut for spans of 2 ** n if the hash
        ends in n zero bits. So the cuts for long spans are among those for short ones. Text
        that repeats a few words over and over may have no such place. It is cut at the least
        hash within reach, which comes at the same point of each repetition.
        """
        usual = span_length(self.length)
        begins = np.arange(max(0, self.length - CUT_CHARS + 1))
        values = (self.sums[0][CUT_CHARS:] - self.sums[0][: len(begins)]) * powers(0, begins, -1) % PRIMES[0]
        values = (values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)
        found = np.flatnonzero(values & (usual - 1) == 0)
        places, good_for = found + CUT_CHARS, (values[found] | 1 << 32) & -(values[found] | 1 << 32)
        bounds = np.concatenate(([0], places, [self.length]))
        more = []
        for gap in np.flatnonzero(np.diff(bounds) > LONG_GAP * usual).tolist():
            at, end = int(bounds[gap]), int(bounds[gap + 1])
            while end - at > 2 * usual:
                at += usual
                at += int(values[at - CUT_CHARS : at - CUT_CHARS + usual].argmin())
                more.append(at)
        return np.append(places, np.array(more, np.int64)), np.append(good_for, np.full(len(more), usual))

    @cached_property
    def fingerprint(self) -> str:
        """Length, hash of the whole text, the grids of prefixes and of suffixes, and the cuts.

        Cuts are grouped by the span length that they are good for, shortest first.
        """
        marks = grid(self.length)
        begins = np.concatenate((np.zeros(len(marks) + 1, np.int64), self.length - marks))
        ends = np.concatenate(([self.length], marks, np.full(len(marks), self.length)))
        # A suffix may begin anywhere; all are moved to a place that no text reaches.
        moved = self.spans(begins, ends, self.length)
        back = [pow(BASES[n], -self.length, PRIMES[n]) for n in range(2)]
        hashes = (moved >> 31) * back[0] % PRIMES[0] << 31 | (moved & (1 << 31) - 1) * back[1] % PRIMES[1]
        places, good_for = self.cuts()
        cuts = np.column_stack((places, self.sums[0][places])).astype(">u4")
        levels, least = [], span_length(self.length)
        while len(cuts):
            here = good_for == least
            levels.append(cuts[here].tobytes().hex())
            cuts, good_for, least = cuts[~here], good_for[~here], 2 * least
        return ":".join((f"{self.length:x}", f"{hashes[0]:016x}", (hashes[1:] & 0xFFFFFFFF).astype(">u4").tobytes().hex(), ",".join(levels)))


def extension(one: PrefixHashes, at: int, other: PrefixHashes, place: int) -> int:
    """How many characters are equal from ``at`` and from ``place`` on, by binary search."""
    low, high = 0, min(one.length - at, other.length - place)
    shift = max(at, place)
    while low < high:
        middle = (low + high + 1) // 2
        same = one.spans(np.array([at]), np.array([at + middle]), shift) == other.spans(np.array([place]), np.array([place + middle]), shift)
        low, high = (middle, high) if same[0] else (low, middle - 1)
    return low


def grid_step(length: int) -> int:
    """Power of two that cuts ``length`` into fewer than GRID_MARKS steps."""
    return 1 << max(0, length.bit_length() - GRID_MARKS.bit_length() + 1)


def grid(length: int) -> np.ndarray:
    return np.arange(grid_step(length), length + 1, grid_step(length))


def span_length(length: int) -> int:
    """Power of two that is the usual distance of cuts in a text of ``length`` characters."""
    return max(LEAST_SPAN, 1 << max(0, length.bit_length() - SPANS.bit_length() + 1))


def common_ends(length: int, marks: str, length_2: int, marks_2: str) -> int:
    """Characters that two grids show to be a common beginning or end."""
    step = max(grid_step(length), grid_step(length_2))
    common = 0
    for suffix in (0, 1):
        low, high = 0, min(length, length_2) // step
        while low < high:
            middle = (low + high + 1) // 2
            first, second = (
                text[8 * (n := middle * step // grid_step(size) - 1 + suffix * (size // grid_step(size))) : 8 * n + 8]
                for text, size in ((marks, length), (marks_2, length_2))
            )
            low, high = (middle, high) if first == second else (low, middle - 1)
        common += low * step
    return min(common, length, length_2)


def cut_spans(length: int, whole: str, cuts: str, usual: int) -> Counter[tuple[int, int]]:
    """Length and hash of all spans between cuts that are good for spans of length ``usual``."""
    groups = cuts.split(",")[(usual // span_length(length)).bit_length() - 1 :]
    marks = np.frombuffer(bytes.fromhex("".join(groups)), ">u4").astype(np.int64).reshape(-1, 2)
    places, sums = np.concatenate(([[0, 0]], marks[np.argsort(marks[:, 0])], [[length, int(whole, 16) >> 31]])).T
    hashes = np.diff(sums) * powers(0, places[:-1], -1) % PRIMES[0]
    return Counter(zip(np.diff(places).tolist(), hashes.tolist()))


def common_spans(one: tuple[int, str, str], other: tuple[int, str, str]) -> int:
    """Characters in spans that both texts hold, wherever they stand.

    The texts are given by length, hash and cuts.
    """
    usual = max(span_length(one[0]), span_length(other[0]))
    both = cut_spans(*one, usual) & cut_spans(*other, usual)
    return sum(size * count for (size, _), count in both.items())


def likeness(one: str, other: str) -> float:
    """Share of the longer text that two fingerprints show to be common."""
    (size, whole, marks, cuts), (size_2, whole_2, marks_2, cuts_2) = (f.split(":") for f in (one, other))
    if (size, whole) == (size_2, whole_2):
        return 1.0
    length, length_2 = int(size, 16), int(size_2, 16)
    common = max(common_ends(length, marks, length_2, marks_2), common_spans((length, whole, cuts), (length_2, whole_2, cuts_2)))
    return common / max(length, length_2)


def with_next(df: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``next_text``, the text of the row with the next larger key; the last gets the first.

    Rows are cut by key into ranges that start at keys of the table. The first row of a
    range goes to the range before it as well, so no range has to see another one.
    """
    spark = df.sparkSession
    ranges = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    shares = [n / ranges for n in range(ranges)]
    found = keyed.agg(F.percentile_approx("_key", shares, 100 * ranges).alias("cuts"), F.min("_key").alias("least")).first()
    cuts = sorted({found.least, *(found.cuts or [])} - {None}) or [0]
    starts = F.array(*map(F.lit, cuts))
    number = F.lit(len(cuts) - 1)
    own = F.aggregate(starts, F.lit(-1), lambda n, cut: n + (F.col("_key") >= cut).cast("int"))
    before = F.when(F.array_contains(starts, F.col("_key")), F.when(own > 0, own - 1).otherwise(number))
    placed = keyed.withColumn("_range", F.explode(F.array(F.struct(own.alias("n"), F.lit(0).alias("lent")), F.struct(before.alias("n"), F.lit(1).alias("lent"))))).where("_range.n is not null")
    in_order = Window.partitionBy("_range.n").orderBy("_range.lent", "_key", F.xxhash64(text))
    return placed.withColumn("next_text", F.lead(text).over(in_order)).where("_range.lent = 0").drop("_key", "_range")


def edited_fingerprints(df: DataFrame, text: str = "text", other: str = "next_text", replaced: int = 4) -> DataFrame:
    """Fingerprint column ``text`` and an edit of it, and compare them and column ``other``.

    The edit replaces the last 1/``replaced`` of the characters by as many first ones of
    ``other``, or all it has. Null texts count as empty. Two empty texts are alike (1.0); an
    empty and another text are not (0.0). Both text columns are replaced by the results.
    """
    added = {"n_chars": "long", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
    kept = [name for name in df.columns if name not in (text, other, *added)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            rows = []
            hashes = None
            for value, following in zip(batch.column(text).to_pylist(), batch.column(other).to_pylist()):
                value, following = value or "", following or ""
                # In key order, a text is mostly the one that was hashed as the next before.
                hashes = hashes[1] if hashes and hashes[0] == value else PrefixHashes(value)
                next_hashes = PrefixHashes(following)
                moved = len(value) // replaced
                edit = value[: len(value) - moved] + following[:moved]
                edited = hashes.joined(len(value) - moved, next_hashes, min(moved, len(following)))
                own, changed, after = hashes.fingerprint, edited.fingerprint, next_hashes.fingerprint
                rows.append((len(value), hashlib.sha256(edit.encode("utf-8", "replace")).hexdigest(), own, changed, likeness(own, changed), likeness(own, after)))
                hashes = (following, next_hashes)
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *columns], [*kept, *added])

    schema = df.select(*kept, *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    return df.mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited text, and how alike they are."""
    return edited_fingerprints(with_next(documents(spark, tables_dir).select("doc_id", "text"), "doc_id", "text"))
