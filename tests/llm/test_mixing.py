"""Shares and chances of the source mix, on made-up rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dirloom.llm import mixing


def test_documents_are_taken_as_often_as_their_chances_say(spark):
    """150 sources with the same sizes are 150 samples; the mix takes 150 % of each on average."""
    sizes = [1] * 20 + [10] * 60 + [50] * 60 + [200] * 10
    rows = spark.range(150 * len(sizes)).select(
        F.lit(None).cast("long").alias("doc_id"),
        F.format_string("s%03d", F.floor(F.col("id") / len(sizes))).alias("source"),
        F.concat(F.lit("w").cast("string"), F.col("id").cast("string"), F.repeat(F.lit(" w"), F.element_at(F.array(*map(F.lit, sizes)), (F.col("id") % len(sizes) + 1).cast("int")) - 1)).alias("text"),
    )
    got = mixing.with_copies(rows).toPandas()
    taken = got.assign(words=got["size"] * got.copies).groupby("source").agg({"words": "sum", "target": "first", "source_size": "first"})
    assert (taken.words.sub(taken.target).abs() <= 200).all() and got.copies.between(0, 2).all()
    # Sources of one weight have one target. Its part beyond whole copies is sampled.
    for share, group in got.groupby((got.target / got.source_size).round(6)):
        wanted = (share - math.floor(share)) * sum(sizes)
        if wanted < 1:
            continue
        certain, rest = 0, sorted(sizes, reverse=True)
        while (rate := (wanted - certain) / sum(s * math.log(s + 2) for s in rest)) * math.log(rest[0] + 2) > 1:
            certain += rest.pop(0)
        for size, copies in group.groupby("size").copies:
            chance = min(1, rate * math.log(size + 2))
            assert abs(copies.mean() - math.floor(share) - chance) < 0.08, (share, size)
